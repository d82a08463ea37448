"""Domain-agnostic DataFrame operators: joins, merges, search and graph algorithms."""
