"""Governed metrics, defined once and queryable by any combination of dimensions."""
