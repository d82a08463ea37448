"""Data sources and sinks: schemas, input datasets, persisted tables and scratch storage."""
