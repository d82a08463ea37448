"""Jobs that ingest trip, place and zone source files into the raw layer."""
