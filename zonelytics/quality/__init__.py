"""Data tests, pre-publication quality gates and audits of delivered data."""
