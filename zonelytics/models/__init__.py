"""Staging views, marts and zone profiles derived from the raw layer."""
