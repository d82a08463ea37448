"""Taxi trip, venue and zone analytics on PySpark."""

__version__ = "0.1.0"
