"""Wall-clock arithmetic on `timestamp_ntz`, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(day: date | Column) -> Column:
    """Return the start of the day as a `timestamp_ntz`."""
    return F.lit(day).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(F.to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM`."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`. Unlike `timestampdiff`, this ignores daylight saving time."""
    return (end - start).cast("long")


def minute_of_day(timestamp: Column | str) -> Column:
    """Return the whole minutes since midnight (0 to 1439)."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)
