"""Reporting and retention periods, derived from an explicit run date rather than the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.clock import midnight

# Default run date for the built-in reports.
REPORT_DATE = date(2026, 9, 12)

HISTORY_START = date(2025, 1, 1)
RETENTION_MONTHS = 12


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    def dates(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.days)]

    def holds(self, timestamp: Column) -> Column:
        """Return whether a wall-clock timestamp falls within the period, or null for a null timestamp."""
        return (timestamp >= midnight(self.start)) & (timestamp < midnight(self.end))

    def holds_day(self, day: Column) -> Column:
        """Return whether a date falls within the period, or null for a null date."""
        return (day >= F.lit(self.start)) & (day < F.lit(self.end))

    def each_day(self) -> Column:
        """Return a generator column that explodes each row into one row per day of the period."""
        return F.explode(F.sequence(F.lit(self.start), F.date_sub(F.lit(self.end), 1)))

    def calendar(self, spark: SparkSession, date_column: str) -> DataFrame:
        """Return a date spine with one row per day of the period in `date_column`."""
        offsets = spark.range(self.days, numPartitions=1)
        return offsets.select(
            F.date_add(F.lit(self.start), F.col("id").cast("int")).alias(date_column)
        )


def shift_month(day: date, months: int) -> date:
    """Add `months` to `day` and return the first day of the resulting month."""
    month_index = day.month - 1 + months
    return date(day.year + month_index // 12, month_index % 12 + 1, 1)


def reporting_window(run_date: date) -> Period:
    """Return the twelve full calendar months before the month of `run_date`."""
    return Period(shift_month(run_date, -RETENTION_MONTHS), shift_month(run_date, 0))


def retention_cutoff(run_date: date) -> date:
    """Return the earliest pickup date for which trips are retained."""
    return reporting_window(run_date).start


def candidate_months(run_date: date) -> list[str]:
    """Return the months (`yyyy-MM`) eligible for loading: the retention window plus the current month."""
    month_starts = (
        shift_month(run_date, offset) for offset in range(-RETENTION_MONTHS, 1)
    )
    return [
        f"{month_start:%Y-%m}"
        for month_start in month_starts
        if month_start >= HISTORY_START
    ]
