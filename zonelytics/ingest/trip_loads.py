"""Load monthly trip files into the raw table and enforce its twelve-month retention period."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.clock import month_label
from zonelytics.ingest.raw_trips import RawTripTable, is_retained
from zonelytics.ingest.trip_files import list_monthly_files, read_monthly_files
from zonelytics.periods import (
    REPORT_DATE,
    Period,
    candidate_months,
    retention_cutoff,
    shift_month,
)
from zonelytics.sources.datasets import create_local_dataframe, read_dataset
from zonelytics.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Minimum pickups for a month to count as loaded; fewer are assumed to be out-of-month rows from other files.
LOADED_MONTH_ROW_THRESHOLD = 1000

RETENTION_RUN_DATES = (REPORT_DATE, date(2026, 12, 5), date(2027, 1, 2))


@dataclass(frozen=True)
class LoadReport:
    """The load outcome for each candidate month, and the table's final row count if requested."""

    loaded: list[str]
    skipped: list[str]
    unpublished: list[str]
    table_rows: int | None


def load_trips(
    input_dir: str, table: RawTripTable, run_date: date, count_rows: bool = True
) -> LoadReport:
    """Load the file of every candidate month that isn't stored yet, then apply retention.

    A month counts as loaded once its source file is committed, so the load is idempotent and resumable.
    Counting rows opens every file, so callers that scan the whole table afterwards can disable `count_rows`.
    """
    available_files = list_monthly_files(table.spark, input_dir)
    stored_months = table.stored_months()
    candidates = candidate_months(run_date)
    missing_months = [month for month in candidates if month not in stored_months]
    paths = {
        month: available_files[month]
        for month in missing_months
        if month in available_files
    }
    _load_with_retention(input_dir, paths, table, run_date)
    report = LoadReport(
        loaded=list(paths),
        skipped=[month for month in candidates if month in stored_months],
        unpublished=[month for month in missing_months if month not in available_files],
        table_rows=table.read().count() if count_rows else None,
    )
    log.info("%s: %s", table.path, report)
    return report


def catch_up(
    input_dir: str,
    table: RawTripTable,
    run_date: date,
    min_loaded_rows: int = LOADED_MONTH_ROW_THRESHOLD,
) -> DataFrame:
    """Load the candidate months with fewer than `min_loaded_rows` pickups in the table, then apply retention.

    Using row counts also reloads a month whose original file was nearly empty. The trade-off is that enough
    out-of-month rows from other files can make a month look loaded, which doesn't affect `load_trips`.
    Returns each month's action and its pickup counts before and after.
    """
    available_files = list_monthly_files(table.spark, input_dir)
    counts_before = _count_candidate_month_pickups(table, run_date)

    def get_load_action(month: str) -> str:
        if counts_before[month] >= min_loaded_rows:
            return "skipped"
        return "loaded" if month in available_files else "unpublished"

    actions = {month: get_load_action(month) for month in counts_before}
    paths = {
        month: available_files[month]
        for month, action in actions.items()
        if action == "loaded"
    }
    _load_with_retention(input_dir, paths, table, run_date)
    if missed_months := sorted(
        (actions.keys() & available_files.keys()) - set(table.stored_months())
    ):
        log.warning(
            "only strays make %s look loaded; their own files are still not stored",
            ", ".join(missed_months),
        )

    counts_after = _count_by_month(table.read())
    log.info("%s: %s; %d rows", table.path, actions, sum(counts_after.values()))
    return create_local_dataframe(
        table.spark,
        [
            (month, counts_before[month], action, counts_after.get(month, 0))
            for month, action in actions.items()
        ],
        "trip_month string, rows_before bigint, load_action string, rows_after bigint",
    )


def _count_candidate_month_pickups(
    table: RawTripTable, run_date: date
) -> dict[str, int]:
    counts = _count_by_month(
        table.read_days(Period(retention_cutoff(run_date), shift_month(run_date, 1)))
    )
    return {month: counts.get(month, 0) for month in candidate_months(run_date)}


def _count_by_month(raw_trips: DataFrame) -> dict[str | None, int]:
    """Count rows per pickup month using the `pickup_day` partition column, without reading trip data columns."""
    return dict(
        raw_trips.groupBy("pickup_day")
        .count()
        .groupBy(month_label("pickup_day"))
        .sum("count")
        .collect()
    )


def _load_with_retention(
    input_dir: str, paths: Mapping[str, str], table: RawTripTable, run_date: date
) -> None:
    """Load `paths` and apply retention. Rows that have already expired are filtered out before the write."""
    cutoff = retention_cutoff(run_date)
    if paths:
        table.store_stacked(
            read_monthly_files(table.spark, input_dir, paths).filter(
                is_retained(cutoff)
            ),
            paths,
        )
    table.expire(cutoff)


def retain(table: RawTripTable, run_dates: Sequence[date]) -> DataFrame:
    """Apply retention for each run date in order, and summarize the deleted and remaining rows."""
    pickup = F.col("tpep_pickup_datetime")
    report = []
    for run_date in run_dates:
        cutoff = retention_cutoff(run_date)
        expired = table.expire(cutoff)
        remaining_stats = (
            table.read()
            .agg(F.count("*"), F.count_if(pickup.isNull()), F.min(pickup))
            .first()
        )
        report.append((run_date, cutoff, expired.rows, expired.days, *remaining_stats))
    return create_local_dataframe(
        table.spark,
        report,
        "run_date date, cutoff date, rows_deleted bigint, days_deleted bigint, "
        "rows_left bigint, null_pickups_left bigint, earliest_pickup timestamp_ntz",
    )


def backfill_raw_trips(spark: SparkSession, data_dir: str) -> RawTripTable:
    """Create a raw table and backfill it with every trip in `data_dir`."""
    table = RawTripTable(spark, new_scratch_path(spark, "raw_trips"))
    table.store_stacked(read_dataset(spark, data_dir, "yellow_trips"))
    return table


def apply_trip_retention(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RETENTION_RUN_DATES
) -> DataFrame:
    """Backfill the full trip history, then apply retention for each run date."""
    return retain(backfill_raw_trips(spark, data_dir), run_dates)
