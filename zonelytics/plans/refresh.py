"""The scheduled refresh pipeline: load trip files, build the marts and run the data tests."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from zonelytics.ingest.raw_trips import RawTripTable
from zonelytics.ingest.trip_loads import LoadReport, load_trips
from zonelytics.periods import reporting_window
from zonelytics.plans.build import BuildRun, RawSources, build_all
from zonelytics.quality.checks import failed_tests
from zonelytics.quality.suites import SUITES, run_suites
from zonelytics.sources.datasets import create_local_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The results of each stage of a completed refresh."""

    load: LoadReport
    build: BuildRun
    test_results: list[Row]

    def summary(self) -> DataFrame:
        """Return the materialized daily mart with the raw table's row count and the number of failed tests."""
        return self.build.relations["daily_trip_metrics"].withColumns(
            {
                "raw_rows": F.lit(self.load.table_rows).cast("long"),
                "tests_failed": F.lit(len(failed_tests(self.test_results))).cast(
                    "long"
                ),
            }
        )


def refresh(
    input_dir: str,
    trips: RawTripTable,
    venues: DataFrame,
    zones: DataFrame,
    output_dir: str,
    run_date: date,
) -> RefreshResult:
    """Load the missing months, build all models, then run all data tests.

    Each stage is idempotent and runs only if the previous one succeeded. Test failures mark the run as
    failed but don't roll back the models; use `build_gated` to block downstream builds instead. The
    outcome is appended to `output_dir/runs` on both success and failure.
    """
    stage = "load"
    try:
        load = load_trips(input_dir, trips, run_date, count_rows=False)
        stage = "build"
        build = build_all(RawSources(trips.read(), venues, zones), output_dir, run_date)
        build.raise_on_error()
        stage = "test"
        test_results = run_suites(
            build.relations, staged_for=reporting_window(run_date)
        ).collect()
    except Exception as error:
        _record_run(
            trips.spark,
            output_dir,
            run_date,
            stage,
            [f"{type(error).__name__}: {error}"],
        )
        raise
    _record_run(trips.spark, output_dir, run_date, stage, failed_tests(test_results))
    raw_row_count = next(
        result.rows_checked
        for result in test_results
        if result.layer == SUITES["raw_trips"].layer
    )
    log.info("%s holds %d rows", trips.path, raw_row_count)
    return RefreshResult(replace(load, table_rows=raw_row_count), build, test_results)


def _record_run(
    spark: SparkSession,
    output_dir: str,
    run_date: date,
    stage: str,
    failures: list[str],
) -> None:
    run_record = create_local_dataframe(
        spark,
        [(run_date, "failed" if failures else "succeeded", stage, failures)],
        "run_date date, outcome string, last_stage string, problems array<string>",
    )
    run_record.withColumn("ended_at", F.current_timestamp()).write.mode(
        "append"
    ).parquet(f"{output_dir}/runs")
