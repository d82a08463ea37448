"""Data quality test suites for the raw, staging and mart layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from zonelytics.models.staging import flag_clean_trips, stage_trips
from zonelytics.models.trip_marts import summarize_days, summarize_pickup_zones
from zonelytics.models.venue_marts import venue_mart_rows
from zonelytics.periods import REPORT_DATE, Period
from zonelytics.quality.checks import (
    Check,
    RowCheck,
    SubsetChecks,
    UniqueCheck,
    in_range,
    not_null,
    run_checks,
)
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.scratch import materialize


@dataclass(frozen=True)
class Suite:
    """The checks for one source or model, and the layer they are reported under."""

    layer: str
    checks: Sequence[Check]


# Suites run on every build, keyed by source or model name.
SUITES = {
    "raw_trips": Suite(
        "raw",
        [
            not_null("pickup_not_null", "tpep_pickup_datetime"),
            not_null("dropoff_not_null", "tpep_dropoff_datetime"),
            not_null("total_not_null", "total_amount"),
        ],
    ),
    "stage_trips": Suite(
        "staging",
        [
            not_null("pickup_not_null", "pickup_at"),
            in_range("fare_min_0", "fare_amount", low=0),
            in_range("distance_min_0", "trip_distance", low=0),
            RowCheck("dropoff_after_pickup", "dropoff_at < pickup_at", severity="warn"),
        ],
    ),
    "daily_trip_metrics": Suite(
        "mart",
        [
            not_null("date_not_null", "trip_date"),
            UniqueCheck("date_unique", "trip_date"),
        ],
    ),
}

# Where a zone mart allows duplicate or null IDs by design, the corresponding key test only warns.
ZONE_MART_SUITES = {
    "zone_venue_counts": Suite(
        "zone_venue_counts",
        [
            not_null("zone_not_null", "zone_id"),
            UniqueCheck("zone_unique", "zone_id", severity="warn"),
            RowCheck(
                "kinds_within_total",
                "bar_venues > dining_venues OR dining_venues > total_venues",
            ),
        ],
    ),
    "zone_trip_stats": Suite(
        "zone_trip_stats",
        [
            not_null("zone_not_null", "zone_id", severity="warn"),
            UniqueCheck("zone_unique", "zone_id"),
            in_range(
                "tip_pct_0_to_100", "avg_tip_pct", low=0, high=100, severity="warn"
            ),
        ],
    ),
}


def run_suites(
    relations: Mapping[str, DataFrame],
    suites: Mapping[str, Suite] = SUITES,
    staged_for: Period | None = None,
) -> DataFrame:
    """Run every suite whose source or model is in `relations` and union the results. At least one must match.

    If `stage_trips` is the staging view over `raw_trips`, pass its window as `staged_for` to test both in one scan.
    """
    pending = {name: suite for name, suite in suites.items() if name in relations}
    results = []
    if staged_for and pending.keys() >= {"raw_trips", "stage_trips"}:
        raw_suite = pending.pop("raw_trips")
        staging_suite = pending.pop("stage_trips")
        flagged_df = flag_clean_trips(relations["raw_trips"], staged_for)
        results.append(
            run_checks(
                flagged_df,
                raw_suite.layer,
                raw_suite.checks,
                SubsetChecks(staging_suite.layer, staging_suite.checks, "is_clean"),
            )
        )
    results += (
        run_checks(relations[name], suite.layer, suite.checks)
        for name, suite in pending.items()
    )
    return reduce(DataFrame.unionByName, results)


def run_data_tests(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Run the nine data tests on raw trips, staged trips and the daily mart."""
    staged_df = stage_trips(spark, data_dir, run_date)
    raw_df = read_dataset(spark, data_dir, "yellow_trips")
    return run_suites(
        {
            "raw_trips": raw_df,
            "stage_trips": staged_df,
            "daily_trip_metrics": summarize_days(staged_df),
        }
    )


def run_zone_mart_tests(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Run the key and range tests on the two zone marts that feed the zone profiles."""
    marts = {
        "zone_venue_counts": materialize(venue_mart_rows(spark, data_dir)),
        "zone_trip_stats": materialize(
            summarize_pickup_zones(stage_trips(spark, data_dir, run_date))
        ),
    }
    return run_suites(marts, ZONE_MART_SUITES)
