"""Incremental mart updates: refresh the daily mart and report how place updates affect nightlife tiers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.categories import is_kind, nightlife_tier
from zonelytics.ingest.reissues import read_late_files
from zonelytics.ingest.trip_files import get_source_months
from zonelytics.ingest.venues import read_release_venues, get_venue_upserts
from zonelytics.models.staging import (
    clean_trips,
    clean_venues,
    stage_trips,
    stage_zones,
)
from zonelytics.models.trip_marts import summarize_days
from zonelytics.models.venue_marts import index_zones
from zonelytics.periods import REPORT_DATE, Period, reporting_window
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.schemas import TRIP_COLUMNS_WITH_SOURCE_MONTH
from zonelytics.sources.tables import Table, create_scratch_table

NEXT_REPORT_DATE = date(2026, 10, 3)


def update_daily_mart(
    mart: Table, raw: DataFrame, changed: DataFrame, built_for: Period, window: Period
) -> DataFrame:
    """Incrementally refresh the daily mart from `raw`, moving it from the `built_for` period to `window`.

    `changed` holds the raw rows inserted or deleted since the mart was built. Only their dates and the
    dates new to the window are recomputed, which allows partition pruning if `raw` is partitioned by
    day. Returns every date in the old or new mart with its new values and its `outcome`.
    """
    # The collect is bounded: at most one row per day in the window.
    changed_dates = (
        clean_trips(changed, window).select(F.to_date("pickup_at")).distinct().collect()
    )
    stale_dates = sorted(
        {day for (day,) in changed_dates}
        | (set(window.dates()) - set(built_for.dates()))
    )

    before = mart.read()
    pickup_day = (
        F.col("pickup_day")
        if "pickup_day" in raw.columns
        else F.to_date("tpep_pickup_datetime")
    )
    recomputed_df = summarize_days(
        clean_trips(raw.filter(pickup_day.isin(stale_dates)), window)
    )
    unchanged_df = before.filter(
        window.holds_day(F.col("trip_date")) & ~F.col("trip_date").isin(stale_dates)
    )
    return _diff_marts(before, mart.replace(unchanged_df.unionByName(recomputed_df)))


def _diff_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    values = F.struct(*(name for name in after.columns if name != "trip_date"))
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        before.select("trip_date", values.alias("old"))
        .join(after.select("trip_date", values.alias("new")), "trip_date", "full")
        .select("trip_date", "new.*", outcome.alias("outcome"))
    )


def merge_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    built_on: date = REPORT_DATE,
    run_date: date = NEXT_REPORT_DATE,
) -> DataFrame:
    """Build the daily mart, then refresh it incrementally for late-arriving files and a later run date."""
    mart = create_scratch_table(spark, "daily_trip_metrics")
    mart.replace(summarize_days(stage_trips(spark, data_dir, built_on)))

    original_trips = read_dataset(spark, data_dir, "yellow_trips").select(
        *TRIP_COLUMNS_WITH_SOURCE_MONTH
    )
    late_trips = read_late_files(spark, data_dir)
    is_superseded = F.col("source_month").isin(get_source_months(late_trips))
    return update_daily_mart(
        mart,
        raw=original_trips.filter(~is_superseded).unionByName(late_trips),
        changed=original_trips.filter(is_superseded).unionByName(late_trips),
        built_for=reporting_window(built_on),
        window=reporting_window(run_date),
    )


def zone_tier_changes(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compare each zone's venue count, bar count and tier before and after the place updates.

    `trips_moved` counts the trips that change tier. A venue with no updates is flagged as belonging to
    both snapshots, so it is read and matched to zones only once.
    """
    updates = read_dataset(spark, data_dir, "place_updates")
    updated_ids = updates.selectExpr("fsq_place_id", "true AS touched").distinct()
    base_venues = read_release_venues(spark, data_dir).join(
        updated_ids, "fsq_place_id", "left"
    )
    versions = base_venues.selectExpr(
        "* EXCEPT (touched)", "true AS before", "touched IS NULL AS after"
    ).unionByName(
        get_venue_upserts(updates).selectExpr("*", "false AS before", "true AS after")
    )
    snapshots = ("before", "after")
    points = clean_venues(versions, *snapshots).select(
        "longitude", "latitude", is_kind("bar").alias("is_bar"), *snapshots
    )
    venue_counts = {name: F.count_if(name) for name in snapshots}
    bar_counts = {name: F.count_if(F.col(name) & F.col("is_bar")) for name in snapshots}
    pickup_counts = (
        stage_trips(spark, data_dir, run_date)
        .groupBy(F.col("pickup_zone_id").alias("zone_id"))
        .count()
    )
    is_tier_unchanged = F.col("tier_before").eqNullSafe(F.col("tier_after"))
    return (
        index_zones(stage_zones(spark, data_dir))
        .join(points)
        .groupBy("zone_id")
        .agg(
            *(venue_counts[name].alias(f"venues_{name}") for name in snapshots),
            *(bar_counts[name].alias(f"bars_{name}") for name in snapshots),
            *(
                F.when(venue_counts[name] > 0, nightlife_tier(bar_counts[name])).alias(
                    f"tier_{name}"
                )
                for name in snapshots
            ),
        )
        .join(pickup_counts, "zone_id", "left")
        .withColumn(
            "trips_moved", F.when(is_tier_unchanged, 0).otherwise(F.zeroifnull("count"))
        )
        .drop("count")
    )
