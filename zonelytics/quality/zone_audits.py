"""Audits of zone key integrity and place-to-zone matching."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.ingest.venues import is_in_city
from zonelytics.models.staging import stage_trips, stage_zones
from zonelytics.models.venue_marts import index_zones, venue_mart_rows
from zonelytics.periods import REPORT_DATE
from zonelytics.sources.datasets import read_dataset


def zone_key_checks(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Report duplicate zone IDs, and trip zone IDs that are unknown or have no venues."""
    trips_df = stage_trips(spark, data_dir, run_date)
    trip_zones_df = trips_df.selectExpr(
        "pickup_zone_id AS pickups", "dropoff_zone_id AS dropoffs"
    )
    zone_refs_df = (
        trip_zones_df.unpivot([], ["pickups", "dropoffs"], "use", "zone_id")
        .unionByName(
            stage_zones(spark, data_dir).selectExpr("'source_rows' AS use", "zone_id")
        )
        .unionByName(
            venue_mart_rows(spark, data_dir).selectExpr("'mart_rows' AS use", "zone_id")
        )
        .filter("zone_id IS NOT NULL")
    )
    pickups, dropoffs, source_rows, mart_rows = (
        F.count_if(F.col("use") == ref_type)
        for ref_type in ("pickups", "dropoffs", "source_rows", "mart_rows")
    )
    violation_counts = {
        "repeated_in_source": F.when(source_rows > 1, source_rows),
        "repeated_in_mart": F.when(mart_rows > 1, mart_rows),
        "unknown_pickup_zone": F.when(source_rows == 0, pickups),
        "unknown_dropoff_zone": F.when(source_rows == 0, dropoffs),
        "pickup_zone_without_venues": F.when(
            (source_rows > 0) & (mart_rows == 0), pickups
        ),
    }
    return (
        zone_refs_df.groupBy("zone_id")
        .agg(*(count.alias(name) for name, count in violation_counts.items()))
        .unpivot("zone_id", list(violation_counts), "check_name", "n")
        .filter("n > 0")
        .select("check_name", "zone_id", "n")
    )


def venue_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each release file's places by their reason for exclusion from the venue mart, or by zone match outcome."""
    lon, lat = F.col("longitude"), F.col("latitude")
    exclusion_reason = (
        F.when(lon.isNull() | lat.isNull(), "no_coordinates")
        .when(~is_in_city(), "outside_box")
        .when(F.col("date_closed").isNotNull(), "closed")
        .when(F.col("name").isNull(), "no_name")
    )
    places_df = read_dataset(spark, data_dir, "places").select(
        "source_file",
        lon,
        lat,
        exclusion_reason.alias("lost"),
        F.array_max("fsq_category_labels").isNull().alias("no_label"),
    )
    match_outcome = F.get(
        F.lit(["no_zone", "one_zone", "several_zones"]),
        F.least(F.size("matches"), F.lit(2)),
    )
    return (
        index_zones(stage_zones(spark, data_dir))
        .locate(places_df)
        .groupBy("source_file", F.coalesce("lost", match_outcome).alias("outcome"))
        .agg(F.count("*").alias("places"), F.count_if("no_label").alias("unlabelled"))
    )
