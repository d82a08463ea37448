"""SCD Type 2 history of city venues, preserving the versions lost when the venue table is overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.ingest.venues import is_in_city, is_open_in_city
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.tables import create_scratch_table

# A change to one of these columns starts a new version. Other changes, such as a new address, don't.
TRACKED_COLUMNS = ("name", "latitude", "longitude", "fsq_category_labels")


def build_venue_versions(places: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per interval in which a place was open in the city with unchanged tracked values.

    `valid_from` is null for the initial release version, and `valid_to` is null for the current version.
    `ended_by` is `deleted`, `closed`, `changed` or `left_city`. Updates may be out of order or duplicated;
    timestamp ties are broken by the highest `update_id`.
    """
    event = (
        F.when(F.col("is_deleted"), "deleted")
        .when(F.col("date_closed").isNotNull(), "closed")
        .when(is_in_city(), "changed")
        .otherwise("left_city")
    )
    state = F.struct(
        event.alias("event"),
        F.when(event == "changed", F.struct(*TRACKED_COLUMNS)).alias("venue"),
    )
    release_venues = places.filter(is_open_in_city()).withColumn(
        "is_deleted", F.lit(False)
    )
    states = (
        updates.groupBy("fsq_place_id", "changed_at")
        .agg(F.max_by(state, "update_id").alias("state"))
        .unionByName(
            release_venues.select("fsq_place_id", state.alias("state")),
            allowMissingColumns=True,
        )
    )
    window = Window.partitionBy("fsq_place_id").orderBy(F.asc_nulls_first("changed_at"))
    changes = states.withColumn("former", F.lag("state.venue").over(window)).filter(
        "NOT state.venue <=> former"
    )
    end_columns = {
        "valid_to": F.lead("changed_at").over(window),
        "ended_by": F.lead("state.event").over(window),
    }
    return (
        changes.withColumns(end_columns)
        .filter("state.venue IS NOT NULL")
        .select(
            "fsq_place_id",
            F.row_number().over(window).alias("version_no"),
            "state.venue.*",
            F.col("changed_at").alias("valid_from"),
            *end_columns,
        )
    )


def venue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the venue history table from a release and its updates, and return it."""
    versions = build_venue_versions(
        read_dataset(spark, data_dir, "places"),
        read_dataset(spark, data_dir, "place_updates"),
    )
    return create_scratch_table(spark, "venue_history").replace(versions)
