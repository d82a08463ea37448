"""Venue and bar counts per zone, maintained incrementally from a stream of place updates.

Only places whose latest record changes in a batch are spatially joined to zones: the previous record is retracted
and the new one added. The state store holds each place's latest record, so a batch only reads the affected state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.categories import is_kind, nightlife_tier
from zonelytics.ingest.venues import is_open_in_city
from zonelytics.ingest.zones import parse_zones
from zonelytics.models.venue_marts import index_zones
from zonelytics.operators.containment import ShapeIndex
from zonelytics.sources.datasets import (
    create_local_dataframe,
    read_dataset,
    stream_dataset,
)
from zonelytics.sources.scratch import materialize, new_scratch_path
from zonelytics.sources.tables import PartitionedTable
from zonelytics.streaming.latest import build_signed_changelog
from zonelytics.streaming.sinks import StreamJob, start_fold_sink

PLACES_PER_SHARD = 256
MIN_SHARDS = 16

_STATE_SCHEMA = "fsq_place_id string, moment bigint, update_id bigint, longitude double, latitude double, bars int"
_INITIAL_STATE_ORDER = -(2**63)


def start_zone_venue_counts(
    updates: DataFrame,
    places: DataFrame,
    zones: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Bootstrap the counts from the `places` snapshot and apply `updates`, which may arrive out of order."""
    spark = places.sparkSession
    zone_index = index_zones(parse_zones(zones))
    is_venue = is_open_in_city() & F.col("name").isNotNull()

    # Write the snapshot once and stream it like any other update file. Its partition value records the shard count.
    snapshot_table = PartitionedTable(
        spark, f"{output_dir}/release", "shards", f"{_STATE_SCHEMA}, shards int"
    )
    if not snapshot_table.values():
        venues = _build_place_states(
            places.filter(is_venue), F.lit(_INITIAL_STATE_ORDER), F.lit(0), is_venue
        )
        snapshot_table.replace(MIN_SHARDS + venues.count() // PLACES_PER_SHARD, venues)
    [num_shards] = map(int, snapshot_table.values())
    snapshot_stream = spark.readStream.schema(_STATE_SCHEMA).parquet(
        f"{snapshot_table.path}/shards={num_shards}"
    )
    event_time_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '2000-01-01', changed_at)"
    )
    place_states = snapshot_stream.unionByName(
        _build_place_states(
            updates,
            event_time_micros,
            F.col("update_id"),
            is_venue & ~F.col("is_deleted"),
        )
    )

    def apply_changes(counts: DataFrame, batch_df: DataFrame) -> DataFrame:
        return _aggregate_venue_counts(
            counts.drop("nightlife_tier").unionByName(
                _compute_count_deltas(materialize(batch_df), zone_index)
            )
        )

    changelog = build_signed_changelog(
        place_states, "fsq_place_id", ["moment", "update_id"], num_shards
    )
    empty_counts = _aggregate_venue_counts(
        create_local_dataframe(
            spark, [], "zone_id bigint, total_venues bigint, bar_venues bigint"
        )
    )
    return start_fold_sink(changelog, empty_counts, apply_changes, output_dir, interval)


def _build_place_states(
    places: DataFrame, event_time_micros: Column, update_id: Column, is_venue: Column
) -> DataFrame:
    """Project places onto the state schema. Non-venues get null coordinates."""
    return places.select(
        "fsq_place_id",
        event_time_micros.alias("moment"),
        update_id.cast("bigint").alias("update_id"),
        *(
            F.when(is_venue, F.col(col_name)).alias(col_name)
            for col_name in ("longitude", "latitude")
        ),
        F.when(is_kind("bar", "fsq_category_labels"), 1).otherwise(0).alias("bars"),
    )


def _compute_count_deltas(changelog: DataFrame, zone_index: ShapeIndex) -> DataFrame:
    """Return count deltas: +1 for each zone containing a new record, -1 for each containing a retracted one."""
    matches = zone_index.join(changelog.filter("longitude IS NOT NULL"))
    return matches.selectExpr(
        "zone_id", "sign AS total_venues", "sign * bars AS bar_venues"
    )


def _aggregate_venue_counts(partial_counts: DataFrame) -> DataFrame:
    return (
        partial_counts.groupBy("zone_id")
        .agg(
            F.sum("total_venues").alias("total_venues"),
            F.sum("bar_venues").alias("bar_venues"),
        )
        .filter("total_venues > 0")
        .withColumn("nightlife_tier", nightlife_tier(F.col("bar_venues")))
    )


def stream_zone_venue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the place updates and return the final venue counts and nightlife tier per zone."""
    return start_zone_venue_counts(
        stream_dataset(spark, data_dir, "place_updates"),
        read_dataset(spark, data_dir, "places"),
        read_dataset(spark, data_dir, "taxi_zones"),
        new_scratch_path(spark, "zone_venue_counts"),
    ).finish()
