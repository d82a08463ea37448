"""Sessionize pickups into periods of continuous activity (spells) per zone.

`session_window` would skew all trips of the busiest zone into one task, and can't update a session once
the watermark has closed it. Instead, trips are pre-aggregated by zone and half-hour bucket, within
which no gap can be long enough to end a session. These partial sessions, at most a few per zone and
hour, are then merged as intervals.

Interval merging is order-independent, so each batch appends its own sessions without reading stored
data, and sessions from different batches are merged on read. Periodic compaction lets readers skip
the batches already in the snapshot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.functions.amounts import exact_sum
from zonelytics.functions.clock import minute_of_day
from zonelytics.models.staging import clean_trips
from zonelytics.periods import REPORT_DATE, reporting_window
from zonelytics.sources.datasets import stream_dataset
from zonelytics.sources.scratch import new_scratch_path
from zonelytics.sources.tables import PartitionedTable, Table
from zonelytics.streaming.sinks import StreamJob, start

MAX_GAP_MINUTES = 30

_SCHEMA = "zone_id bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, trips bigint, total_fares double"


def sessionize_trips(trips: DataFrame) -> DataFrame:
    """Group the given staged trips into sessions per pickup zone."""
    time_bucket = F.floor(minute_of_day("pickup_at") / MAX_GAP_MINUTES)
    partial_sessions = (
        trips.filter("pickup_zone_id IS NOT NULL")
        .groupBy(
            F.col("pickup_zone_id").alias("zone_id"),
            F.to_date("pickup_at"),
            time_bucket,
        )
        .agg(
            F.min("pickup_at").alias("first_pickup"),
            F.max("pickup_at").alias("last_pickup"),
            F.count("*").alias("trips"),
            exact_sum("fare_amount").alias("total_fares"),
        )
    )
    return merge_sessions(partial_sessions)


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions in the same zone that overlap or are at most `MAX_GAP_MINUTES` apart."""
    zone_window = Window.partitionBy("zone_id").orderBy("first_pickup")
    max_previous_end = F.max("last_pickup").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_pickup") > max_previous_end + F.expr(
        f"INTERVAL {MAX_GAP_MINUTES} MINUTES"
    )
    return (
        sessions.withColumn("after_gap", is_new_session)
        .withColumn("spell", F.count_if("after_gap").over(zone_window))
        .groupBy("zone_id", "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
            exact_sum("total_fares").alias("total_fares"),
        )
        .drop("spell")
    )


def _get_batch_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{output_dir}/table", "batch_id", f"{_SCHEMA}, batch_id bigint"
    )


def _get_snapshot_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of compacted sessions, whose version is the ID of the last batch it includes."""
    return Table(spark, f"{output_dir}/compacted")


def _merge_stored_sessions(
    spark: SparkSession, output_dir: str
) -> tuple[DataFrame, list[int]]:
    """Merge all stored sessions and return them with the IDs of the batches not yet compacted."""
    batch_table = _get_batch_table(spark, output_dir)
    last_compacted_id, snapshot = _get_snapshot_table(
        spark, output_dir
    ).read_versioned()
    uncompacted_ids = [
        batch_id
        for batch_id in map(int, batch_table.values())
        if batch_id > last_compacted_id
    ]
    sessions = batch_table.read(uncompacted_ids).drop("batch_id")
    return (
        merge_sessions(
            sessions if snapshot is None else sessions.unionByName(snapshot)
        ),
        uncompacted_ids,
    )


def read_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the sessions for all zones as of the last batch committed under `output_dir`."""
    return _merge_stored_sessions(spark, output_dir)[0]


def compact_spells(spark: SparkSession, output_dir: str) -> int:
    """Merge uncompacted batches into the snapshot and return the number of batches merged.

    Compaction doesn't change query results and can run concurrently with the stream. Compacted batches
    stay in storage but aren't read again.
    """
    sessions, uncompacted_ids = _merge_stored_sessions(spark, output_dir)
    if uncompacted_ids:
        _get_snapshot_table(spark, output_dir).replace(
            sessions, version=max(uncompacted_ids)
        )
    return len(uncompacted_ids)


def start_activity_spells(
    raw: DataFrame, output_dir: str, run_date: date, interval: str | None = None
) -> StreamJob:
    """Maintain each zone's sessions from a stream of trips that may arrive out of order."""
    trips = clean_trips(raw, reporting_window(run_date)).select(
        "pickup_zone_id", "pickup_at", "fare_amount"
    )
    batch_table = _get_batch_table(raw.sparkSession, output_dir)
    writer = trips.writeStream.foreachBatch(
        lambda batch_df, batch_id: batch_table.replace(
            batch_id, sessionize_trips(batch_df)
        )
    )
    return StreamJob(
        start(writer, output_dir, interval),
        lambda: read_sessions(raw.sparkSession, output_dir),
    )


def stream_zone_activity_spells(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Stream the trips and return the final sessions for each zone."""
    raw = stream_dataset(spark, data_dir, "yellow_trips")
    return start_activity_spells(
        raw, new_scratch_path(spark, "activity_spells"), run_date
    ).finish()
