"""Streaming trip aggregations. State size grows with the time range covered, not with trip volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.amounts import exact_sum
from zonelytics.models.staging import clean_trips
from zonelytics.models.trip_marts import summarize_days
from zonelytics.models.venue_marts import zone_labels
from zonelytics.operators.joins import join_lookup
from zonelytics.periods import REPORT_DATE, reporting_window
from zonelytics.sources.datasets import read_dataset, stream_dataset
from zonelytics.sources.scratch import new_scratch_path
from zonelytics.streaming.sinks import StreamJob, start_upsert_sink

DEMAND_WINDOW = "1 hour"
DEMAND_SLIDE = "15 minutes"

# Alert when a vendor's bad rows for a day reach this count and exceed this percentage of its rows that day.
ALERT_MIN_BAD_ROWS = 5
ALERT_PERCENT = 10


def start_daily_metrics(
    raw: DataFrame, output_dir: str, run_date: date, interval: str | None = None
) -> StreamJob:
    """Maintain the daily mart, upserting a day's metrics whenever more of its trips arrive."""
    daily_metrics = summarize_days(clean_trips(raw, reporting_window(run_date)))
    return start_upsert_sink(daily_metrics, ["trip_date"], output_dir, interval)


def start_borough_demand(
    raw: DataFrame,
    zones: DataFrame,
    output_dir: str,
    run_date: date,
    interval: str | None = None,
) -> StreamJob:
    """Aggregate pickups and fares per borough over sliding one-hour windows."""
    borough_lookup = zone_labels(zones).selectExpr(
        "zone_id AS pickup_zone_id", "borough"
    )
    demand = (
        join_lookup(
            clean_trips(raw, reporting_window(run_date)),
            borough_lookup,
            ["pickup_zone_id"],
            "left",
        )
        .groupBy(F.window("pickup_at", DEMAND_WINDOW, DEMAND_SLIDE), "borough")
        .agg(F.count("*").alias("trips"), exact_sum("fare_amount").alias("total_fares"))
        .selectExpr("window.start AS window_start", "borough", "trips", "total_fares")
    )
    return start_upsert_sink(demand, ["window_start", "borough"], output_dir, interval)


def start_quality_alerts(
    raw: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Count bad rows per pickup day and vendor, and flag groups that breach both alert thresholds."""
    is_valid = F.expr(
        "fare_amount >= 0 AND trip_distance >= 0 AND total_amount IS NOT NULL"
        " AND tpep_dropoff_datetime >= tpep_pickup_datetime"
    )
    bad_row_count = F.col("bad_rows")
    report = (
        raw.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_day"), "vendorid")
        .agg(
            F.count("*").alias("raw_rows"),
            (F.count("*") - F.count_if(is_valid)).alias("bad_rows"),
        )
        .withColumn(
            "alert",
            (bad_row_count >= ALERT_MIN_BAD_ROWS)
            & (bad_row_count * 100 > F.col("raw_rows") * ALERT_PERCENT),
        )
    )
    return start_upsert_sink(report, ["pickup_day", "vendorid"], output_dir, interval)


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Stream the trips and return the final daily mart."""
    raw = stream_dataset(spark, data_dir, "yellow_trips")
    return start_daily_metrics(
        raw, new_scratch_path(spark, "daily_metrics"), run_date
    ).finish()


def stream_borough_demand_windows(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Stream the trips and return the final sliding-window demand per borough."""
    raw = stream_dataset(spark, data_dir, "yellow_trips")
    zones = read_dataset(spark, data_dir, "taxi_zones")
    return start_borough_demand(
        raw, zones, new_scratch_path(spark, "borough_demand"), run_date
    ).finish()


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips and return the final bad row counts and data quality alerts."""
    raw = stream_dataset(spark, data_dir, "yellow_trips")
    return start_quality_alerts(raw, new_scratch_path(spark, "quality_alerts")).finish()
