"""Trip demand, fare and fee reports by time and location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.functions.amounts import from_hundredths, to_hundredths
from zonelytics.functions.clock import month_label, month_start
from zonelytics.ingest.raw_trips import RawTripTable
from zonelytics.ingest.trip_loads import backfill_raw_trips
from zonelytics.models.staging import clean_trips, stage_trips, stage_zones
from zonelytics.models.venue_marts import zone_labels
from zonelytics.operators.intervals import daily_peaks
from zonelytics.operators.joins import join_lookup, measure
from zonelytics.periods import REPORT_DATE, Period, reporting_window
from zonelytics.sources.datasets import read_dataset

REPORT_WEEK = Period(date(2026, 3, 9), date(2026, 3, 16))


def summarize_daily_trips(table: RawTripTable, period: Period) -> DataFrame:
    """Aggregate cleaned trips, fares and late-arriving rows by day and zone, reading only the period's partitions."""
    is_late = F.col("source_month") > month_label("trip_date")
    return (
        clean_trips(table.read_days(period), period, "source_month", "pickup_day")
        .groupBy(
            F.col("pickup_day").alias("trip_date"),
            F.col("pickup_zone_id").alias("zone_id"),
            "source_month",
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum(to_hundredths("fare_amount")).alias("fares"),
        )
        .groupBy("trip_date", "zone_id")
        .agg(
            F.sum("trips").alias("total_trips"),
            from_hundredths(F.sum("fares")).alias("total_fares"),
            F.sum(F.when(is_late, F.col("trips")).otherwise(0)).alias("late_rows"),
        )
    )


def read_pickup_day_range(
    spark: SparkSession, data_dir: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Backfill raw trips partitioned by pickup day and summarize `period` (one week by default)."""
    return summarize_daily_trips(backfill_raw_trips(spark, data_dir), period)


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """Count trips per `zone_id` and `trip_date`, omitting days with no trips and trips with a null pickup zone."""
    group_keys = [
        F.col("pickup_zone_id").alias("zone_id"),
        F.to_date("pickup_at").alias("trip_date"),
    ]
    return (
        trips.filter("pickup_zone_id IS NOT NULL")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("trips"))
    )


def rolling_zone_demand(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return pickups per zone for every day of the reporting window, with 7/28-day rolling sums and a 7-day lag."""
    daily_pickups = count_daily_pickups(stage_trips(spark, data_dir, run_date))
    zone_window = Window.partitionBy("zone_id").orderBy("trip_date")

    def rolling_sum(days: int) -> Column:
        return F.sum("trips").over(zone_window.rowsBetween(1 - days, Window.currentRow))

    # Each zone's map is bounded: at most one entry per day of the reporting window.
    return (
        daily_pickups.groupBy("zone_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trip_date", "trips"))).alias(
                "trips_on"
            )
        )
        .withColumn("trip_date", reporting_window(run_date).each_day())
        .select(
            "zone_id",
            "trip_date",
            F.coalesce(F.col("trips_on")[F.col("trip_date")], F.lit(0)).alias("trips"),
        )
        .withColumns(
            {
                "trips_7d": rolling_sum(7),
                "trips_28d": rolling_sum(28),
                "trips_week_before": F.lag("trips", 7).over(zone_window),
            }
        )
    )


def peak_trips_in_progress(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return each day's peak concurrent trip count, the time it is first reached, and the count at midnight."""
    peaks = daily_peaks(
        stage_trips(spark, data_dir, run_date),
        "pickup_at",
        "dropoff_at",
        reporting_window(run_date),
    )
    return peaks.toDF("trip_date", "peak_trips", "peak_at", "trips_at_midnight")


def airport_trip_share(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the monthly share of trips and fares with a pickup or dropoff in an airport zone."""
    airport_zones = stage_zones(spark, data_dir).filter(
        F.col("zone_name").rlike("(?i)airport")
    )
    airport_lookup = measure(
        airport_zones.selectExpr("zone_id", "true AS is_airport").distinct()
    )
    trips = stage_trips(spark, data_dir, run_date)
    for join_key, flag_col in (
        ("pickup_zone_id", "starts_there"),
        ("dropoff_zone_id", "ends_there"),
    ):
        trips = join_lookup(
            trips, airport_lookup.renamed(join_key, flag_col), [join_key], "left"
        )
    is_airport_trip = F.col("starts_there") | F.col("ends_there")
    fare_cents = to_hundredths("fare_amount")
    return trips.groupBy(month_start("pickup_at").alias("trip_month")).agg(
        F.count("*").alias("total_trips"),
        F.count("starts_there").alias("from_airport"),
        F.count("ends_there").alias("to_airport"),
        F.count_if(is_airport_trip).alias("airport_trips"),
        (F.count_if(is_airport_trip) / F.count("*")).alias("trip_share"),
        F.try_divide(
            F.sum(F.when(is_airport_trip, fare_cents).otherwise(0)), F.sum(fare_cents)
        ).alias("fare_share"),
    )


def congestion_fee_by_month(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate congestion fees by month and pickup borough. Fees missing from older files are null, not 0."""
    fee_col = "cbd_congestion_fee"
    zone_totals = (
        clean_trips(
            read_dataset(spark, data_dir, "yellow_trips"),
            reporting_window(run_date),
            fee_col,
        )
        .groupBy(
            month_start("pickup_at").alias("trip_month"),
            F.col("pickup_zone_id").alias("zone_id"),
        )
        .agg(
            F.count("*").alias("total_trips"),
            F.count(fee_col).alias("reported_trips"),
            F.count_if(F.col(fee_col) > 0).alias("charged_trips"),
            F.sum(to_hundredths(fee_col)).alias("fees"),
        )
    )
    return (
        zone_totals.join(zone_labels(stage_zones(spark, data_dir)), "zone_id", "left")
        .groupBy("trip_month", "borough")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_trips", "reported_trips", "charged_trips")
            ),
            from_hundredths(F.sum("fees")).alias("total_fee"),
        )
        .withColumn("charged_share", F.try_divide("charged_trips", "reported_trips"))
    )
