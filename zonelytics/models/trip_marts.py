"""Trip marts: clean trips aggregated by day, by pickup zone, and over the date spine."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.functions.amounts import (
    exact_mean,
    exact_sum,
    to_hundredths,
    rounded_quotient,
)
from zonelytics.functions.clock import month_start
from zonelytics.models.staging import stage_trips
from zonelytics.periods import REPORT_DATE, Period, reporting_window
from zonelytics.sources.tables import create_scratch_table

DATE_SPINE_PERIOD = Period(date(2024, 1, 1), date(2028, 1, 1))
LATE_NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4)


def summarize_days(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, mean distance, mean fare and revenue by pickup date. Supports streaming input."""
    return trips.groupBy(F.to_date("pickup_at").alias("trip_date")).agg(
        F.count("*").alias("total_trips"),
        exact_mean("trip_distance").alias("avg_distance"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def summarize_pickup_zones(trips: DataFrame) -> DataFrame:
    """Aggregate trip statistics by pickup zone.

    `avg_tip_pct` is a percentage here for readability; the governed metric of the same name is a fraction.
    """
    tip_ratio = rounded_quotient(
        F.sum(to_hundredths("tip_amount")), F.sum(to_hundredths("fare_amount")), 3
    )
    return trips.groupBy(F.col("pickup_zone_id").alias("zone_id")).agg(
        F.count("*").alias("total_trips"),
        exact_mean("fare_amount").alias("avg_fare"),
        (tip_ratio * 100).cast("double").alias("avg_tip_pct"),
        exact_mean("trip_distance").alias("avg_distance"),
        F.count_if(F.hour("pickup_at").isin(*LATE_NIGHT_HOURS)).alias(
            "late_night_trips"
        ),
    )


def date_spine(spark: SparkSession) -> DataFrame:
    """Return one row per `date_day` in the range supported by time series queries."""
    return DATE_SPINE_PERIOD.calendar(spark, "date_day")


def daily_trip_metrics(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Write the daily mart and return it."""
    mart = summarize_days(stage_trips(spark, data_dir, run_date))
    return create_scratch_table(spark, "daily_trip_metrics").replace(
        mart.sortWithinPartitions("trip_date")
    )


def zone_trip_stats(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Write the pickup zone mart and return it."""
    mart = summarize_pickup_zones(stage_trips(spark, data_dir, run_date))
    return create_scratch_table(spark, "zone_trip_stats").replace(mart)


def daily_trips_on_spine(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return trip count, revenue and month-to-date trips for every spine date, including days without trips."""
    daily_metrics = summarize_days(
        stage_trips(spark, data_dir, run_date)
    ).withColumnRenamed("trip_date", "date_day")
    month_to_date_window = Window.partitionBy(month_start("date_day")).orderBy(
        "date_day"
    )
    trip_count = F.zeroifnull("total_trips")
    joined = date_spine(spark).join(daily_metrics, "date_day", "left")
    return joined.select(
        "date_day",
        reporting_window(run_date).holds_day(F.col("date_day")).alias("in_window"),
        trip_count.alias("total_trips"),
        F.zeroifnull("total_revenue").alias("total_revenue"),
        F.sum(trip_count).over(month_to_date_window).alias("trips_month_to_date"),
    )
