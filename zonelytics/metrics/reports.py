"""Predefined reports built on the metric layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.metrics.definitions import (
    MEASURES,
    METRICS,
    metric_columns,
    rolled_up_measures,
)
from zonelytics.metrics.layer import MetricLayer, Request
from zonelytics.models.staging import stage_trips
from zonelytics.periods import REPORT_DATE, reporting_window

ALL_METRICS = tuple(METRICS)
TOP_ZONES = 10
SATURDAY = 5

# Maps each cube dimension to its output column name.
CUBE_DIMENSIONS = {
    "metric_time__month": "trip_month",
    "trip__pickup_hour": "pickup_hour",
    "pickup_zone__borough": "borough",
    "pickup_zone__nightlife_tier": "nightlife_tier",
}


def metrics_overall(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute all metrics across all clean trips as a single row."""
    return MetricLayer.over(spark, data_dir, run_date).answer(Request(ALL_METRICS))


def metrics_by_month(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute all metrics by month, with the change in trips from the previous calendar month."""
    month_col = "metric_time__month"
    monthly_metrics = MetricLayer.over(spark, data_dir, run_date).answer(
        Request(ALL_METRICS, [month_col])
    )
    # An unpartitioned window is safe here: it only covers the twelve monthly rows.
    month_window = Window.orderBy(month_col)
    is_consecutive = F.lag(month_col).over(month_window) == F.add_months(month_col, -1)
    trips_change = F.col("total_trips") - F.lag("total_trips").over(month_window)
    return monthly_metrics.withColumn(
        "trips_change", F.when(is_consecutive, trips_change)
    )


def metrics_by_day_and_payment(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute all metrics by pickup date and payment type."""
    request = Request(ALL_METRICS, ["metric_time__day", "trip__payment_type"])
    return MetricLayer.over(spark, data_dir, run_date).answer(request)


def metrics_by_hour(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute all metrics by pickup hour, to show when riders tip the most."""
    return MetricLayer.over(spark, data_dir, run_date).answer(
        Request(ALL_METRICS, ["trip__pickup_hour"])
    )


def metrics_by_borough(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute all metrics by pickup borough."""
    return MetricLayer.over(spark, data_dir, run_date).answer(
        Request(ALL_METRICS, ["pickup_zone__borough"])
    )


def metrics_by_nightlife_tier(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute trip and tip metrics by nightlife tier, to show whether tips are higher in bar-heavy zones."""
    metrics = ["total_trips", "total_fares", "total_tip_amount", "avg_tip_pct"]
    return MetricLayer.over(spark, data_dir, run_date).answer(
        Request(metrics, ["pickup_zone__nightlife_tier"])
    )


def top_zones_by_trips(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Rank the top ten zone names by pickup count, with revenue and average fare."""
    request = Request(
        ["total_trips", "total_revenue", "avg_fare"],
        ["pickup_zone__zone_name"],
        order_name="total_trips",
        descending=True,
        limit=TOP_ZONES,
    )
    top_zones = MetricLayer.over(spark, data_dir, run_date).answer(request)
    return top_zones.select(
        F.row_number().over(Window.orderBy(*request.ordering())).alias("row_no"), "*"
    )


def metrics_cube(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Cube all metrics by month, hour, borough and nightlife tier. `grouped_by` identifies the grouping set."""
    base_totals = MetricLayer.over(spark, data_dir, run_date).totals(
        list(CUBE_DIMENSIONS)
    )
    cube_cols = list(CUBE_DIMENSIONS.values())
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in cube_cols)
    )
    return (
        base_totals.withColumnsRenamed(CUBE_DIMENSIONS)
        .cube(*cube_cols)
        .agg(grouped_by.alias("grouped_by"), *rolled_up_measures())
        .select("grouped_by", *cube_cols, *metric_columns())
    )


def weekday_weekend_metrics(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compare weekdays and weekends by pickup hour: trips per calendar day, average fare and tip rate."""
    window = reporting_window(run_date)
    weekend_days = sum(day.weekday() >= SATURDAY for day in window.dates())
    calendar_days = F.when(F.col("day_type") == "weekend", weekend_days).otherwise(
        window.days - weekend_days
    )
    day_type = F.when(
        F.weekday(F.to_date("pickup_at")) >= SATURDAY, "weekend"
    ).otherwise("weekday")
    return (
        stage_trips(spark, data_dir, run_date)
        .groupBy(day_type.alias("day_type"), F.hour("pickup_at").alias("pickup_hour"))
        .agg(*(measure.total() for measure in MEASURES.values()))
        .select(
            "day_type",
            "pickup_hour",
            *metric_columns(["total_trips"]),
            calendar_days.alias("calendar_days"),
            (METRICS["total_trips"].value() / calendar_days).alias("trips_per_day"),
            *metric_columns(["avg_fare", "avg_tip_pct"]),
        )
    )
