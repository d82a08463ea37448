"""Audits of raw trips: out-of-month rows, duplicates, column drift, refunds and outliers."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.functions.amounts import from_hundredths, to_hundredths
from zonelytics.functions.clock import month_label, month_start
from zonelytics.ingest.trip_loads import LOADED_MONTH_ROW_THRESHOLD
from zonelytics.models.staging import is_clean_trip, stage_trips
from zonelytics.operators.joins import join_lookup
from zonelytics.operators.quantiles import exact_quantiles
from zonelytics.periods import REPORT_DATE, reporting_window
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.schemas import TRIP_COLUMNS
from zonelytics.sources.scratch import materialize

PROFILED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Columns that, together with the absolute fare, match a refund to the trip it cancels.
REFUND_KEY = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
)

OUTLIER_MIN_BAND_TRIPS = 20
OUTLIER_IQR_MULTIPLIER = 3


def stray_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per file and pickup month, showing whether out-of-month rows alone could make a month look loaded."""
    monthly_counts_df = materialize(
        read_dataset(spark, data_dir, "yellow_trips")
        .groupBy("source_month", F.to_date("tpep_pickup_datetime").alias("day"))
        .count()
        .groupBy("source_month", month_label("day").alias("pickup_month"))
        .agg(
            F.sum("count").alias("raw_rows"),
            F.count("day").alias("pickup_days"),
            F.min("day").alias("day"),
        )
    )
    source_months_df = monthly_counts_df.select(
        F.col("source_month").alias("pickup_month"), F.lit(True).alias("filed")
    ).distinct()
    has_pickup = F.col("pickup_month").isNotNull()
    month_row_count = F.sum("raw_rows").over(Window.partitionBy("pickup_month"))
    months_late = F.months_between(
        F.col("source_month").cast("date"), month_start("day")
    )
    return monthly_counts_df.join(source_months_df, "pickup_month", "left").select(
        "source_month",
        "pickup_month",
        "raw_rows",
        "pickup_days",
        months_late.cast("int").alias("months_late"),
        F.when(has_pickup, month_row_count >= LOADED_MONTH_ROW_THRESHOLD).alias(
            "month_looks_loaded"
        ),
        F.when(has_pickup, F.col("filed").isNotNull()).alias("month_has_file"),
    )


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows per file, excluding each trip's first occurrence, and sum the revenue they would add."""
    counts_df = _count_trip_copies_per_file(
        read_dataset(spark, data_dir, "yellow_trips")
    )
    # Duplicates are pre-aggregated, so the window sees one row per file however often a trip repeats.
    is_first_file = F.col("source_month") == F.min("source_month").over(
        Window.partitionBy("trip")
    )
    is_summary_row = F.col("trip").isNull()
    occurrences = F.col("copies")
    duplicate_count = F.when(is_summary_row, 0).otherwise(
        occurrences - F.col("is_first_file").cast("long")
    )
    return (
        counts_df.withColumn("is_first_file", is_first_file)
        .groupBy("source_month")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum(duplicate_count).alias("surplus_rows"),
            F.sum(
                F.when(is_summary_row | F.col("is_first_file"), 0).otherwise(
                    occurrences
                )
            ).alias("from_earlier_file"),
            from_hundredths(
                F.zeroifnull(
                    F.sum(duplicate_count * to_hundredths("trip.total_amount"))
                )
            ).alias("surplus_amount"),
        )
    )


def _count_trip_copies_per_file(trips_df: DataFrame) -> DataFrame:
    """Count the `copies` per file of each duplicated or out-of-month `trip`, shuffling the full dataset only once.

    A row is out-of-month if it isn't in the file for its pickup month. Such rows are rare and are counted per file;
    a trip's remaining rows must be in its pickup month's file. `raw_rows` sums to each file's row count:
    out-of-month rows are counted per trip, and all other rows go into one summary row with a null `trip`.
    """
    trip = F.struct(*TRIP_COLUMNS)
    pickup_month = month_label("tpep_pickup_datetime")
    out_of_month_trip = F.when(F.col("source_month") == pickup_month, None).otherwise(
        trip
    )
    file_counts_df = trips_df.groupBy(
        "source_month", out_of_month_trip.alias("trip")
    ).agg(F.count("*").alias("raw_rows"))
    duplicates_df = (
        trips_df.groupBy(*TRIP_COLUMNS)
        .agg(F.count("*").alias("in_all_files"))
        .filter("in_all_files > 1")
        .select(pickup_month.alias("source_month"), trip.alias("trip"), "in_all_files")
    )
    out_of_month_count = F.zeroifnull(
        F.sum("raw_rows").over(Window.partitionBy("trip"))
    )
    return (
        file_counts_df.unionByName(duplicates_df, allowMissingColumns=True)
        .withColumn(
            "copies", F.coalesce("raw_rows", F.col("in_all_files") - out_of_month_count)
        )
        .filter("copies > 0")
        .drop("in_all_files")
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column per file: null, negative and distinct counts, value range and drift."""
    value, frequency = F.col("value"), F.col("count")
    profile_df = (
        read_dataset(spark, data_dir, "yellow_trips")
        .unpivot("source_month", list(PROFILED_COLUMNS), "column_name", "value")
        .groupBy("source_month", "column_name", "value")
        .count()
        .groupBy("source_month", "column_name")
        .agg(
            F.sum(frequency).alias("raw_rows"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_rows"),
            F.sum(F.when(value < 0, frequency).otherwise(0)).alias("negative_rows"),
            F.count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    is_populated = F.col("distinct_values") > 0
    was_populated = F.lag(is_populated).over(
        Window.partitionBy("column_name").orderBy("source_month")
    )
    drift = F.when(is_populated & ~was_populated, "appeared").when(
        was_populated & ~is_populated, "vanished"
    )
    return profile_df.withColumn("drift", drift)


def reversed_trip_revenue(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute monthly fares net of refunds. Cleaning drops a refund but keeps the trip that it cancels.

    Trips and refunds are counted per key in a single aggregation to avoid a join.
    """
    window = reporting_window(run_date)
    is_refund = F.col("fare_amount") < 0
    cancelled_count = F.least("trips", "refunds")
    total_cents = F.sum(F.col("trips") * F.col("fare"))
    refunded_cents = F.sum(cancelled_count * F.col("fare"))
    return (
        read_dataset(spark, data_dir, "yellow_trips")
        .filter(
            is_clean_trip(window)
            | (is_refund & window.holds(F.col("tpep_pickup_datetime")))
        )
        .groupBy(*REFUND_KEY, F.abs(to_hundredths("fare_amount")).alias("fare"))
        .agg(
            F.count_if(~is_refund).alias("trips"),
            F.count_if(is_refund).alias("refunds"),
        )
        .filter("trips > 0")
        .groupBy(month_start("tpep_pickup_datetime").alias("trip_month"))
        .agg(
            F.sum("trips").alias("total_trips"),
            F.sum(cancelled_count).alias("cancelled_trips"),
            from_hundredths(total_cents).alias("total_fares"),
            from_hundredths(refunded_cents).alias("cancelled_fares"),
            from_hundredths(total_cents - refunded_cents).alias("net_fares"),
        )
    )


def fare_outliers(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return clean trips whose fare exceeds Q3 + 3 * IQR for their one-mile distance band."""
    trips_df = stage_trips(spark, data_dir, run_date).withColumns(
        {"mile_band": F.floor("trip_distance"), "fare": to_hundredths("fare_amount")}
    )
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    thresholds_df = (
        exact_quantiles(trips_df, ["mile_band"], "fare", quartiles, count="trips")
        .filter(F.col("trips") >= OUTLIER_MIN_BAND_TRIPS)
        .withColumn(
            "fence", F.col("q3") + OUTLIER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
        )
    )
    return (
        join_lookup(trips_df, thresholds_df, ["mile_band"])
        .filter("fare > fence")
        .select(
            "pickup_at",
            "pickup_zone_id",
            "trip_distance",
            "fare_amount",
            "mile_band",
            *(
                from_hundredths(F.col(name)).alias(name)
                for name in ("q1", "q3", "fence")
            ),
        )
    )
