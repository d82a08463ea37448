"""Data quality gates for trips: row-level quarantine and file-level validation before publishing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.models.staging import clean_trips
from zonelytics.periods import REPORT_DATE, Period, reporting_window
from zonelytics.session import run_concurrently
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.schemas import TRIP_COLUMNS_WITH_SOURCE_MONTH
from zonelytics.sources.scratch import materialize, new_scratch_path
from zonelytics.sources.tables import PartitionedTable, Table, create_scratch_table


def trip_rejection_reasons(window: Period) -> Column:
    """Return an array of all rejection reasons for a raw trip, empty if the trip is valid."""
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    rules = {
        "null_fare": F.isnull("fare_amount"),
        "negative_fare": F.col("fare_amount") < 0,
        "null_distance": F.isnull("trip_distance"),
        "negative_distance": F.col("trip_distance") < 0,
        "null_pickup": pickup.isNull(),
        "outside_window": ~window.holds(pickup),
        "null_dropoff": dropoff.isNull(),
        "dropoff_before_pickup": dropoff < pickup,
    }
    return F.array_remove(
        F.array(
            *(F.when(failed, reason).otherwise("") for reason, failed in rules.items())
        ),
        "",
    )


def quarantine(
    raw_df: DataFrame, window: Period, clean: Table, rejected: Table
) -> DataFrame:
    """Overwrite the clean and rejected tables so each raw trip is in exactly one, and return the rejected rows."""
    rejected_df = raw_df.select(
        *TRIP_COLUMNS_WITH_SOURCE_MONTH, trip_rejection_reasons(window).alias("reasons")
    ).filter(F.size("reasons") > 0)
    outputs = {
        rejected: rejected_df,
        clean: clean_trips(raw_df, window, "source_month"),
    }
    return run_concurrently(
        raw_df.sparkSession, lambda table: table.replace(outputs[table]), outputs
    )[0]


def validate_files(raw_df: DataFrame) -> DataFrame:
    """Return each file's source test failure counts and its `status`: `held`, `warned` or `passed`."""
    error_count = F.col("null_pickups") + F.col("null_dropoffs") + F.col("null_totals")
    status = (
        F.when(error_count > 0, "held")
        .when(F.col("wrong_order") > 0, "warned")
        .otherwise("passed")
    )
    return (
        raw_df.groupBy("source_month")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(F.isnull("tpep_pickup_datetime")).alias("null_pickups"),
            F.count_if(F.isnull("tpep_dropoff_datetime")).alias("null_dropoffs"),
            F.count_if(F.isnull("total_amount")).alias("null_totals"),
            F.count_if(
                F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")
            ).alias("wrong_order"),
        )
        .withColumn("status", status)
    )


def publish_files(raw_df: DataFrame, window: Period, path: str) -> DataFrame:
    """Publish the clean trips of each file that isn't `held` to `path`, with one partition per file.

    The existing partition of a `held` file is left unchanged. Returns the validation results with published row counts.
    """
    spark = raw_df.sparkSession
    validation_df = materialize(validate_files(raw_df))
    accepted_months = [
        row.source_month
        for row in validation_df.filter(F.col("status") != "held").collect()
    ]
    trips_df = clean_trips(raw_df, window, "source_month")
    published_table = PartitionedTable(
        spark, path, "source_month", trips_df.schema.toDDL()
    )
    published_table.replace_many(accepted_months, trips_df)
    row_counts_df = (
        published_table.read()
        .groupBy("source_month")
        .agg(F.count("*").alias("published_rows"))
    )
    return validation_df.join(row_counts_df, "source_month", "left").fillna(
        {"published_rows": 0}
    )


def quarantine_bad_trips(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Split trips into clean and quarantine tables, and return the quarantined rows with their rejection reasons."""
    return quarantine(
        read_dataset(spark, data_dir, "yellow_trips"),
        reporting_window(run_date),
        clean=create_scratch_table(spark, "clean_trips"),
        rejected=create_scratch_table(spark, "quarantined_trips"),
    )


def publish_checked_months(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Validate each monthly file, publish those without errors, and return the results for all files."""
    raw_df = read_dataset(spark, data_dir, "yellow_trips")
    return publish_files(
        raw_df, reporting_window(run_date), new_scratch_path(spark, "published_trips")
    )
