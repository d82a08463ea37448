"""Handle late-arriving and reissued trip files, which often have schema drift."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.ingest.raw_trips import RawTripTable
from zonelytics.ingest.trip_files import read_trip_file, split_by_file
from zonelytics.ingest.trip_loads import backfill_raw_trips
from zonelytics.sources.datasets import dataset_path
from zonelytics.sources.schemas import (
    TRIP_COLUMNS_WITH_SOURCE_MONTH,
    ColumnTypes,
    conform_to_schema,
)
from zonelytics.sources.scratch import materialize

# Widened to fit every schema seen so far: later files store the passenger count as a double.
COMMON_LAYOUT: ColumnTypes = {
    **TRIP_COLUMNS_WITH_SOURCE_MONTH,
    "passenger_count": "double",
}


def read_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the late-arriving files in `data_dir` into one DataFrame with the common schema."""
    return read_trip_file(
        spark, dataset_path(data_dir, "late_trip_files"), COMMON_LAYOUT
    )


def union_drifted_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original and late-arriving files under the common schema, tagging each row with `delivery`."""
    original_trips = read_trip_file(
        spark, dataset_path(data_dir, "yellow_trips"), COMMON_LAYOUT
    )
    late_trips = read_late_files(spark, data_dir)
    return original_trips.select(F.lit("first").alias("delivery"), "*").unionByName(
        late_trips.select(F.lit("late").alias("delivery"), "*")
    )


def reissue(table: RawTripTable, trips_by_month: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the stored rows of each reissued month, and return a change summary per source file.

    The replacement is atomic across all months. Files that aren't reissued are only counted.
    """
    changes = materialize(_compare_files(table.read(trips_by_month), trips_by_month))
    table.store(trips_by_month)

    stored_counts = (
        table.read().groupBy("source_month").agg(F.count("*").alias("stored_rows"))
    )
    previous_count = F.col("former_rows")
    action = (
        F.when(previous_count.isNull(), "kept")
        .when(previous_count > 0, "replaced")
        .otherwise("added")
    )
    return stored_counts.join(changes, "source_month", "full").select(
        "source_month",
        action.alias("load_action"),
        F.coalesce(previous_count, "stored_rows").alias("rows_before"),
        F.zeroifnull("stored_rows").alias("rows_after"),
        F.zeroifnull("removed").alias("rows_removed"),
        F.zeroifnull("added").alias("rows_added"),
    )


def _compare_files(
    stored_trips: DataFrame, trips_by_month: Mapping[str, DataFrame]
) -> DataFrame:
    """Count previous, removed and added rows per file, including duplicates. Both diffs share one shuffle."""

    def with_sign(df: DataFrame, sign: int) -> DataFrame:
        return conform_to_schema(df, COMMON_LAYOUT).withColumn("sign", F.lit(sign))

    incoming_dfs = (
        with_sign(df.withColumn("source_month", F.lit(month)), 1)
        for month, df in trips_by_month.items()
    )
    return (
        reduce(DataFrame.unionByName, incoming_dfs, with_sign(stored_trips, -1))
        .groupBy(*COMMON_LAYOUT)
        .agg(F.count_if(F.col("sign") < 0).alias("former"), F.sum("sign").alias("gain"))
        .groupBy("source_month")
        .agg(
            F.sum("former").alias("former_rows"),
            F.sum(F.greatest(-F.col("gain"), F.lit(0))).alias("removed"),
            F.sum(F.greatest("gain", F.lit(0))).alias("added"),
        )
    )


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the original files, apply the late-arriving ones, and return a change summary per file."""
    return reissue(
        backfill_raw_trips(spark, data_dir),
        split_by_file(read_late_files(spark, data_dir)),
    )
