"""Distributed row numbering for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.operators.joins import join_lookup
from zonelytics.sources.scratch import materialize


def number_rows(
    df: DataFrame, key: str, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` must be a total order and `key` must be non-null.

    Equivalent to `row_number`, but rows are range-partitioned so that a large group is spread across many
    tasks. Only a group's per-partition row counts are summed in a single task.
    """
    sorted_df = materialize(
        df.orderBy(key, *order_by).withColumns(
            {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(key, "_part").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    offset = F.sum("_rows").over(Window.partitionBy(key).orderBy("_part")) - F.col(
        "_last"
    )
    joined = join_lookup(
        sorted_df,
        partition_stats.select(key, "_part", offset.alias("_shift")),
        [key, "_part"],
        salts=1,
    )
    return joined.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_column)
    )
