"""Discover and read monthly trip files, handling schema drift."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.sources import files
from zonelytics.sources.datasets import entry_name, read_conformed
from zonelytics.sources.schemas import TRIP_COLUMNS, ColumnTypes, conform_to_schema

_FILE_MONTH_PATTERN = re.compile(r"(\d{4}-\d{2})(?:\.parquet)?$")


def list_monthly_files(spark: SparkSession, input_dir: str) -> dict[str, str]:
    """Map each month to its source path: a file or folder whose name ends in `yyyy-MM[.parquet]`."""
    paths_by_month = {}
    for name in files.list_entries(spark, input_dir):
        if match := _FILE_MONTH_PATTERN.search(name):
            if match[1] in paths_by_month:
                raise ValueError(
                    f"{input_dir} holds more than one delivery for {match[1]}"
                )
            paths_by_month[match[1]] = f"{input_dir}/{name}"
    return paths_by_month


def read_trip_file(
    spark: SparkSession, path: str, schema: ColumnTypes = TRIP_COLUMNS
) -> DataFrame:
    """Read one trip file and conform it to `schema`; only the declared columns are scanned.

    The source schema is first inferred from the Parquet footer. Forcing `schema` on the reader would fail
    on type drift and, worse, fill a missing column with nulls instead of raising an error.
    """
    return conform_to_schema(spark.read.parquet(path), schema)


def read_monthly_files(
    spark: SparkSession, input_dir: str, paths: Mapping[str, str]
) -> DataFrame:
    """Read `paths`, a subset of the `list_monthly_files` result, into one DataFrame with a `source_month` column."""
    month = F.regexp_extract(
        entry_name(spark, input_dir), _FILE_MONTH_PATTERN.pattern, 1
    ).alias("source_month")
    return read_conformed(spark, list(paths.values()), TRIP_COLUMNS).select(
        month, *TRIP_COLUMNS
    )


def get_source_months(trips: DataFrame) -> list[str]:
    """Return the sorted distinct `source_month` values, one per source file."""
    return sorted(
        month for (month,) in trips.select("source_month").distinct().collect()
    )


def split_by_file(trips: DataFrame) -> dict[str, DataFrame]:
    """Split trips into one DataFrame per `source_month`."""
    return {
        month: trips.filter(F.col("source_month") == month)
        for month in get_source_months(trips)
    }
