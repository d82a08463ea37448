"""Export a metric result to CSV files, with a text preview for a user or an LLM."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.text import csv_field
from zonelytics.metrics.layer import MetricLayer, Request
from zonelytics.periods import REPORT_DATE
from zonelytics.sources import files
from zonelytics.sources.datasets import create_local_dataframe
from zonelytics.sources.scratch import materialize, new_scratch_path

PREVIEW_CHARS = 6000


def write_csv(
    result: DataFrame, ordering: Sequence[Column], output_dir: str
) -> DataFrame:
    """Write the sorted result as UTF-8 CSV to `output_dir/metric_result`, with a header in each part file.

    Returns a one-row summary of the result rendered as a single CSV string: `result_rows`, `total_chars`,
    and the first `PREVIEW_CHARS` characters as `csv_text`.
    """
    materialized_df = materialize(result)
    sorted_df = materialized_df.orderBy(*ordering) if ordering else materialized_df
    _overwrite_result(sorted_df, output_dir, header=True)

    header = ",".join(result.columns) + "\n"
    line = F.concat(
        F.concat_ws(",", *(csv_field(F.col(name)) for name in result.columns)),
        F.lit("\n"),
    )
    # Every line has at least one character, so PREVIEW_CHARS lines are enough to fill the preview.
    preview_lines = (
        sorted_df.limit(PREVIEW_CHARS)
        .select(F.substring(line, 1, PREVIEW_CHARS))
        .collect()
    )
    return materialized_df.agg(
        F.count("*").alias("result_rows"),
        (F.zeroifnull(F.sum(F.length(line))) + len(header)).alias("total_chars"),
        F.lit(
            "".join([header, *(text for (text,) in preview_lines)])[:PREVIEW_CHARS]
        ).alias("csv_text"),
    )


def _overwrite_result(df: DataFrame, output_dir: str, header: bool) -> None:
    files.claim_output_folder(df.sparkSession, output_dir)
    writer = df.write.mode("overwrite").options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(f"{output_dir}/metric_result", header=header, escape='"', lineSep="\n")


def export_request(
    layer: MetricLayer,
    output_dir: str,
    metrics: str,
    group_by: str = "",
    order_by: str = "",
    limit: int = 0,
) -> DataFrame:
    """Run an ad hoc request, export it to CSV and return the `write_csv` summary.

    Ties are broken by the dimensions, in column order. The previous output is first overwritten with an
    empty result, so a failed request can't leave stale rows.
    """
    spark = layer.trips.sparkSession
    _overwrite_result(
        create_local_dataframe(spark, [], "line string"), output_dir, header=False
    )
    request = Request.parse(spark, metrics, group_by, order_by, limit)
    return write_csv(
        layer.answer(request), request.ordering(request.dimensions), output_dir
    )


def export_metric_csv(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Export trip counts by zone name and month, highest first, and return the summary with the CSV preview."""
    layer = MetricLayer.over(spark, data_dir, run_date)
    output_dir = new_scratch_path(spark, "metric_csv")
    return export_request(
        layer,
        output_dir,
        "total_trips",
        "pickup_zone__zone_name,metric_time__month",
        "-total_trips",
    )
