"""Validate raw metric requests against the governed metrics and dimensions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.text import format_template, parse_name_list
from zonelytics.metrics.definitions import DIMENSIONS, METRICS
from zonelytics.sources.datasets import create_local_dataframe, read_dataset

# Error message templates for rejected requests, keyed by status.
ERROR_MESSAGES = {
    "no_metric": f"Name at least one metric: {', '.join(METRICS)}.",
    "unknown_metric": f"There is no metric '{{unknown_name}}'. Choose from: {', '.join(METRICS)}.",
    "unknown_dimension": f"There is no dimension '{{unknown_name}}'. Choose from: {', '.join(DIMENSIONS)}.",
    "bad_order": "Cannot order by '{order_name}': it is not among the requested metrics and dimensions.",
    "bad_limit": "The limit cannot be negative; use 0 for all rows.",
}


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate requests, adding the parsed fields, a `status` and an `error` message (null if `ok`)."""

    def first_unknown_sql(names_expr: str, valid_names: Iterable[str]) -> str:
        return (
            f"get(array_except({names_expr}, split('{','.join(valid_names)}', ',')), 0)"
        )

    if "filters" not in requests.columns:
        requests = requests.selectExpr(
            "*", "CAST(NULL AS map<string,array<string>>) AS filters"
        )
    status = """
        CASE WHEN size(metric_names) = 0 THEN 'no_metric'
             WHEN unknown_metric IS NOT NULL THEN 'unknown_metric'
             WHEN unknown_dimension IS NOT NULL THEN 'unknown_dimension'
             WHEN NOT array_contains(metric_names || dimension_names, order_name) THEN 'bad_order'
             WHEN row_limit < 0 THEN 'bad_limit'
             ELSE 'ok' END"""
    placeholders = {name: F.col(name) for name in ("unknown_name", "order_name")}
    messages = (
        F.when(F.col("status") == name, format_template(text, placeholders))
        for name, text in ERROR_MESSAGES.items()
    )
    return (
        requests.withColumns(
            {
                "metric_names": parse_name_list("metrics"),
                "dimension_names": parse_name_list("group_by"),
            }
        )
        .selectExpr(
            "*",
            "coalesce(map_keys(filters), array()) AS filter_names",
            "regexp_replace(nullif(trim(order_by), ''), '^-', '') AS order_name",
            "startswith(trim(order_by), '-') IS TRUE AS descending",
        )
        .selectExpr(
            "*",
            f"{first_unknown_sql('metric_names', METRICS)} AS unknown_metric",
            f"{first_unknown_sql('dimension_names || filter_names', DIMENSIONS)} AS unknown_dimension",
        )
        .selectExpr(
            "* EXCEPT (unknown_metric, unknown_dimension)",
            f"{status} AS status",
            "if(size(metric_names) > 0, coalesce(unknown_metric, unknown_dimension), NULL) AS unknown_name",
        )
        .withColumn("error", F.coalesce(*messages))
    )


def validate_metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed names and validation status of each saved request."""
    validated_requests = check_requests(
        read_dataset(spark, data_dir, "metric_requests")
    )
    return validated_requests.select(
        "request_id", "metric_names", "dimension_names", "status", "unknown_name"
    )


def list_metrics(spark: SparkSession) -> DataFrame:
    """List the governed metrics with their kind, label, inputs and description."""
    return create_local_dataframe(
        spark,
        [
            (m.name, m.kind, m.label, m.numerator, m.denominator, m.description)
            for m in METRICS.values()
        ],
        "metric string, kind string, label string, numerator string, denominator string, description string",
    )


def metric_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the governed metrics with the number of saved requests, valid or not, that reference each."""
    metric_refs = read_dataset(spark, data_dir, "metric_requests").select(
        F.explode(parse_name_list("metrics")).alias("metric")
    )
    usage = metric_refs.groupBy("metric").agg(F.count("*").alias("requests"))
    return list_metrics(spark).join(usage, "metric", "left").fillna({"requests": 0})
