"""Batch evaluation of metric requests in a single scan of the trips.

A request's *grain* is the set of dimensions that it groups or filters by. Trips are aggregated once at
the finest grain needed, then rolled up to each distinct grain and joined to the requests.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.metrics.definitions import (
    DIMENSIONS,
    MEASURES,
    METRICS,
    metric_columns,
    rolled_up_measures,
)
from zonelytics.metrics.layer import MetricLayer, sort_key
from zonelytics.metrics.requests import check_requests
from zonelytics.operators.joins import join_lookup, measure
from zonelytics.operators.ranking import number_rows
from zonelytics.periods import REPORT_DATE
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.scratch import materialize

# Sets of dimensions are encoded as bitmasks, with one bit per dimension.
_DIMENSION_BITS = {name: 1 << position for position, name in enumerate(DIMENSIONS)}

# Grains with the same high-cardinality dimensions are rolled up from a common parent.
_HIGH_CARDINALITY_MASK = (
    _DIMENSION_BITS["metric_time__day"] | _DIMENSION_BITS["pickup_zone__zone_name"]
)

# Largest per-request row limit that Spark pushes down to each task before the shuffle.
_MAX_PUSHDOWN_LIMIT = 1000

_REQUEST_COLUMNS = (
    "request_id",
    "metric_names",
    "order_name",
    "descending",
    "row_limit",
    "is_short",
)


@dataclass(frozen=True)
class BatchResults:
    """Result rows for accepted requests, plus the status and error message of each rejected request."""

    results: DataFrame
    rejected: DataFrame


def answer_requests(layer: MetricLayer, requests: DataFrame) -> BatchResults:
    """Evaluate requests with columns `request_id`, `metrics`, `group_by`, `order_by` and `row_limit`.

    An optional `filters` column maps dimension names to their allowed values, as strings.
    Every result row has a column for each dimension and metric (null if not requested) and
    its `row_no` within the request.
    """
    validated = check_requests(requests)
    return BatchResults(
        results=_compute_results(layer, validated.filter("status = 'ok'")),
        rejected=validated.filter("status != 'ok'").select(
            "request_id", "status", "error"
        ),
    )


def _dimension_mask_sql(names_sql: str) -> str:
    """Build SQL that converts an array of dimension names to a bitmask."""
    return " + ".join(
        f"if(array_contains({names_sql}, '{name}'), {bit}, 0)"
        for name, bit in _DIMENSION_BITS.items()
    )


def _masked_dimension_sql(mask: str, dimension: str) -> str:
    """Build SQL that returns a dimension's value if its bit is set in `mask`, and null otherwise."""
    return f"if({mask} & {_DIMENSION_BITS[dimension]} > 0, {dimension}, NULL)"


def _compute_results(layer: MetricLayer, accepted: DataFrame) -> DataFrame:
    requests = measure(_explode_filter_combinations(accepted))
    # Safe to collect for any request count: there are at most 3 ** len(DIMENSIONS) (grain, filter mask) pairs.
    by_grain = requests.frame.groupBy("grain").agg(
        F.collect_set("filtered").alias("filtered"),
        F.max(F.when(F.col("is_short"), F.col("row_limit")).otherwise(0)).alias(
            "longest_short"
        ),
        F.bool_and("is_short").alias("all_short"),
    )
    grain_stats = by_grain.collect()
    filter_masks = {row.grain: row.filtered for row in grain_stats} or {0: [0]}
    group_values = ", ".join(
        f"string({_masked_dimension_sql('filtered', name)})" for name in DIMENSIONS
    )
    aggregates = (
        _aggregate_by_grain(layer, sorted(filter_masks))
        .selectExpr(
            "*", f"explode({_mask_lookup_sql(filter_masks, 'grain')}) AS filtered"
        )
        .selectExpr("*", f"array({group_values}) AS filter_values")
    )
    matched = join_lookup(
        aggregates, requests, ["grain", "filtered", "filter_values"]
    ).selectExpr(
        *_REQUEST_COLUMNS,
        *(f"{_masked_dimension_sql('grouped', name)} AS {name}" for name in DIMENSIONS),
        *MEASURES,
    )
    if any(map(any, filter_masks.values())):
        matched = matched.groupBy(*_REQUEST_COLUMNS, *DIMENSIONS).agg(
            *rolled_up_measures()
        )
    rows = matched.select(*_REQUEST_COLUMNS, *DIMENSIONS, *metric_columns())
    max_short_limit = max((row.longest_short for row in grain_stats), default=0)
    numbered = _add_row_numbers(
        rows, max_short_limit, all(row.all_short for row in grain_stats)
    )
    return numbered.filter("row_limit = 0 OR row_no <= row_limit").selectExpr(
        "request_id",
        "row_no",
        *DIMENSIONS,
        *(
            f"if(array_contains(metric_names, '{name}'), {name}, NULL) AS {name}"
            for name in METRICS
        ),
    )


def _explode_filter_combinations(accepted: DataFrame) -> DataFrame:
    """Explode each request into one row per combination of allowed filter values, to enable an equi-join."""
    combinations = accepted.selectExpr("*", "zeroifnull(row_limit) AS _limit")
    for name in DIMENSIONS:
        combinations = combinations.selectExpr(
            "*", f"explode_outer(array_distinct(filters['{name}'])) AS {name}"
        )
    return combinations.filter(
        "NOT exists(map_values(filters), allowed -> size(allowed) = 0) IS TRUE"
    ).selectExpr(
        "request_id",
        "metric_names",
        "order_name",
        "descending",
        "_limit AS row_limit",
        f"_limit BETWEEN 1 AND {_MAX_PUSHDOWN_LIMIT} AS is_short",
        f"{_dimension_mask_sql('dimension_names')} AS grouped",
        f"{_dimension_mask_sql('dimension_names || filter_names')} AS grain",
        f"{_dimension_mask_sql('filter_names')} AS filtered",
        f"array({', '.join(DIMENSIONS)}) AS filter_values",
    )


def _mask_lookup_sql(masks: dict[int, list[int]], key: str) -> str:
    """Build SQL that looks up the list of bitmasks for `key` in `masks`."""
    return f"from_json('{json.dumps(masks)}', 'map<string,array<int>>')[string({key})]"


def _aggregate_by_grain(layer: MetricLayer, grains: list[int]) -> DataFrame:
    """Aggregate measures at each grain, with nulls for dimensions outside the grain.

    This emulates GROUPING SETS with `explode`. Native GROUPING SETS generates code for every set, which is
    slower with dozens of sets, and would roll up every grain from the finest one.
    """
    parents = {grain & _HIGH_CARDINALITY_MASK: 0 for grain in grains}
    for grain in grains:
        parents[grain & _HIGH_CARDINALITY_MASK] |= grain
    children = {
        parent: [grain for grain in grains if grain & _HIGH_CARDINALITY_MASK == mask]
        for mask, parent in parents.items()
    }
    used_dims = [
        name
        for name, bit in _DIMENSION_BITS.items()
        if any(grain & bit for grain in grains)
    ]
    dimension_exprs = [
        (
            f"{_masked_dimension_sql('grain', name)} AS {name}"
            if name in used_dims
            else f"CAST(NULL AS {dimension.data_type}) AS {name}"
        )
        for name, dimension in DIMENSIONS.items()
    ]

    def explode_grains(totals: DataFrame, target_grains: Column) -> DataFrame:
        return totals.withColumn("grain", F.explode(target_grains)).selectExpr(
            "grain", *dimension_exprs, *MEASURES
        )

    def sum_measures(totals: DataFrame) -> DataFrame:
        return totals.groupBy("grain", *DIMENSIONS).agg(*rolled_up_measures())

    by_parent = sum_measures(
        explode_grains(layer.subtotals(used_dims), F.lit(list(children)))
    )
    # Guarantees a grand total row even when there are no trips, without affecting the sums.
    placeholder = layer.trips.sparkSession.sql("SELECT 0 AS grain")
    by_grain = explode_grains(by_parent, F.expr(_mask_lookup_sql(children, "grain")))
    return sum_measures(by_grain.unionByName(placeholder, allowMissingColumns=True))


def _add_row_numbers(
    rows: DataFrame, max_short_limit: int, all_short: bool
) -> DataFrame:
    """Add `row_no` without sorting all rows of a request in a single task.

    Requests eligible for limit pushdown (`is_short`) are truncated to `max_short_limit` rows.
    """
    rows = rows if all_short else materialize(rows)
    row_no = F.row_number().over(
        Window.partitionBy("request_id").orderBy(*_row_order())
    )
    top_rows = (
        rows.filter("is_short")
        .withColumn("row_no", row_no)
        .filter(F.col("row_no") <= max_short_limit)
    )
    top_rows = top_rows.withColumn("row_no", F.col("row_no").cast("bigint"))
    if all_short:
        return top_rows
    return top_rows.unionByName(
        number_rows(rows.filter("NOT is_short"), "request_id", _row_order(), "row_no")
    )


def _row_order() -> list[Column]:
    """Return sort keys for every possible `order_by`, followed by tie-breakers. Unrequested keys evaluate to null."""
    numeric_templates = {"date": "unix_date({})", "int": "{}"}
    branches_by_type: dict[str, list[str]] = {
        "double": [f"WHEN '{name}' THEN {sort_key(name)}" for name in METRICS]
    }
    for name, dimension in DIMENSIONS.items():
        value = numeric_templates.get(dimension.data_type, "{}").format(name)
        sort_type = (
            "bigint"
            if dimension.data_type in numeric_templates
            else dimension.data_type
        )
        branches_by_type.setdefault(sort_type, []).append(f"WHEN '{name}' THEN {value}")
    sort_cols = []
    for key in (
        f"CASE order_name {' '.join(branches)} END"
        for branches in branches_by_type.values()
    ):
        sort_cols += [
            F.expr(f"if(descending, NULL, {key})").asc(),
            F.expr(f"if(descending, {key}, NULL)").desc(),
        ]
    return [*sort_cols, *map(F.asc, DIMENSIONS)]


def answer_metric_requests(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the result rows for all valid saved requests."""
    requests = read_dataset(spark, data_dir, "metric_requests")
    return answer_requests(
        MetricLayer.over(spark, data_dir, run_date), requests
    ).results
