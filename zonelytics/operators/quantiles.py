"""Exact quantiles computed without shuffling all of a group's rows to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, Fraction],
    count: str,
) -> DataFrame:
    """Return each group's size n as `count` and, for each named quantile p, the value at rank ceil(p * n).

    Rows are first aggregated map-side into a histogram, so cost scales with a group's distinct values.
    This suits discrete values such as cents or seconds. Null values are ignored.
    """
    histogram = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("copies"))
    )
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_counts = histogram.withColumns(
        {
            "position": F.sum("copies").over(running_window),
            "size": F.sum("copies").over(group_window),
        }
    )

    def quantile_expr(fraction: Fraction) -> Column:
        reaches_rank = (
            F.col("position") * fraction.denominator
            >= F.col("size") * fraction.numerator
        )
        return F.min(F.when(reaches_rank, F.col(column)))

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("copies").alias(count),
        *(quantile_expr(fraction).alias(name) for name, fraction in quantiles.items()),
    )
