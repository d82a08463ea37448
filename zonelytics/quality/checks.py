"""Declarative data tests. All row-level tests for a table run in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Severity = Literal["error", "warn"]

RESULT_SCHEMA = "layer string, test_name string, severity string, rows_checked bigint, failures bigint, status string"


class DataTestError(RuntimeError):
    """Raised when a data test with severity `error` fails."""


@dataclass(frozen=True)
class RowCheck:
    """A check that counts rows matching the SQL `condition` as failures. `column` and `kind` are catalogue metadata."""

    name: str
    condition: str
    severity: Severity = "error"
    column: str | None = None
    kind: str = "custom"


@dataclass(frozen=True)
class UniqueCheck:
    """A check that counts each duplicated value of `column` as one failure. Nulls pass."""

    name: str
    column: str
    severity: Severity = "error"
    kind: ClassVar[str] = "unique"


Check = RowCheck | UniqueCheck


@dataclass(frozen=True)
class SubsetChecks:
    """Checks that apply only to rows matching the SQL `condition`, reported under `layer`."""

    layer: str
    checks: Sequence[Check]
    condition: str


def not_null(name: str, column: str, severity: Severity = "error") -> RowCheck:
    return RowCheck(name, f"{column} IS NULL", severity, column, "not_null")


def in_range(
    name: str,
    column: str,
    low: float | None = None,
    high: float | None = None,
    severity: Severity = "error",
) -> RowCheck:
    """Create a check that `column` is within the given inclusive bounds. Nulls pass."""
    out_of_range = [
        f"{column} {op} {bound}"
        for op, bound in (("<", low), (">", high))
        if bound is not None
    ]
    if not out_of_range:
        raise ValueError(f"{name} needs a lower or an upper bound")
    return RowCheck(name, " OR ".join(out_of_range), severity, column, "accepted_range")


def run_checks(
    df: DataFrame, layer: str, checks: Sequence[Check], *subsets: SubsetChecks
) -> DataFrame:
    """Run the checks and return one result row for each, with a `status` of `pass`, `warn` or `fail`.

    Row-level checks in `subsets` are evaluated in the same pass over `df`.
    """
    row_checks, results = [], []
    for subset in (SubsetChecks(layer, checks, "true"), *subsets):
        in_subset = F.expr(subset.condition)
        for check in dict.fromkeys(
            check for check in subset.checks if isinstance(check, RowCheck)
        ):
            failures = F.count_if(in_subset & F.expr(check.condition))
            row_checks.append(
                _result_struct(subset.layer, check, F.count_if(in_subset), failures)
            )
        for check in (
            check for check in subset.checks if isinstance(check, UniqueCheck)
        ):
            value_counts = (
                df.filter(in_subset).groupBy(F.col(check.column).alias("value")).count()
            )
            duplicates = F.count_if(F.col("value").isNotNull() & (F.col("count") > 1))
            results.append(
                _aggregate_results(
                    value_counts,
                    [
                        _result_struct(
                            subset.layer,
                            check,
                            F.zeroifnull(F.sum("count")),
                            duplicates,
                        )
                    ],
                )
            )
    if row_checks:
        results.insert(0, _aggregate_results(df, row_checks))
    status = (
        F.when(F.col("failures") == 0, "pass")
        .when(F.col("severity") == "warn", "warn")
        .otherwise("fail")
    )
    return reduce(DataFrame.unionByName, results).withColumn("status", status)


def _result_struct(
    layer: str, check: Check, rows_checked: Column, failures: Column
) -> Column:
    return F.struct(
        F.lit(layer).alias("layer"),
        F.lit(check.name).alias("test_name"),
        F.lit(check.severity).alias("severity"),
        rows_checked.alias("rows_checked"),
        failures.alias("failures"),
    )


def _aggregate_results(df: DataFrame, results: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def failed_tests(results: Iterable[Row]) -> list[str]:
    """Return the tests with status `fail`, formatted as `layer.test_name`. Warnings are excluded."""
    return [
        f"{result.layer}.{result.test_name}"
        for result in results
        if result.status == "fail"
    ]


def raise_on_failure(results: Iterable[Row]) -> None:
    if failed := failed_tests(results):
        raise DataTestError(f"failed data tests: {', '.join(failed)}")
