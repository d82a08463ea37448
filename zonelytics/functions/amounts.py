"""Fixed-point arithmetic on amounts and distances.

Both arrive as doubles with two decimal places. Floating-point sums depend on how rows are partitioned, so the
jobs sum integer hundredths instead, which is exact, deterministic and much cheaper per row than decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hundredths(column: str) -> Column:
    """Convert a two-decimal column to integer hundredths (cents, for money)."""
    return F.expr(f"bigint(rint({column} * 100))")


def from_hundredths(value: Column) -> Column:
    """Convert hundredths back to a double in the original unit."""
    return value.cast("double") / 100


def exact_sum(column: str) -> Column:
    """Aggregate a two-decimal column to its exact sum, or null if all values are null."""
    return from_hundredths(F.sum(to_hundredths(column)))


def rounded_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers as decimals, rounding half away from zero. Division by zero returns null."""
    decimal_type = "decimal(19,0)"
    return F.round(
        F.try_divide(numerator.cast(decimal_type), denominator.cast(decimal_type)),
        scale,
    )


def exact_mean(column: str) -> Column:
    """Aggregate a two-decimal column to its mean, rounded to two decimal places."""
    return from_hundredths(
        rounded_quotient(F.sum(to_hundredths(column)), F.count(column), 0)
    )
