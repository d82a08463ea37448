"""Key-based uniqueness checks, upserts and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicate values."""


def require_unique(df: DataFrame, key: str) -> int:
    """Return the row count, or raise `DuplicateKeyError` if `key` has duplicate values."""
    is_duplicate = F.col("count") > 1
    counts = df.groupBy(key).count()
    key_count, duplicate_count, example = counts.agg(
        F.count("*"), F.count_if(is_duplicate), F.min(F.when(is_duplicate, F.col(key)))
    ).first()
    if duplicate_count:
        raise DuplicateKeyError(
            f"{duplicate_count} values of {key} occur more than once, such as {example!r}"
        )
    return key_count


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with matching rows replaced by `updates` and new rows added. Key matching is null-safe."""
    update_keys = updates.select(*(F.col(key).alias(f"changed_{key}") for key in keys))
    join_condition = [F.col(key).eqNullSafe(F.col(f"changed_{key}")) for key in keys]
    return target.join(update_keys, join_condition, "left_anti").unionByName(updates)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to `order_by`. Map-side aggregation keeps hot keys cheap."""
    value_columns = [name for name in df.columns if name != key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(key).agg(latest.alias("latest")).select(key, "latest.*")
