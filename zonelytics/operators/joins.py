"""Join helpers that choose a broadcast or sort-merge join based on the measured lookup size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from zonelytics.sources.scratch import checkpoint_with_metrics

BROADCAST_BYTES_KEY = "spark.zonelytics.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
NUM_SALTS = 16

# Per-row hash table overhead (header, pointer and slots), which dominates memory use for narrow rows.
_HASH_ENTRY_BYTES = 64


@dataclass(frozen=True)
class SizedDataFrame:
    """A checkpointed DataFrame with its row count and approximate in-memory size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        threshold = self.frame.sparkSession.conf.get(
            BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size_bytes + self.rows * _HASH_ENTRY_BYTES <= int(threshold)

    def renamed(self, *columns: str) -> SizedDataFrame:
        """Return a copy with the columns renamed by position."""
        return SizedDataFrame(self.frame.toDF(*columns), self.rows, self.size_bytes)


def _size_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Return SQL that estimates a value's size in bytes: one word per field plus variable-length data."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_sql(f"{expr}.`{f.name}`", f.dataType, depth)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item, acc = f"item{depth}", f"total{depth}"
        merge_sql = f"({acc}, {item}) -> {acc} + {_size_sql(item, data_type.elementType, depth + 1)}"
        return f"coalesce(aggregate({expr}, 24L, {merge_sql}), 8L)"
    return "8L"


def measure(df: DataFrame) -> SizedDataFrame:
    """Checkpoint a DataFrame and measure its row count and size.

    Catalyst's size estimate isn't a safe upper bound because it ignores the row fan-out from `explode`.
    """
    row_size_sql = " + ".join(
        _size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    checkpointed, (row_count, size_bytes) = checkpoint_with_metrics(
        df, "count(*)", f"sum({row_size_sql})"
    )
    return SizedDataFrame(checkpointed, row_count, size_bytes or 0)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup. Supports inner, left, left semi and left anti joins.

    A lookup within the broadcast threshold is broadcast to avoid shuffling the facts. A larger one uses a
    sort-merge join with salted keys to spread hot keys across tasks. Pass `salts=1` when the join key is
    unique in `facts` to avoid replicating the lookup.
    """
    lookup = lookup if isinstance(lookup, SizedDataFrame) else measure(lookup)
    if lookup.fits_broadcast:
        return facts.join(F.broadcast(lookup.frame), list(keys), how)
    if salts == 1:
        return facts.join(lookup.frame.hint("merge"), list(keys), how)
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % salts)
    salted_lookup = lookup.frame.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted_facts.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def relabel(df: DataFrame, column: str, labels: SizedDataFrame) -> DataFrame:
    """Replace values in `column` using the (old, new) pairs in `labels`. Unmatched values are unchanged."""
    labelled = join_lookup(df, labels.renamed(column, "_label"), [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
