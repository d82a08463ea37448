"""Helpers for processing DataFrame text columns in Python in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from zonelytics.operators.joins import join_lookup

Item = TypeVar("Item")

CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 1024


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def unused_column_name(df: DataFrame) -> str:
    """Return a name that doesn't collide with any column in `df`."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a document join key that handles null ids and ids shared by different texts."""
    return F.struct(
        column(id_col).cast("bigint").alias("id"),
        F.xxhash64(utf8(text_col)).alias("digest"),
    )


def chunked(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, ending each chunk once its total size reaches `limit`."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting about `CHUNK_BYTES` at a time."""
    for batch in batches:
        step = 1 + batch.num_rows * CHUNK_BYTES // max(batch.nbytes, 1)
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(values.to_pylist() for values in batch.slice(start, step).columns)
            )


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Group texts into chunks of about `CHUNK_BYTES` without splitting any text."""
    return chunked(
        (text.as_py() for text in texts),
        lambda text: len(text) + _BYTES_PER_ROW,
        CHUNK_BYTES,
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Append the struct's fields, listed in `field_names`, replacing any existing columns with those names.

    Filters can't be pushed down through `inline`, so an expensive struct is evaluated only once.
    """
    temp_col = unused_column_name(df) + "result"
    return (
        df.withColumn(temp_col, struct)
        .drop(*field_names)
        .select("*", F.inline(F.array(temp_col)))
        .drop(temp_col)
    )


def left_join_results(
    docs: DataFrame, key: Column, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join `results` (unique key, value) to `docs`. Return the joined DataFrame and the value column name."""
    prefix = unused_column_name(docs)
    key_col = f"{prefix}key"
    value_col = f"{prefix}value"
    return (
        join_lookup(
            docs.withColumn(key_col, key),
            results.toDF(key_col, value_col),
            [key_col],
            "left",
            salts=1,
        ).drop(key_col),
        value_col,
    )


class DeferredCall:
    """Defers a call until unpickling, so that its result is built and stored only on the workers."""

    def __init__(self, factory: Callable, *args: object) -> None:
        self._call = factory, args

    def __reduce__(self) -> tuple:
        return self._call


def annotate(
    docs: DataFrame,
    text_col: str,
    annotator: Callable[[list[bytes]], Iterable],
    schema: str,
) -> DataFrame:
    """Append the columns in `schema` using `annotator`, which maps a list of UTF-8 texts to one sequence per column.

    `annotator` is broadcast along with any model it captures, which must be of bounded size. Each Python worker
    deserializes it once, so anything it caches is reused by that worker's later tasks.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))
    broadcast = docs.sparkSession.sparkContext.broadcast(
        DeferredCall(cloudpickle.loads, cloudpickle.dumps(annotator))
    )

    @F.arrow_udf(struct)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotate_fn = broadcast.value
        for batch in batches:
            for chunk in text_chunks(batch):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(annotate_fn(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(docs, annotate_udf(utf8(text_col)), struct.names)
