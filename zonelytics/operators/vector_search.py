"""Exact k-nearest-neighbour search on the `embedding` column, using squared Euclidean distance.

Distances are computed blockwise with NumPy and each task emits only the top `k` hits per query, so the
query-document cross product is never materialized as Spark rows. Ties are broken by the smallest document id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from zonelytics.operators.joins import join_lookup, measure
from zonelytics.operators.kernels import with_hits
from zonelytics.sources.datasets import create_local_dataframe

# Approximate size of each query block and corpus block when the corpus isn't broadcast.
BLOCK_BYTES = 32 * 1024 * 1024


class ExactIndex:
    """A brute-force vector index. Each hit includes all corpus columns except `embedding`."""

    def __init__(
        self, corpus: DataFrame, id_column: str, block_bytes: int = BLOCK_BYTES
    ):
        self._id = id_column
        self._block_bytes = block_bytes
        self._corpus = measure(corpus)
        self._shared = None
        if self._corpus.fits_broadcast:
            self._shared = corpus.sparkSession.sparkContext.broadcast(
                self._corpus.frame.toArrow().sort_by(id_column)
            )

    def search(self, queries: DataFrame, key: str, k: Column | int) -> DataFrame:
        """Replace each query's `embedding` with `hits`: its `k` nearest neighbours, sorted by their `distance`.

        `key` uniquely identifies a query. Queries with a null embedding or `k` below 1 are dropped.
        """
        valid_queries = queries.withColumn("_k", F.lit(k)).where(
            "embedding IS NOT NULL AND _k > 0"
        )
        if (broadcast_corpus := self._shared) is None:
            return self._search_in_blocks(valid_queries, key).drop("_k")
        schema = hits_schema(valid_queries, self._corpus.frame)
        return valid_queries.mapInArrow(
            lambda batches: with_hits(batches, broadcast_corpus.value), schema
        ).drop("_k")

    def _search_in_blocks(self, valid_queries: DataFrame, key: str) -> DataFrame:
        queries = measure(valid_queries)
        list_id = F.lit(0).alias("_list")
        top_k = search_lists(
            queries.frame.select(key, "_k", "embedding", list_id),
            key,
            self._corpus.frame.select("*", list_id),
            self._id,
            [
                (
                    queries.size_bytes / self._block_bytes,
                    self._corpus.size_bytes / self._block_bytes,
                )
            ],
        )
        sorted_hits = F.sort_array(F.collect_list(F.struct("hit_rank", "hit")))["hit"]
        return queries.frame.drop("embedding").join(
            top_k.groupBy(key).agg(sorted_hits.alias("hits")), key
        )


def explode_ranked_hits(results: DataFrame) -> DataFrame:
    """Explode search results into one row per hit, with a 1-based `hit_rank`."""
    query_columns = [name for name in results.columns if name != "hits"]
    exploded = results.select(
        *query_columns, F.posexplode("hits").alias("position", "hit")
    )
    return exploded.select(
        *query_columns, (F.col("position") + 1).alias("hit_rank"), "hit.*"
    )


def hits_schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    """Return the output schema of `with_hits` for the given queries and corpus."""
    hit = StructType(
        [*corpus.drop("embedding").schema, StructField("distance", DoubleType())]
    )
    return StructType(
        [*queries.drop("embedding").schema, StructField("hits", ArrayType(hit))]
    ).toNullable()


def search_lists(
    queries: DataFrame,
    key: str,
    corpus: DataFrame,
    id_column: str,
    list_sizes: Sequence[tuple[float, float]],
) -> DataFrame:
    """Find each query's `_k` nearest documents among those with a matching `_list` id.

    `list_sizes` gives each list's query size and corpus size, in blocks. Each side is split into that
    many shards, and each pair of shards forms one cogroup. Every group therefore fits in a single task,
    even when lists are skewed. Returns `key`, `hit_rank` and the struct `hit`.
    """
    shards = [
        (list_id, *(max(1, math.ceil(size)) for size in sizes))
        for list_id, sizes in enumerate(list_sizes)
    ]
    layout = measure(
        create_local_dataframe(
            queries.sparkSession, shards, "_list bigint, _queries int, _documents int"
        )
    )

    def assign_blocks(
        df: DataFrame, shard_key: str, shard_column: str, replica_column: str
    ) -> DataFrame:
        return (
            join_lookup(df, layout, ["_list"])
            .withColumn(shard_column, F.pmod(F.hash(shard_key), F.col(shard_column)))
            .withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1)),
            )
        )

    block_keys = ["_list", "_queries", "_documents"]
    schema = hits_schema(queries.drop("_list"), corpus.drop("_list"))
    arrow_schema = to_arrow_schema(schema)

    def search_block(block_queries: pa.Table, block_corpus: pa.Table) -> pa.Table:
        documents = block_corpus.drop_columns(block_keys).sort_by(id_column)
        batches = with_hits(
            block_queries.drop_columns(block_keys).to_batches(), documents
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in batches], arrow_schema
        )

    rank_window = Window.partitionBy(key).orderBy("hit.distance", f"hit.{id_column}")
    return (
        assign_blocks(queries, key, "_queries", "_documents")
        .groupBy(*block_keys)
        .cogroup(
            assign_blocks(corpus, id_column, "_documents", "_queries").groupBy(
                *block_keys
            )
        )
        .applyInArrow(search_block, schema)
        .select(key, "_k", F.explode("hits").alias("hit"))
        .withColumn("hit_rank", F.row_number().over(rank_window))
        .where("hit_rank <= _k")
        .select(key, "hit_rank", "hit")
    )
