"""Approximate nearest-neighbour search for large query sets against a large corpus.

Uses an inverted file (IVF) index (Jegou et al., 2011): documents are assigned to lists by k-means centroid,
and each query probes only the lists of its nearest centroids. The number of probes needed depends on the
data, so it is calibrated against the exact neighbours of a sample of the queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.operators.joins import SizedDataFrame, measure
from zonelytics.operators.kernels import as_lists, to_matrix, nearest_rows, with_hits
from zonelytics.operators.vector_search import BLOCK_BYTES, hits_schema, search_lists
from zonelytics.sources.scratch import materialize

TRAINING_ROWS_PER_LIST = 32
CALIBRATION_QUERIES = 512
LLOYD_ITERATIONS = 8


def approximate_nearest(
    queries: DataFrame,
    key: str,
    corpus: DataFrame,
    id_column: str,
    k: int,
    recall: float = 0.95,
    block_bytes: int = BLOCK_BYTES,
    training_rows_per_list: int = TRAINING_ROWS_PER_LIST,
    calibration_queries: int = CALIBRATION_QUERIES,
) -> DataFrame:
    """Find up to `k` approximate nearest documents for each query with an embedding, targeting the given `recall`.

    Returns `key`, `hit_rank`, `id_column` and the exact squared Euclidean `distance`.

    The number of lists is the square root of the document count, and every document is indexed. Sampling is only
    used to train the centroids (about `training_rows_per_list` rows each) and to calibrate the number of probes
    (at most `calibration_queries` queries).
    """
    # Keep at most k duplicates of each embedding, since only the k smallest ids can be returned.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy(id_column)
    )
    documents = measure(
        corpus.select(id_column, "embedding", duplicate_rank.alias("_n"))
        .filter(f"_n <= {k}")
        .drop("_n")
    )
    valid_queries = measure(
        queries.filter("embedding IS NOT NULL").select(
            key, F.lit(k).alias("_k"), "embedding"
        )
    )

    centroids, num_probes = np.empty((0, 0)), 1
    if valid_queries.rows and documents.rows:
        centroids = _train_centroids(documents, id_column, training_rows_per_list)
        sample = (
            _sample_by_hash(valid_queries, key, 2 * calibration_queries)
            .orderBy(F.xxhash64(key), key)
            .limit(calibration_queries)
        )
        num_probes = _calibrate_num_probes(
            sample.toArrow(), documents, id_column, centroids, k, recall
        )

    def assign_lists(
        vectors: SizedDataFrame, lists_per_row: int
    ) -> tuple[DataFrame, list[float]]:
        """Assign rows to their nearest lists and return them with the size of each list in blocks."""
        assigned = materialize(
            vectors.frame.withColumn("_lists", _nearest_lists(centroids, lists_per_row))
        )
        exploded = assigned.withColumn("_list", F.explode("_lists")).drop("_lists")
        counts = dict(exploded.groupBy("_list").count().collect())
        blocks_per_row = vectors.size_bytes / max(vectors.rows, 1) / block_bytes
        return exploded, [
            counts.get(list_id, 0) * blocks_per_row for list_id in range(len(centroids))
        ]

    (query_lists, query_blocks), (doc_lists, doc_blocks) = assign_lists(
        valid_queries, num_probes
    ), assign_lists(documents, 1)
    ranked_hits = search_lists(
        query_lists, key, doc_lists, id_column, list(zip(query_blocks, doc_blocks))
    )
    return ranked_hits.filter(F.col("hit_rank") <= k).select(key, "hit_rank", "hit.*")


def _sample_by_hash(
    sized_df: SizedDataFrame, id_column: str, sample_size: int
) -> DataFrame:
    """Sample about `sample_size` rows deterministically by hashing `id_column`."""
    return sized_df.frame.filter(
        F.abs(F.xxhash64(id_column) / 2.0**63) <= sample_size / sized_df.rows
    )


def _train_centroids(
    documents: SizedDataFrame, id_column: str, rows_per_list: int
) -> np.ndarray:
    """Train k-means centroids on a sample of the documents and drop those with empty clusters."""
    num_lists = max(2, math.isqrt(documents.rows))
    sample = _sample_by_hash(documents, id_column, num_lists * rows_per_list)
    # k-means initialization depends on partitioning and row order, so fix both for reproducibility.
    num_partitions = sample.sparkSession.sparkContext.defaultParallelism
    training = materialize(
        sample.repartition(num_partitions, id_column).sortWithinPartitions(id_column)
    )
    kmeans = KMeans(
        k=num_lists, maxIter=LLOYD_ITERATIONS, initMode="random", seed=0, solver="row"
    )
    centroids = np.array(
        kmeans.fit(
            training.select(array_to_vector("embedding").alias("features"))
        ).clusterCenters()
    )
    non_empty_lists = (
        training.select(F.explode(_nearest_lists(centroids, 1))).distinct().collect()
    )
    return centroids[sorted(list_id for (list_id,) in non_empty_lists)]


def _calibrate_num_probes(
    sample: pa.Table,
    documents: SizedDataFrame,
    id_column: str,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Return the fewest probes that reach `recall` on the sample, using exact neighbours from one corpus scan."""
    queries = pa.table(
        {
            "query": np.arange(sample.num_rows),
            "_k": sample["_k"],
            "embedding": sample["embedding"],
        }
    )
    corpus = documents.frame.withColumn("vector", F.col("embedding"))

    def search_batches(batches):
        for batch in batches:
            yield from with_hits(
                queries.to_batches(), pa.table(batch).sort_by(id_column)
            )

    rank_window = Window.partitionBy("query").orderBy("distance", id_column)
    neighbours = (
        corpus.mapInArrow(
            search_batches,
            hits_schema(corpus.selectExpr("0L AS query", "0 AS _k"), corpus),
        )
        .select("query", F.inline("hits"))
        .withColumn("hit_rank", F.row_number().over(rank_window))
        .filter(F.col("hit_rank") <= k)
        .toArrow()
    )
    probe_order = nearest_rows(
        to_matrix(sample["embedding"]), centroids, len(centroids)
    )
    neighbour_list_ids = nearest_rows(
        to_matrix(neighbours["vector"]), centroids, 1
    ).ravel()
    probe_ranks = np.argsort(probe_order, axis=1)[
        neighbours["query"].to_numpy(), neighbour_list_ids
    ]
    return int(np.quantile(probe_ranks, recall, method="higher")) + 1


def _nearest_lists(centroids: np.ndarray, lists_per_row: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def nearest_lists(embeddings: pa.Array) -> pa.Array:
        return as_lists(nearest_rows(to_matrix(embeddings), centroids, lists_per_row))

    return nearest_lists("embedding")
