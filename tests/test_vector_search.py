import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, collect_sorted_tuples
from zonelytics.operators.approximate_search import approximate_nearest
from zonelytics.operators.vector_search import ExactIndex, explode_ranked_hits
from zonelytics.retrieval.search import approx_venue_search
from zonelytics.sources.datasets import create_local_dataframe


def rank_by_distance(query, corpus):
    distances = ((np.array(list(corpus.values())) - np.array(query)) ** 2).sum(axis=1)
    return sorted(zip(distances.tolist(), corpus))


def validate_and_compute_recall(hits, queries, corpus, k):
    """Assert that hits are unique, sorted and have correct distances, then return recall@k."""
    hits_by_query = {query_id: [] for query_id in queries}
    for query_id, rank, doc_id, distance in hits:
        hits_by_query[query_id].append((distance, doc_id))
        assert rank == len(hits_by_query[query_id]) <= k
    true_positives = 0
    for query_id, query_hits in hits_by_query.items():
        ground_truth = rank_by_distance(queries[query_id], corpus)
        true_distances = {doc_id: distance for distance, doc_id in ground_truth}
        assert query_hits and query_hits == sorted(set(query_hits))
        assert [distance for distance, _ in query_hits] == pytest.approx(
            [true_distances[doc_id] for _, doc_id in query_hits]
        )
        true_positives += sum(
            true_distances[doc_id] <= ground_truth[k - 1][0] for _, doc_id in query_hits
        )
    return true_positives / (k * len(queries))


def test_exact_search_equals_brute_force_with_many_ties(spark, either_join):
    rng = np.random.default_rng(6)
    corpus = dict(
        zip(
            rng.permutation(60).tolist(),
            rng.integers(0, 3, (60, 3)).astype(float).tolist(),
        )
    )
    queries = [
        (n, [1, 5, 400, 0, None][n % 5], rng.integers(0, 3, 3).astype(float).tolist())
        for n in range(30)
    ]
    documents = [
        (doc_id, f"text {doc_id}" if doc_id % 2 else None, vector)
        for doc_id, vector in corpus.items()
    ]
    index = ExactIndex(
        create_local_dataframe(
            spark, documents, "id int, text string, embedding array<float>"
        ),
        "id",
        block_bytes=900,
    )
    queries_df = create_local_dataframe(
        spark,
        [*queries, (99, 3, None)],
        "query int, wanted int, embedding array<float>",
    )
    assert collect_sorted_tuples(
        explode_ranked_hits(index.search(queries_df, "query", F.col("wanted")))
    ) == [
        (query_id, k, rank, doc_id, f"text {doc_id}" if doc_id % 2 else None, distance)
        for query_id, k, vector in queries
        for rank, (distance, doc_id) in enumerate(
            rank_by_distance(vector, corpus)[: k or 0], 1
        )
    ]


@pytest.mark.parametrize("spread", [0.05, 100.0], ids=["clustered", "shapeless"])
def test_approximate_search_recall_on_clustered_and_unclustered_data(spark, spread):
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(12, 16))

    def generate_vectors(count):
        samples = centroids[rng.integers(12, size=count)] + spread * rng.normal(
            size=(count, 16)
        )
        samples[::3] = centroids[0]
        return dict(enumerate(samples.astype(np.float32).tolist()))

    queries = generate_vectors(240)
    corpus = generate_vectors(1500)
    hits = approximate_nearest(
        create_local_dataframe(
            spark, [*queries.items(), (-1, None)], "query int, embedding array<float>"
        ),
        "query",
        create_local_dataframe(spark, corpus.items(), "id int, embedding array<float>"),
        "id",
        k=5,
        block_bytes=12_000,
    )
    assert (
        validate_and_compute_recall(collect_sorted_tuples(hits), queries, corpus, 5)
        >= 0.9
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_venue_search_meets_recall_threshold(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    queries, corpus = (
        dict(
            zip(
                *run_sql(
                    data_dir,
                    f"SELECT {id_col}, embedding FROM {table} WHERE embedding IS NOT NULL",
                )
                .to_pydict()
                .values(),
            ),
        )
        for id_col, table in (
            ("question_id", "zone_questions"),
            ("fsq_place_id", "venue_documents"),
        )
    )
    assert (
        validate_and_compute_recall(
            collect_sorted_tuples(approx_venue_search(spark, data_dir)),
            queries,
            corpus,
            10,
        )
        >= 0.85
    )
