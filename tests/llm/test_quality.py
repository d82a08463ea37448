import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from zonelytics.llm.quality import QualityClassifier, fit_classifier
from zonelytics.sources.datasets import create_local_dataframe


def junk(seed):
    """Generate low-quality text by applying one of three corruptions, selected by `seed`."""
    words = generate_text(seed).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:5] * 12)),
    ][seed % 3]


def labelled(spark, rows):
    return create_local_dataframe(spark, rows, "text string, quality int").coalesce(3)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((generate_text(seed), 1) for seed in range(300)),
        *((junk(seed), 0) for seed in range(90)),
    ]
    rows = with_conflicting_columns(
        labelled(spark, [*rows, (None, 1), (junk(1), None), (junk(2), 7), rows[0]])
    )
    return fit_classifier(rows, rows, training_rows=250)


def test_separates_unseen_high_and_low_quality_texts(spark, model):
    texts = [
        *(generate_text(seed) for seed in range(1000, 1029)),
        generate_text(5000, 30_000),
        *map(junk, range(1000, 1030)),
    ]
    scores = collect_by_id(model.score(documents(spark, texts)), "score")
    assert [scores[doc_id] >= 0.3 for doc_id in range(60)] == [True] * 30 + [False] * 30
    assert len(model.labels) <= 250 and set(model.labels) == {0, 1}


def test_batched_knn_votes_match_brute_force(model):
    queries = np.tile(model.vectors, (12, 1))
    expected = []
    for query in model.vectors:
        neighbours = sorted(zip(model.vectors @ query, model.labels), reverse=True)[:40]
        expected.append(
            sum(similarity * label for similarity, label in neighbours)
            / sum(similarity for similarity, _ in neighbours)
        )
    assert model.vote(queries, 40) == pytest.approx(expected * 12)


def test_knn_vote_includes_ties_and_ignores_negative_similarity():
    model = QualityClassifier(
        None,
        None,
        np.array([[1.0, 0], [1, 0], [1, 0], [0, 1]]),
        np.array([1.0, 0, 0, 1]),
    )
    assert model.vote(np.array([[1.0, 0], [-0.6, -0.8]]), 1) == pytest.approx(
        [1 / 3, 0.5]
    )


def test_scores_edge_case_rows(spark, model):
    scored_df = model.score(
        with_conflicting_columns(documents(spark, [*EDGE_CASE_TEXTS, (None, "x")]))
    )
    scores = collect_by_id(scored_df, "score")
    assert [scores[doc_id] for doc_id in range(3)] == [0, 0, 0] and scores[
        None
    ] == scores[EDGE_CASE_TEXTS.index("x")]
    assert all(0 <= score <= 1 for score in scores.values())
    assert_preserves_other_columns(scored_df, "score")


def test_empty_tables(spark, model):
    assert collect_sorted_tuples(model.score(documents(spark, []))) == []
    untrained_model = fit_classifier(labelled(spark, []), labelled(spark, []))
    assert collect_by_id(
        untrained_model.score(documents(spark, ["word", None])), "score"
    ) == {0: 0.5, 1: 0}
