import math
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from zonelytics.llm.backoff import backoff_scores


def brute_force_scores(texts, order):
    corpus = [tuple((text or "").encode().lower().split()) for text in texts]
    ngram_sizes = range(1, order + 1)
    doc_counts = [
        Counter(
            words[i : i + n] for n in ngram_sizes for i in range(len(words) - n + 1)
        )
        for words in corpus
    ]
    corpus_counts = sum(doc_counts, Counter())
    total_words = sum(map(len, corpus))

    def score_ngram(doc_id, ngram):
        count = corpus_counts[ngram] - doc_counts[doc_id][ngram]
        if len(ngram) == 1:
            return (count + 1) / (total_words - len(corpus[doc_id]) + 1)
        return (
            count / (corpus_counts[ngram[:-1]] - doc_counts[doc_id][ngram[:-1]])
            if count
            else 0.4 * score_ngram(doc_id, ngram[1:])
        )

    return {
        doc_id: sum(
            math.log10(score_ngram(doc_id, words[max(end - order, 0) : end]))
            for end in range(1, len(words) + 1)
        )
        for doc_id, words in enumerate(corpus)
    }


def test_matches_hand_computed_score(spark):
    scores = backoff_scores(documents(spark, ["a b c z", "A b c", "a b d b"]))
    expected = math.log10(3 / 8 * 2 / 2 * 1 / 2 * 0.4**2 / 8)
    assert collect_by_id(scores, *scores.columns[1:])[0] == pytest.approx(
        (4, expected, 10 ** (-expected / 4), 1)
    )


@pytest.mark.parametrize(("order", "block_words"), [(3, 1 << 20), (4, 1000), (1, 1000)])
def test_matches_brute_force_at_any_block_size(spark, order, block_words):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 70, 5 + seed) for seed in range(90)),
        generate_text(1, 12_000),
    ]
    scores = backoff_scores(
        documents(spark, texts), order=order, block_words=block_words
    )
    assert collect_by_id(scores, "log10_score") == pytest.approx(
        brute_force_scores(texts, order)
    )


@pytest.mark.parametrize("fan_out", [2, 5])
def test_scores_are_independent_of_fan_out(spark, fan_out):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 70, 5 + seed) + " of the" * 20 for seed in range(90)),
        generate_text(1, 3000),
    ]
    scores = backoff_scores(documents(spark, texts), block_words=500, fan_out=fan_out)
    assert collect_by_id(scores, "log10_score") == pytest.approx(
        brute_force_scores(texts, 3)
    )


def test_handles_null_text_null_ids_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, None), (1, "a"), (1, "a")])
    )
    assert collect_sorted_tuples(backoff_scores(docs)) == [
        (None, 0, 0.0, None, 0),
        (1, 1, 0.0, 1.0, 0),
        (1, 1, 0.0, 1.0, 0),
    ]


def test_empty_table(spark):
    assert collect_sorted_tuples(backoff_scores(documents(spark, []))) == []
