import random
import re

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
from zonelytics.llm.decontamination import drop_contaminated, find_contamination
from zonelytics.sources.datasets import create_local_dataframe


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id string, text string").coalesce(
        2
    )


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(10, len(item_words))
        item_ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in item_ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_item_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize("gram", [7, 2])
def test_matches_brute_force_for_long_and_short_items(spark, gram):
    rng = random.Random(gram)
    items = [
        (f"q{size}", generate_text(size, size, "fr"))
        for size in (1, 2, 5, 7, 8, 9, 10, 11, 30, 60)
    ]
    items += [
        items[-1],
        ("twin", items[-2][1]),
        (None, generate_text(0, 12, "de")),
        ("blank", "?!"),
        ("none", None),
    ]
    items += [("echo", "ab " * 12)]

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, 0, 1, 7])
        return rng.choice([" ", ", ", "_\n"]).join(
            words[start : start + rng.choice([9, 10, 11, 25])]
        )

    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000) + " " + items[6][1].title()]
    texts += [
        f"{sample_excerpt()} {generate_text(seed, seed % 9)} {sample_excerpt()}"
        for seed in range(150)
    ]
    result = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items), gram=gram
    )
    expected = {
        doc_id: brute_force_contamination(text, items)
        for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(result, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark, no_broadcast):
    contaminated_text = "one TWO, three x one two three"
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (1, contaminated_text),
                (1, contaminated_text),
                (1, "clean"),
                (None, contaminated_text),
                (None, None),
            ],
        )
    )
    benchmark = make_benchmark_df(spark, [("q", "One two three?")])
    result = find_contamination(docs, benchmark)
    spans = [{"start": 0, "end": 3}, {"start": 4, "end": 7}]
    assert collect_sorted_tuples(result.select("doc_id", "hit_spans")) == [
        (None, []),
        (None, spans),
        (1, []),
        (1, spans),
        (1, spans),
    ]
    assert_preserves_other_columns(result, "n_words", "contaminated")
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_sorted_tuples(
        clean_df.select("doc_id", "text")
    ) == [(None, None), (1, "clean")]


def test_empty_tables(spark):
    assert collect_by_id(
        find_contamination(documents(spark, ["a b"]), make_benchmark_df(spark, [])),
        "contaminated",
    ) == {0: False}
    assert (
        collect_sorted_tuples(
            find_contamination(
                documents(spark, []), make_benchmark_df(spark, [("q", "a b")])
            )
        )
        == []
    )
