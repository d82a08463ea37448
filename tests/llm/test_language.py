import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_preserves_other_columns,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from zonelytics.llm.language import FtrlParams, fit_identifier, fit_temperature
from zonelytics.llm.tfidf import Example
from zonelytics.sources.datasets import create_local_dataframe


def labelled(spark, rows):
    return create_local_dataframe(spark, rows, "text string, lang string").coalesce(3)


@pytest.fixture(scope="module")
def model(spark):
    rows_per_lang = {"en": 900, "de": 60, "fr": 60, "ru": 5}
    rows = [
        (generate_text(seed, 40, lang), lang)
        for lang, num_rows in rows_per_lang.items()
        for seed in range(num_rows)
    ]
    rows += [
        (None, "en"),
        ("123", "xx"),
        (generate_text(0), None),
        *[(generate_text(0), "en")] * 200,
    ]
    return fit_identifier(
        with_conflicting_columns(labelled(spark, rows)), training_rows=240
    )


def test_identifies_common_and_rare_languages_in_unseen_texts(spark, model):
    expected_langs = [lang for lang in SYLLABLES for _ in range(25)]
    texts = [
        generate_text(f"new{seed}", 12 if seed % 25 else 20_000, lang)
        for seed, lang in enumerate(expected_langs)
    ]
    predictions = collect_by_id(
        model.predict(documents(spark, texts)), "lang_pred", "score"
    )
    assert [predictions[doc_id][0] for doc_id in range(len(texts))] == expected_langs
    assert all(0.5 < score <= 1 for _, score in predictions.values())


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, "twice"), (None, "twice")])
    )
    predictions_df = model.predict(docs)
    for text, lang, score in collect_sorted_tuples(
        predictions_df.select("text", "lang_pred", "score")
    ):
        assert (
            lang in SYLLABLES
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )
    assert_preserves_other_columns(predictions_df, "lang_pred", "score")


def test_filter_drops_non_alphabetic_and_unrecognised_texts(spark, model):
    docs = documents(
        spark,
        [
            generate_text("a"),
            None,
            "1 2 3",
            "日本語" * 50,
            generate_text("b", 30, "de"),
        ],
    )
    assert collect_sorted_tuples(model.keep_identified(docs)) == [
        (0, generate_text("a")),
        (4, generate_text("b", 30, "de")),
    ]


def test_l1_penalty_produces_sparse_weights(model):
    texts = [
        (lang, generate_text(seed, 30, lang).encode())
        for seed in range(30)
        for lang in ("de", "en")
    ]
    examples = [Example(lang, *model.tfidf.vectors([text])[0]) for lang, text in texts]
    dense_count, sparse_count = (
        len(FtrlParams(l1=l1).fit(examples, ["de", "en"])[0]) for l1 in (0, 0.1)
    )
    assert 0 < sparse_count < dense_count / 2


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_empty_tables(spark, model):
    assert collect_sorted_tuples(model.predict(documents(spark, []))) == []
    untrained_model = fit_identifier(labelled(spark, []))
    docs = documents(spark, ["word", "123"])
    assert collect_by_id(untrained_model.predict(docs), "lang_pred", "score") == {
        0: ("und", 0),
        1: ("und", 0),
    }
    assert collect_sorted_tuples(untrained_model.keep_identified(docs)) == [(0, "word")]
