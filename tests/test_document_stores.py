import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)
from zonelytics.operators import kernels
from zonelytics.operators.merge import DuplicateKeyError
from zonelytics.retrieval.encoder import SEARCH_DIMENSIONS, TextEncoder
from zonelytics.retrieval.search import (
    embed_and_search_text,
    prompt_from_refreshed_store,
    search_store,
    search_zone_profiles,
)
from zonelytics.retrieval.sql import (
    FIRST_ZONE_PROFILES_SQL,
    REFRESHED_VENUE_TEXTS_SQL,
    REFRESHED_ZONE_TEXTS_SQL,
)
from zonelytics.retrieval.stores import (
    DocumentStore,
    refresh_venue_documents,
    refresh_zone_profiles,
)
from zonelytics.sources.datasets import create_local_dataframe
from zonelytics.sources.tables import Table


def documents(spark, *rows):
    return create_local_dataframe(spark, rows, "id int, document string")


def is_unit_vector(embedding):
    return len(embedding) == 32 and np.linalg.norm(embedding) == pytest.approx(
        1, abs=1e-5
    )


def test_encoder_does_not_truncate_and_ignores_case_and_whitespace(spark):
    filler = " ".join(f"word{n}" for n in range(80_000))
    texts = [
        "Late bars",
        "  LATE BARS\n",
        "early offices",
        f"{filler} bars",
        f"{filler} offices",
        "",
        None,
        "?!",
    ]
    encoded_df = documents(spark, *enumerate(texts)).select(
        "id", TextEncoder(32)(F.col("document"))
    )
    vectors = [vector for _, vector in collect_sorted_tuples(encoded_df)]
    assert vectors[0] == vectors[1] != vectors[2]
    assert vectors[3] != vectors[4]
    assert all(map(is_unit_vector, vectors[:5]))
    assert vectors[5:] == [[0.0] * 32] * 3


def test_encoder_memory_is_bounded_for_large_batches(spark, monkeypatch):
    texts_df = spark.range(5000, numPartitions=1).selectExpr(
        "id % 7 AS id", "concat('late bar', id % 7) AS text"
    )
    encoder = TextEncoder(SEARCH_DIMENSIONS)
    original_as_lists = kernels.as_lists

    def as_lists_with_memory_limit(matrix):
        if matrix.nbytes > 4 * 1024 * 1024:
            raise MemoryError(f"{len(matrix)} vectors at once")
        return original_as_lists(matrix)

    monkeypatch.setattr(kernels, "as_lists", as_lists_with_memory_limit)
    large_df, small_df = (
        df.select("id", encoder(F.col("text"))) for df in (texts_df, texts_df.limit(7))
    )
    assert collect_sorted_tuples(large_df.distinct()) == collect_sorted_tuples(small_df)


def test_store_is_created_then_upserted_then_pruned(spark, tmp_path):
    store = DocumentStore(Table(spark, str(tmp_path / "store")), "id")

    def refresh(*rows, prune=False):
        return collect_sorted_tuples(
            store.refresh(documents(spark, *rows), prune).drop("embedding")
        )

    assert refresh((1, "a"), (2, "b")) == [(1, "inserted", "a"), (2, "inserted", "b")]
    assert refresh((2, "c"), (3, "a")) == [
        (1, "kept", "a"),
        (2, "updated", "c"),
        (3, "inserted", "a"),
    ]
    stored_rows = collect_sorted_tuples(store.searchable())
    assert stored_rows[0][2] == stored_rows[2][2] != stored_rows[1][2]
    assert refresh((3, "a"), prune=True) == [
        (1, "deleted", None),
        (2, "deleted", None),
        (3, "updated", "a"),
    ]
    assert collect_sorted_tuples(store.searchable()) == stored_rows[2:]


def test_failed_refresh_leaves_store_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    DocumentStore(table, "id").refresh(documents(spark, (1, "a")))
    original_rows = collect_sorted_tuples(table.read())
    with pytest.raises(DuplicateKeyError):
        DocumentStore(table, "id").refresh(documents(spark, (2, "a"), (2, "b")))
    failing_store = DocumentStore(
        table, "id", lambda text: F.array(F.raise_error(text).cast("float"))
    )
    with pytest.raises(Exception, match="encoder is down"):
        failing_store.refresh(documents(spark, (1, "encoder is down")))
    assert collect_sorted_tuples(table.read()) == original_rows


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_zone_refresh_upserts_profiles_and_retains_unmatched_documents(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    refreshed_df = refresh_zone_profiles(spark, data_dir)
    assert_matches_sql(
        refreshed_df.drop("embedding"), data_dir, REFRESHED_ZONE_TEXTS_SQL
    )
    old_embeddings = {
        str(row["zone_id"]): row["embedding"]
        for row in run_sql(data_dir, "FROM zone_documents").to_pylist()
    }
    for row in collect_records(refreshed_df):
        assert (row["embedding"] == old_embeddings.get(row["id"])) == (
            row["outcome"] == "kept"
        )
        assert row["outcome"] == "kept" or is_unit_vector(row["embedding"])


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_venue_refresh_embeds_every_venue_and_prunes_stale_documents(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    refreshed_df = refresh_venue_documents(spark, data_dir)
    embedding_by_text = {None: None}
    assert_matches_sql(
        refreshed_df.drop("embedding"), data_dir, REFRESHED_VENUE_TEXTS_SQL
    )
    for row in collect_records(refreshed_df):
        assert (
            embedding_by_text.setdefault(row["document"], row["embedding"])
            == row["embedding"]
        )
        assert not re.search("[A-Za-z]", row["document"] or "") or is_unit_vector(
            row["embedding"]
        )


def test_reopened_store_encodes_questions_consistently_with_documents(
    spark, tmp_path, either_join
):
    corpus_df = documents(
        spark,
        (1, "A zone of quiet gardens"),
        (2, "A zone of loud bars"),
        (3, "A zone of loud bars"),
    )
    DocumentStore(Table(spark, str(tmp_path)), "id").refresh(corpus_df)
    # These questions are synthetic test data.
    texts = ["a zone of LOUD bars ", "gardens?", "unheard", "¿?", None]
    questions_df = create_local_dataframe(
        spark, enumerate(texts), "question_id int, question string"
    )
    hits = collect_sorted_tuples(
        search_store(
            DocumentStore(Table(spark, str(tmp_path)), "id"), questions_df, k=2
        )
    )
    assert hits[:2] == [(0, 1, 2, 0.0), (0, 2, 3, 0.0)]
    assert hits[2][:3] == (1, 1, 1)
    assert [hit[0] for hit in hits] == [0, 0, 1, 1, 2, 2]


@pytest.mark.parametrize(
    "search, corpus",
    [
        (embed_and_search_text, "FROM zone_documents"),
        (search_zone_profiles, FIRST_ZONE_PROFILES_SQL),
    ],
    ids=["stored documents", "fresh profiles"],
)
def test_search_retrieves_zone_named_in_question(spark, data_dir, search, corpus):
    zone_names = {
        row["zone_id"]: row["zone_name"].lower()
        for row in run_sql(data_dir, corpus).to_pylist()
        if row["zone_name"]
    }
    questions = run_sql(
        data_dir, "FROM zone_questions WHERE regexp_matches(question, '[A-Za-z0-9]')"
    ).to_pylist()
    hits_by_question = defaultdict(list)
    for row in collect_records(search(spark, data_dir).orderBy("hit_rank")):
        hits_by_question[row["question_id"]].append((row["distance"], row["zone_id"]))
    assert hits_by_question.keys() == {
        question["question_id"] for question in questions
    }

    hits_by_text, hit_flags = {}, []
    for question in questions:
        hits, text = (
            hits_by_question[question["question_id"]],
            question["question"].lower().strip(),
        )
        assert len(hits) == 8
        assert hits == sorted(set(hits)) == hits_by_text.setdefault(text, hits)
        mentioned_ids = [
            zone_id for zone_id, name in zone_names.items() if name in text
        ]
        if len(mentioned_ids) == 1:
            hit_flags.append(mentioned_ids[0] in [zone_id for _, zone_id in hits])
    assert len(hit_flags) >= 20
    assert np.mean(hit_flags) >= 0.8


def test_refresh_embeds_only_new_texts_and_updates_vocabulary(spark, tmp_path):
    store = DocumentStore(Table(spark, str(tmp_path / "own")), "id")
    store.refresh(documents(spark, (1, "quiet gardens"), (2, "loud bars")))
    store.refresh(documents(spark, (2, "loud bars"), (3, "loud harbour")))
    questions_df = store.searchable().selectExpr(
        "id AS question_id", "document AS question"
    )
    assert collect_sorted_tuples(search_store(store, questions_df, k=1)) == [
        (n, 1, n, 0.0) for n in (1, 2, 3)
    ]

    for version, text in enumerate("ab"):
        vector = F.lit([version]).cast("array<float>")
        stubbed_store = DocumentStore(
            Table(spark, str(tmp_path / "other")), "id", lambda _, vector=vector: vector
        )
        stubbed_store.refresh(documents(spark, (1, "same"), (2, text)))
    stored_df = stubbed_store.table.read().select("embedding", "last_refresh")
    assert collect_sorted_tuples(stored_df) == [
        ([0.0], "unchanged"),
        ([1.0], "changed"),
    ]


def test_store_retrieves_named_zones_with_low_dimensional_embeddings(
    spark, data_dir, tmp_path
):
    profiles = run_sql(data_dir, FIRST_ZONE_PROFILES_SQL)
    store = DocumentStore(Table(spark, str(tmp_path)), "zone_id")
    store.refresh(spark.createDataFrame(profiles))
    questions_df = store.searchable().selectExpr(
        "zone_id AS question_id", "'What is ' || zone_name || ' like?' AS question"
    )
    assert (
        search_store(store, questions_df).filter("zone_id = question_id").count()
        >= 0.9 * profiles.num_rows
    )


def test_prompts_include_refreshed_documents_for_zones_named_in_questions(
    spark, data_dir
):
    zones_by_id = {
        int(row["id"]): row
        for row in run_sql(data_dir, REFRESHED_ZONE_TEXTS_SQL).to_pylist()
    }
    valid_questions_sql = r"FROM zone_questions WHERE lower(trim(question, E' \t\r\n')) NOT IN ('', 'quit', 'exit')"
    rows = collect_records(prompt_from_refreshed_store(spark, data_dir))
    hit_flags = []
    assert sorted(row["question_id"] for row in rows) == sorted(
        run_sql(data_dir, valid_questions_sql)["question_id"].to_pylist()
    )
    for row in rows:
        hits = list(zip(row["distances"], row["zone_ids"]))
        assert len(hits) == 6 and hits == sorted(set(hits))
        assert row["context"] == "\n\n".join(
            zones_by_id[zone_id]["document"] for zone_id in row["zone_ids"]
        )
        assert row["prompt"].endswith(
            f"\n\nContext:\n{row['context']}\n\nQuestion: {row['question']}"
        )
        text = row["question"].lower()
        mentioned_ids = [
            key
            for key, zone in zones_by_id.items()
            if zone["zone_name"] and zone["zone_name"].lower() in text
        ]
        hit_flags += (
            [mentioned_ids[0] in row["zone_ids"]] if len(mentioned_ids) == 1 else []
        )
    assert len(hit_flags) >= 20 and np.mean(hit_flags) >= 0.95
