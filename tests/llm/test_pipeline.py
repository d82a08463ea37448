import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

QUESTION = generate_text("benchmark", 20)


def write_data_dir(path, rows):
    texts, langs = (
        pa.array([row[column_index] for row in rows], pa.string())
        for column_index in (0, 1)
    )
    doc_ids = pa.array(range(len(rows)), pa.int64())
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts, "lang": langs}),
        path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), path / "benchmark.parquet"
    )
    return str(path)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    clean_rows = [
        (generate_text(seed, 3000 if seed == 0 else 80, lang), lang)
        for seed in range(20)
        for lang in ("en", "de")
    ]
    rejected_text_by_stage = {
        "language_id": "404 ... 500",
        "exact_dedup": clean_rows[2][0].replace(" ", "", 3),
        "simhash_near_dedup": clean_rows[0][0] + " more",
        "decontamination": f"{generate_text(77)} {QUESTION.upper()} {generate_text(78)}",
    }
    input_dir = write_data_dir(
        tmp_path,
        [*clean_rows, *((text, "en") for text in rejected_text_by_stage.values())],
    )
    result = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))

    for completed_stages, stage in enumerate(rejected_text_by_stage, 1):
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert stage_df.columns == ["doc_id", "text", "lang"]
        assert sorted(collect_by_id(stage_df, "text")) == [
            *range(40),
            *range(40 + completed_stages, 44),
        ]
    expected_digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, (text, _) in enumerate(clean_rows)
    }
    assert collect_by_id(result, "decoded_sha256") == expected_digests


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        *EDGE_CASE_TEXTS,
        (50, generate_text(1)),
        (50, generate_text(1)),
        (None, generate_text(2)),
        (51, generate_text(3, 30_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "if(doc_id > 3, 'en', NULL) AS lang")
    )
    result = stage(spark, docs, write_data_dir(tmp_path, []))
    doc_ids = [doc_id for (doc_id,) in collect_sorted_tuples(result.select("doc_id"))]
    assert (doc_ids.count(None), doc_ids.count(50), doc_ids.count(51)) == (
        1,
        1 if "dedup" in name else 2,
        1,
    )
    assert name == "bpe_encoding" or result.columns == docs.columns


def test_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, write_data_dir(tmp_path, [])))
        == []
    )
