import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples
from zonelytics.llm import exact_dedup
from zonelytics.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from zonelytics.llm.splitters import SAMPLES_PER_BUCKET, choose_splitters
from zonelytics.session import setting
from zonelytics.sources.scratch import materialize


def brute_force_duplicate_groups(texts):
    normalized_texts = [re.sub("[ \t-\r]", "", text or "") for text in texts]
    expected = {}
    for doc_id, normalized_text in enumerate(normalized_texts):
        member_ids = [
            other_id
            for other_id in range(len(texts))
            if normalized_texts[other_id] == normalized_text
        ]
        keep_id = min(
            member_ids, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        expected[doc_id] = (
            keep_id,
            len(member_ids),
            keep_id == doc_id,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
    return expected


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 4000])
def test_groups_match_brute_force_even_when_duplicates_span_buckets(
    spark, bucket_bytes
):
    duplicates = [generate_text(0, 8) + " " * (i % 7) for i in range(150)]
    shared_prefix_texts = [
        "the same opening words, then " + generate_text(i % 40, 3) for i in range(90)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 a",
        "😀a",
        "😀 a",
        *duplicates,
        *shared_prefix_texts,
        generate_text(1, 60_000),
        generate_text(1, 60_000) + "x",
    ]
    groups = find_duplicate_groups(documents(spark, texts), bucket_bytes=bucket_bytes)
    assert collect_by_id(
        groups, "keep_id", "group_size", "kept", "text_sha256"
    ) == brute_force_duplicate_groups(texts)


def test_skewed_text_is_spread_across_partitions_without_python_udfs(
    spark, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, string(id), 'everywhere') AS text"
    )
    assert (
        find_duplicate_groups(docs, bucket_bytes=60_000).where("kept").count() == 2001
    )
    assert (
        max(
            Counter(
                collect_sorted_tuples(captured_dfs[0].select(F.spark_partition_id()))
            ).values()
        )
        < 1200
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(captured_dfs[0]))


def test_splitters_are_evenly_spaced_with_few_samples_per_partition(spark):
    num_samples = SAMPLES_PER_BUCKET * spark.sparkContext.defaultParallelism
    with (
        setting(spark, "spark.sql.shuffle.partitions", num_samples // 20),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        splitters = choose_splitters(spark.range(1, num_samples + 1).repartition(3))
    assert splitters == list(
        range(SAMPLES_PER_BUCKET, num_samples + 1, SAMPLES_PER_BUCKET)
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs = with_conflicting_columns(
        documents(spark, [(2, "a b"), (2, "a b"), (None, "a b"), (None, "c"), (2, "d")])
    )
    assert collect_sorted_tuples(find_duplicate_groups(docs).drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (2, 2, 1, True),
        (2, 2, 3, False),
        (2, 2, 3, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, "c"),
        (2, "a b"),
        (2, "d"),
    ]
    assert_preserves_other_columns(deduplicated_df)


def test_empty_table(spark):
    assert find_duplicate_groups(documents(spark, [])).count() == 0
