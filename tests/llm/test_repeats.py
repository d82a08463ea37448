import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from zonelytics.llm.repeats import remove_repeats
from zonelytics.llm.routing import plan_passes, shuffle_widths
from zonelytics.llm.suffix_sort import (
    multikey_quicksort,
    adjacent_lcp_lengths,
    words_at,
)


def brute_force_repeats(texts, length):
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removed_mask)
        ]
        expected[doc_id] = (
            bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
            spans,
        )
    return expected


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(b"\0\0\0a\xff"), max_size=200).map(bytes))
def test_suffix_order_and_lcp_lengths_match_bytewise_comparison(data):
    suffix_array = multikey_quicksort(words_at(data), np.arange(len(data)), 24)
    prefixes = [data[start : start + 24].ljust(24, b"\0") for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        next((i for i in range(24) if a[i] != b[i]), 24)
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert (
        adjacent_lcp_lengths(words_at(data), suffix_array, 24).tolist()[1:]
        == expected_lcp
    )


@pytest.mark.parametrize(
    ("length", "bucket_size", "fan_out"),
    [(100, 100_000, 768), (100, 1500, 3), (13, 6000, 768)],
)
def test_matches_brute_force(spark, length, bucket_size, fan_out):
    rng = random.Random(length)
    source_text = generate_text(0, 300, "fr")

    def sample_excerpt():
        start = rng.randrange(len(source_text) - 150)
        return source_text[start : start + rng.choice([40, 95, 99, 100, 101, 150])]

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, 10)
            + sample_excerpt()
            + generate_text(-seed, 5)
            + sample_excerpt()
            for seed in range(60)
        ),
        *(
            generate_text(seed, 20, "de")
            + generate_text("everywhere", 25)
            + generate_text(seed, 20, "ru")
            for seed in range(120)
        ),
        *("".join(rng.choices("ab", [30, 1], k=400)) for _ in range(10)),
        generate_text(1, 14_000) + source_text,
    ]
    result = remove_repeats(
        documents(spark, texts),
        length=length,
        bucket_suffixes=bucket_size,
        fan_out=fan_out,
    )
    assert collect_by_id(result, "kept_bytes", "removed_spans") == brute_force_repeats(
        texts, length
    )


@settings(deadline=None, database=None)
@given(st.integers(1, 1 << 19), st.integers(2, 768))
def test_passes_cover_all_buckets_within_single_shuffle_disk_budget(
    num_buckets, fan_out
):
    bucket_ranges = plan_passes(num_buckets, fan_out)
    assert [bucket_range.start for bucket_range in bucket_ranges] + [num_buckets] == [
        0
    ] + [bucket_range.stop for bucket_range in bucket_ranges]
    max_pass_size = max(map(len, bucket_ranges))
    widths = shuffle_widths(max_pass_size, fan_out)
    assert (max_pass_size - 1) * len(widths) < num_buckets
    assert widths[-1] == 1 and all(
        width <= next_width * fan_out
        for width, next_width in zip([max_pass_size, *widths], widths)
    )


def test_repeat_must_reach_min_length_within_one_document(spark, no_broadcast):
    text = generate_text(3)[:100]
    rows = [(5, text), (-2, text), (6, text[:99]), (7, text[:50]), (8, text[50:])]
    actual = collect_by_id(remove_repeats(documents(spark, rows)), "kept_bytes")
    assert actual == {
        **{doc_id: original.encode() for doc_id, original in rows},
        5: b"",
    }


def test_preserves_text_of_duplicate_rows_and_rows_with_null_ids(spark):
    text = generate_text(3)
    result = remove_repeats(
        with_conflicting_columns(
            documents(spark, [(1, text), (1, text), (None, text), (2, text)])
        )
    )
    text_bytes = text.encode()
    assert collect_sorted_tuples(result.select("doc_id", "kept_bytes")) == [
        (None, text_bytes),
        (1, text_bytes),
        (1, text_bytes),
        (2, b""),
    ]
    assert_preserves_other_columns(result, "kept_bytes")


def test_empty_table(spark):
    assert collect_sorted_tuples(remove_repeats(documents(spark, []))) == []
