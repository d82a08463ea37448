import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from zonelytics.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_components,
)
from zonelytics.sources.datasets import create_local_dataframe

ALL_BITS = (1 << 64) - 1


def plain_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "One TWO", generate_text(1), generate_text(2, 40_000)],
    ids=lambda text: repr(text)[:12],
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint((text or "").encode()) & ALL_BITS == plain_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "list_entries"), [(3, 2048), (3, 4), (6, 16), (0, 2048)]
)
def test_index_preserves_components_at_any_posting_list_size(
    spark, max_distance, list_entries
):
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(500):
        base_fingerprint = (
            fingerprints[0] if rng.random() < 0.4 else rng.choice(fingerprints)
        )
        fingerprints.append(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    expected_edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted_tuples(
        link_fingerprints(fingerprints_df, max_distance, list_entries)
    )
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, expected_edges
    )


def test_components_match_brute_force(spark):
    sliding_window_texts = [
        " ".join(generate_text(7, 900).split()[start : start + 800])
        for start in range(0, 60, 2)
    ]
    texts = [
        *(generate_text(seed) for seed in range(20)),
        *EDGE_CASE_TEXTS,
        *sliding_window_texts,
        generate_text(3).upper(),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = brute_force_components(range(len(texts)), edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 3
        for doc_id, component_id in expected.items()
    )
    assert (
        collect_by_id(
            near_duplicate_components(documents(spark, texts)), "component_id"
        )
        == expected
    )


def test_keeps_one_row_per_component_with_duplicate_rows_and_null_ids(
    spark, no_broadcast
):
    rows = [
        (4, generate_text(1)),
        (4, generate_text(1)),
        (None, generate_text(1)),
        (9, generate_text(1).upper()),
        (None, generate_text(2)),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, generate_text(2)),
        (4, generate_text(1)),
        (7, None),
    ]
    assert_preserves_other_columns(deduplicated_df)


def test_empty_table(spark):
    assert near_duplicate_components(documents(spark, [])).count() == 0
