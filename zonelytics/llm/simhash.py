"""Near-duplicate detection with SimHash, using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. Each distinct
fingerprint is indexed by (position, byte). Tasks count the postings that each pair shares and compute
the Hamming distance only for pairs that reach that threshold.

The j-th matching byte of such a pair is among the first j + d bytes, so an oversized posting list can
be split recursively on an additional byte position without missing a pair. This keeps the work
proportional to the corpus size and breaks up large clusters. Each task emits a spanning forest rather
than every matching pair.

Null or blank texts have fingerprint zero and are matched like any other. Long texts are not truncated,
and tied bits are set to zero. A row with a null id is assigned to a component but is ignored when choosing
the component id. Duplicate rows get identical results. Empty input produces empty output, and other
columns do not affect the result, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.arrays import concat_ranges, run_starts, runs
from zonelytics.llm.texts import annotate, column, row_key, unused_column_name
from zonelytics.operators.components import connected_components
from zonelytics.operators.joins import join_lookup, measure
from zonelytics.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_POSTING_LIST_SIZE = 2048

_SEED = 42
_SHINGLES_PER_STEP = 1 << 15
_POSTINGS_PER_STEP = 1 << 21


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles.
    ASCII letters are lowercased, and a text shorter than `shingle_words` is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return each row's integer id, `fingerprint` and `component_id` (the smallest id in its connected component).

    Posting lists longer than `max_list_size` are split. This setting doesn't affect the result.
    """
    assignments = _assign_components(
        docs, id_col, text_col, shingle_words, max_distance, max_list_size
    )
    return assignments.select(
        F.col("row.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the row with the smallest id and all its columns."""
    assignments = _assign_components(
        docs, id_col, text_col, shingle_words, max_distance, MAX_POSTING_LIST_SIZE
    )
    key = unused_column_name(docs)
    leaders = assignments.filter(
        "row.id <=> leader.id AND row.digest = leader.digest"
    ).select(F.col("row").alias(key))
    leader_docs = docs.withColumn(key, row_key(id_col, text_col)).join(
        leaders.hint("merge"), key, "left_semi"
    )
    return leader_docs.dropDuplicates([key]).drop(key)


def _assign_components(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    max_distance: int,
    max_list_size: int,
) -> DataFrame:
    """Return each `row` key with its `fingerprint` and `leader`, the key of its component's representative row."""
    texts = docs.select(
        row_key(id_col, text_col).alias("row"), column(text_col).alias("text")
    )
    annotated = annotate(
        texts,
        "text",
        lambda chunk: [[fingerprint(text, shingle_words) for text in chunk]],
        "fingerprint bigint",
    )
    fingerprints = materialize(annotated.drop("text"))
    edges = link_fingerprints(
        fingerprints.select("fingerprint"), max_distance, max_list_size
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    members = join_lookup(fingerprints, components, ["fingerprint"], "left").selectExpr(
        "row",
        "fingerprint",
        "coalesce(group, fingerprint) AS group",
        "struct(row.id IS NULL AS nameless, row.id, row.digest) AS rank",
    )
    leaders = members.groupBy("group").agg(
        F.min("rank").alias("leader"), F.count("*").alias("size")
    )
    with_leaders = join_lookup(
        members, leaders.filter("size > 1").drop("size"), ["group"], "left"
    )
    return with_leaders.select(
        "row", "fingerprint", F.coalesce("leader", "rank").alias("leader")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connectivity as all `fingerprint` pairs within `max_distance` bits."""
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be from 0 to 7, so that linked fingerprints share a byte"
        )
    entries = materialize(fingerprints.distinct()).selectExpr(
        "fingerprint", "0L AS mask", "0 AS open"
    )
    short_lists = []
    for matches_needed in reversed(range(8 - max_distance)):
        entries = _expand_postings(entries, matches_needed)
        if matches_needed:
            list_sizes = entries.groupBy("mask", "key").count()
            long_lists = measure(
                list_sizes.filter(F.col("count") > max_list_size).drop("count")
            )
        if not matches_needed or not long_lists.rows:
            break
        short_lists.append(
            join_lookup(entries, long_lists, ["mask", "key"], "left_anti")
        )
        entries = materialize(
            join_lookup(entries, long_lists, ["mask", "key"], "left_semi")
        )
    postings = reduce(DataFrame.unionByName, short_lists, entries).repartition(
        "mask", "key"
    )
    return postings.sortWithinPartitions("mask", "key").mapInArrow(
        partial(_link_within_posting_lists, max_distance), "src bigint, dst bigint"
    )


def _expand_postings(entries: DataFrame, matches_needed: int) -> DataFrame:
    """Explode each entry over the byte positions from `open` onward that leave room for `matches_needed` more matches.

    `mask` selects the bytes shared by all entries of a posting list. Once no more matches are needed, only
    `max_distance` bytes can vary, which bounds the list size for any corpus.
    """
    positions = entries.withColumn(
        "position", F.explode(F.sequence("open", F.lit(7 - matches_needed)))
    )
    masks = positions.selectExpr(
        "fingerprint",
        "mask | shiftleft(255L, 8 * position) AS mask",
        "position + 1 AS open",
    )
    return masks.selectExpr(
        "*", "fingerprint & mask AS key", f"{matches_needed} AS missing"
    )


def _rebatch_by_posting_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no posting list spans multiple output tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = np.flatnonzero(_posting_list_starts(batch)).max(initial=0)
        if last_start:
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_start)])
            buffered = []
        buffered.append(batch.slice(last_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def _posting_list_starts(entries: pa.Table | pa.RecordBatch) -> np.ndarray:
    return run_starts(entries["mask"].to_numpy()) | run_starts(
        entries["key"].to_numpy()
    )


def _link_within_posting_lists(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in _rebatch_by_posting_list(batches):
        fingerprints = entries["fingerprint"].to_numpy()
        roots = np.arange(len(fingerprints))
        for left, right in _generate_candidate_pairs(entries):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_pairs(roots, left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {"src": fingerprints[non_roots], "dst": fingerprints[roots[non_roots]]}
        )


def _generate_candidate_pairs(
    entries: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs that share a posting list and match in enough remaining bytes."""
    fingerprints, first_byte, matches_needed = (
        entries[name].to_numpy() for name in ("fingerprint", "open", "missing")
    )
    # If no more matches are needed, count the last byte of the list's key so that every pair is a candidate.
    first_byte = first_byte - (matches_needed == 0)
    matches_needed = np.maximum(matches_needed, 1)
    num_rows = len(fingerprints)
    list_ids = np.cumsum(_posting_list_starts(entries))

    index = []
    for position in range(first_byte.min(), 8):
        terms = list_ids << 8 | (fingerprints >> 8 * position) & 0xFF
        postings = np.argsort(terms, kind="stable")
        next_offsets = np.empty(num_rows, np.int64)
        next_offsets[postings] = np.arange(1, num_rows + 1)
        pair_counts = np.searchsorted(terms[postings], terms, "right") - next_offsets
        index.append((postings, next_offsets, pair_counts * (position >= first_byte)))

    cumulative_pairs = np.cumsum(sum(pair_counts for _, _, pair_counts in index))
    for _, rows in runs(cumulative_pairs // _POSTINGS_PER_STEP):
        probes = np.arange(rows.start, rows.stop) * num_rows
        encoded_pairs = [
            np.repeat(probes, pair_counts[rows])
            + postings[concat_ranges(next_offsets[rows], pair_counts[rows])]
            for postings, next_offsets, pair_counts in index
        ]
        pairs, match_counts = np.unique(
            np.concatenate(encoded_pairs), return_counts=True
        )
        yield np.divmod(
            pairs[match_counts >= matches_needed[pairs // num_rows]], num_rows
        )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with vectorized union-find and return the root of each row."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
