"""Benchmark contamination detection in training documents using winnowing (Schleimer et al., 2003).

Both sides keep only the minimum k-gram hash of each sliding window. A shared sequence of `window` words has
the same minimum on both sides, so joining on fingerprints finds a seed in every such sequence. Each seed is
extended to the full windows around it, which are then matched exactly against the benchmark windows.

Seeds are matched against deduplicated fingerprints, so a document is joined to an item only if it contains one
of that item's windows. The benchmark is broadcast only if its measured size is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.arrays import (
    find_words,
    hash_ngrams,
    hash_words,
    concat_ranges,
    run_starts,
    window_minima,
)
from zonelytics.llm.texts import (
    annotate,
    chunked,
    row_key,
    iter_rows,
    unused_column_name,
    utf8,
    with_struct_fields,
    left_join_results,
)
from zonelytics.operators.joins import join_lookup, measure

WINDOW_WORDS = 10
NGRAM_WORDS = 7

# Words are runs of ASCII letters, digits and non-ASCII bytes. This table maps the rest to spaces and lowercases A-Z.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_ROWS_PER_BATCH = 20_000
_RESULT_FIELDS = ["hit_spans", "n_hit", "item_ids", "contaminated"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Add `n_words`, `n_hit`, the half-open word ranges `hit_spans`, the sorted `item_ids`, and `contaminated`.

    `benchmark` must have `item_id` and `text`. A word is a hit if it is part of a match with `window` consecutive
    words of an item, or with an entire shorter item. `gram` is the fingerprint k-gram size and doesn't affect results.

    Null and empty texts have no words: such documents are clean and such items match nothing. Each document
    is evaluated on its own text, even if its integer id is null or duplicated. An item with a null id produces
    hits but is omitted from `item_ids`, and duplicate items are listed once.
    Long texts are not truncated. Empty input stays empty. Other columns are preserved unless an output overwrites them.
    """
    doc_hits = _aggregate_hits_by_document(
        _find_matching_windows(docs, benchmark, id_col, text_col, window, gram)
    )
    with_word_counts = annotate(
        docs,
        text_col,
        lambda chunk: find_words(chunk, _NORMALIZATION_TABLE)[-1:],
        "n_words bigint",
    )
    joined, result_col = left_join_results(
        with_word_counts, row_key(id_col, text_col), doc_hits
    )
    default_result = F.struct(
        *map(
            Column.alias, [F.array(), F.lit(0), F.array(), F.lit(False)], _RESULT_FIELDS
        )
    )
    return with_struct_fields(
        joined, F.coalesce(result_col, default_result), _RESULT_FIELDS
    ).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving the others unchanged."""
    join_key = unused_column_name(docs)
    single_id_benchmark = benchmark.withColumn("item_id", F.lit(0))
    contaminated_keys = _find_matching_windows(
        docs, single_id_benchmark, id_col, text_col, window, NGRAM_WORDS
    ).select(F.col("owner").alias(join_key))
    keyed_docs = docs.withColumn(join_key, row_key(id_col, text_col))
    return join_lookup(
        keyed_docs, contaminated_keys.distinct(), [join_key], "left_anti", salts=1
    ).drop(join_key)


def _find_matching_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str,
    text_col: str,
    window: int,
    gram: int,
) -> DataFrame:
    """Return each benchmark window match with its document key (`owner`), `start`, `length` and `item_id`."""
    if window < 1 or gram < 1:
        raise ValueError("windows and k-grams need at least one word")
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    item_windows = benchmark.select("item_id", utf8("text").alias("text")).mapInArrow(
        partial(_generate_benchmark_windows, window),
        f"owner {item_id_type}, start int, length int, words binary",
    )
    benchmark_windows = measure(
        item_windows.selectExpr("length", "words", "owner AS item_id").distinct()
    )
    lengths = sorted(
        row.length
        for row in benchmark_windows.frame.select("length").distinct().collect()
    )

    texts = docs.select(
        row_key(id_col, text_col).alias("row"), utf8(text_col).alias("text")
    )
    benchmark_fingerprints = (
        _explode_fingerprints(benchmark.select("text"), lengths, gram)
        .select("fingerprint")
        .distinct()
    )
    seeds = join_lookup(
        _explode_fingerprints(texts, lengths, gram),
        benchmark_fingerprints,
        ["fingerprint"],
        "left_semi",
    )
    candidate_docs = join_lookup(
        texts,
        seeds.groupBy("row").agg(F.collect_set("position").alias("seeds")),
        ["row"],
        salts=1,
    )
    candidate_windows = candidate_docs.mapInArrow(
        partial(_extend_seeds, lengths, gram),
        "owner struct<id: bigint, digest: bigint>, start int, length int, words binary",
    )
    return join_lookup(candidate_windows, benchmark_windows, ["length", "words"])


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _explode_fingerprints(
    texts: DataFrame, lengths: Sequence[int], gram: int
) -> DataFrame:
    """Replace `text` with one row per winnowed `fingerprint`, including the `position` of its first word."""
    winnowed = annotate(
        texts,
        "text",
        partial(_winnow, lengths, gram),
        "picks array<struct<position: int, fingerprint: bigint>>",
    )
    return winnowed.drop("text").select("*", F.inline("picks")).drop("picks")


def _winnow(lengths: Sequence[int], gram: int, texts: list[bytes]) -> list[pa.Array]:
    """Fingerprint each text by its minimum k-gram hash per sliding window, covering all benchmark window lengths."""
    word_hashes, word_counts = hash_words(texts, _NORMALIZATION_TABLE)
    text_starts = np.cumsum(word_counts) - word_counts
    selected_indices = [np.empty(0, np.int64)]
    fingerprints = [np.empty(0, np.uint64)]
    # Windows shorter than `gram` need shorter k-grams. For each k, the shortest window also covers the longer ones.
    for k, min_length in {
        min(gram, length): length for length in reversed(lengths)
    }.items():
        ngrams = hash_ngrams(word_hashes, k)
        min_indices = window_minima(ngrams, min_length - k + 1)[
            concat_ranges(text_starts, np.maximum(word_counts - min_length + 1, 0))
        ]
        selected_indices.append(min_indices[run_starts(min_indices)])
        fingerprints.append(ngrams[selected_indices[-1]])
    sort_order = np.argsort(np.concatenate(selected_indices), kind="stable")
    indices = np.concatenate(selected_indices)[sort_order]
    hashes = np.concatenate(fingerprints)[sort_order]
    offsets = np.searchsorted(indices, np.append(text_starts, len(word_hashes))).astype(
        np.int32
    )
    positions = (indices - np.repeat(text_starts, np.diff(offsets))).astype(np.int32)
    structs = pa.StructArray.from_arrays(
        [positions, hashes.view(np.int64)], ["position", "fingerprint"]
    )
    return [pa.ListArray.from_arrays(offsets, structs)]


def _as_batches(
    windows: Iterator[tuple], owner_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "owner": owner_type,
            "start": pa.int32(),
            "length": pa.int32(),
            "words": pa.binary(),
        }
    )
    for chunk in chunked(windows, lambda _: 1, _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema)


def _generate_benchmark_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_windows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for item_id, text in iter_rows([batch]):
            words = _words(text)
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                yield item_id, start, length, b" ".join(words[start : start + length])

    for batch in batches:
        yield from _as_batches(iter_windows(batch), batch["item_id"].type)


def _extend_seeds(
    lengths: Sequence[int], gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate windows that contain a seed k-gram, for every benchmark window length."""

    def iter_windows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_key, text, seeds in iter_rows([batch]):
            words = _words(text)
            for length in lengths:
                for start in {
                    seed - offset
                    for seed in seeds
                    for offset in range(max(length - gram, 0) + 1)
                }:
                    if 0 <= start <= len(words) - length:
                        yield doc_key, start, length, b" ".join(
                            words[start : start + length]
                        )

    for batch in batches:
        yield from _as_batches(iter_windows(batch), batch["row"].type)


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    """Aggregate matching windows into one contamination result struct per document key."""
    aggregated = (
        hits.selectExpr("owner", "struct(start, length) AS window", "item_id")
        .groupBy("owner")
        .agg(
            F.collect_set("window").alias("windows"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    positions_sql = (
        "flatten(transform(windows, w -> sequence(w.start, w.start + w.length - 1)))"
    )
    spans_sql = """zip_with(
        filter(words, (word, i) -> get(words, i - 1) IS DISTINCT FROM word - 1),
        filter(words, (word, i) -> get(words, i + 1) IS DISTINCT FROM word + 1),
        (first, last) -> struct(first AS start, last + 1 AS end))"""
    return aggregated.withColumn(
        "words", F.expr(f"sort_array(array_distinct({positions_sql}))")
    ).selectExpr(
        "owner",
        f"struct({spans_sql} AS hit_spans, bigint(size(words)) AS n_hit, item_ids, true AS contaminated)",
    )
