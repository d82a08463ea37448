"""Exact substring deduplication across a corpus, using a distributed sparse suffix array.

A byte is removed if it lies in a window of `length` bytes that also occurs earlier, either in a document with a
smaller id or at a lower offset in the same one. Windows are matched on the original input and never span documents.

1. Each window selects the suffix that starts at its minimizer (minimum-hash position), so identical windows
   select the same one. Adjacent windows usually share a minimizer, leaving about one suffix in `length / 3` to
   sort. Each suffix is shuffled together with the bytes of the windows that selected it.
2. Sampled splitters range-partition the suffixes by prefix, then by position, which avoids skew by spreading
   very frequent substrings over many buckets.
3. Each bucket is sorted with multikey quicksort. Two windows match if and only if their suffixes, and their
   reversed preceding bytes, have long enough common prefixes (LCP). Hash collisions cannot cause a match.
4. Suffixes with the same prefix may straddle a bucket boundary, so each bucket emits its first occurrence of
   every such window for cross-bucket comparison.

A large corpus needs several shuffles to route a suffix to its bucket, and all their output is on disk at once. The
buckets are therefore processed in as many passes as there are shuffles, keeping disk usage proportional to the input.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from zonelytics.llm.arrays import (
    HASH_MULTIPLIER_64,
    compress,
    hash_ngrams,
    pack,
    run_starts,
    runs,
    unpack,
    window_minima,
)
from zonelytics.llm.routing import plan_passes, shuffle_widths
from zonelytics.llm.splitters import SAMPLES_PER_BUCKET, choose_splitters
from zonelytics.llm.suffix_sort import (
    multikey_quicksort,
    adjacent_lcp_lengths,
    words_at,
)
from zonelytics.llm.texts import (
    CHUNK_BYTES,
    chunked,
    column,
    iter_rows,
    unused_column_name,
    utf8,
    with_struct_fields,
)
from zonelytics.sources.scratch import materialize_and_release

MIN_REPEAT_BYTES = 100
SUFFIXES_PER_BUCKET = 100_000
FAN_OUT = 768

_WINDOWS_PER_STEP = 1 << 16
_SUFFIX_DTYPES = {
    "doc": np.int64,
    "start": np.int32,
    "before": np.int32,
    "size": np.int32,
}
_PACKED_SUFFIXES_SCHEMA = ", ".join(
    [
        "bucket int",
        "count int",
        "data binary",
        *(f"{name} binary" for name in _SUFFIX_DTYPES),
    ]
)
_REPEATS_SCHEMA = pa.schema(
    {"doc": pa.int64(), "start": pa.int32(), "end": pa.int32(), "window": pa.binary()}
)
_RESULT_TYPE = pa.struct(
    {
        "kept_bytes": pa.binary(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = MIN_REPEAT_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add `kept_bytes`, the deduplicated UTF-8 text, and `removed_spans`, the merged half-open byte ranges removed.

    The output is binary because a span can split a multi-byte character. Nothing is removed from null, empty or
    short texts. Ids must be integers. Rows with a null id cannot be ordered, so they are left intact and never
    cause a removal. Rows with the same id are treated as one document and have the same ranges removed, so
    duplicate rows don't count as repeats of each other. Long texts are not truncated, and empty input gives empty
    output. Existing columns are preserved unless they share a name with an output column.

    `bucket_suffixes` sets how many suffixes a task holds in memory. Each task writes to at most `fan_out`
    partitions so that blocks stay large enough to compress; more buckets require an additional shuffle.
    Neither setting affects the result.
    """
    if length < 8 or fan_out < 2:
        raise ValueError(
            "a repeat must be at least 8 bytes long, and the fan-out at least 2"
        )
    doc_id = column(id_col).cast("bigint")
    texts = docs.select(doc_id.alias("doc"), utf8(text_col).alias("text")).where(
        "doc IS NOT NULL"
    )
    pass_results = (
        buckets.mapInArrow(
            partial(_search_bucket, length),
            "doc bigint, start int, end int, window binary",
        )
        for buckets in _range_partition_suffixes(
            texts, length, bucket_suffixes, fan_out
        )
    )
    candidates = reduce(
        DataFrame.unionByName, map(materialize_and_release, pass_results)
    )
    rank = F.rank().over(Window.partitionBy("window").orderBy("doc", "start"))
    cross_bucket_spans = (
        candidates.where("window IS NOT NULL")
        .withColumn("copy", rank)
        .where("copy > 1")
        .drop("copy")
    )
    spans = candidates.where("window IS NULL").unionByName(cross_bucket_spans)
    join_key, spans_col = (unused_column_name(docs) + name for name in ("doc", "spans"))
    spans_by_doc = (
        spans.groupBy("doc")
        .agg(F.collect_set(F.struct("start", "end")))
        .toDF(join_key, spans_col)
    )
    # Force a sort-merge join: the spans grow with the corpus, so they must not be broadcast.
    joined = (
        docs.withColumn(join_key, doc_id)
        .join(spans_by_doc.hint("merge"), join_key, "left")
        .drop(join_key)
    )
    dedup_udf = F.arrow_udf(_remove_spans_in_batches, from_arrow_type(_RESULT_TYPE))
    return with_struct_fields(
        joined,
        dedup_udf(utf8(text_col), f"{spans_col}.start", f"{spans_col}.end"),
        _RESULT_TYPE.names,
    ).drop(spans_col)


def _range_partition_suffixes(
    texts: DataFrame, length: int, bucket_suffixes: int, fan_out: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame of packed suffix blocks for each pass, with one partition per bucket."""
    keys = choose_splitters(
        texts.mapInArrow(partial(_sample_keys, length, bucket_suffixes), "key binary")
    )
    splitters = texts.sparkSession.sparkContext.broadcast(np.array(keys, np.bytes_))
    bucket_ranges = plan_passes(len(keys) + 1, fan_out)
    for buckets in bucket_ranges:
        df = texts
        read = partial(_select_suffixes, length, bucket_suffixes * len(bucket_ranges))
        for width in shuffle_widths(len(buckets), fan_out):
            packed = df.mapInArrow(
                partial(
                    _pack_suffixes_by_bucket, read, length, splitters, buckets, width
                ),
                _PACKED_SUFFIXES_SCHEMA,
            )
            df = packed.repartitionById(len(buckets), "bucket")
            read = partial(_unpack_suffixes, bucket_suffixes)
        yield df


def _min_prefix_length(length: int) -> int:
    """Return the minimum number of bytes of the selected suffix that fall inside the window."""
    return max(8, length // 3)


@dataclass(frozen=True)
class _SuffixBatch:
    """A batch of selected suffixes. Each has `size` bytes in `data`, of which `before` precede its `start` in `doc`."""

    data: bytes
    doc: np.ndarray
    start: np.ndarray
    before: np.ndarray
    size: np.ndarray

    @property
    def places(self) -> np.ndarray:
        """The start offset of each suffix in `data`."""
        return np.cumsum(self.size) - self.size + self.before

    def range_keys(self, length: int) -> np.ndarray:
        """Return each suffix's range-partitioning key as a row of bytes: prefix, document id, then start offset."""
        prefixes = sliding_window_view(
            np.frombuffer(self.data, np.uint8), _min_prefix_length(length)
        )[self.places]
        return np.hstack(
            [
                prefixes,
                np.column_stack([self.doc, self.start]).astype(">i8").view(np.uint8),
            ]
        )


def _select_suffixes(
    length: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_SuffixBatch]:
    """Yield the suffixes that start at window minimizers, in batches of about `limit`."""

    def iter_segments() -> Iterator[tuple]:
        for doc_id, text in iter_rows(batches):
            for offset in range(0, len(text) - length + 1, _WINDOWS_PER_STEP):
                segment = text[offset : offset + _WINDOWS_PER_STEP + length - 1]
                hashes = (
                    np.ndarray(
                        len(segment) - _min_prefix_length(length) + 1,
                        "<u8",
                        segment,
                        strides=(1,),
                    )
                    * HASH_MULTIPLIER_64
                )
                minimizers = window_minima(
                    hashes, length - _min_prefix_length(length) + 1
                )
                starts = np.flatnonzero(run_starts(minimizers))
                ends, minimizers = (
                    np.append(starts[1:], len(minimizers)) + length - 1,
                    minimizers[starts],
                )
                data = b"".join(
                    [
                        segment[start:end]
                        for start, end in zip(starts.tolist(), ends.tolist())
                    ]
                )
                yield data, np.full(
                    len(minimizers), doc_id
                ), offset + minimizers, minimizers - starts, ends - starts

    for chunk in chunked(iter_segments(), lambda segment: len(segment[1]), limit):
        data, *metadata = zip(*chunk)
        yield _SuffixBatch(b"".join(data), *map(np.concatenate, metadata))


def _sample_keys(
    length: int, bucket_suffixes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for suffixes in _select_suffixes(length, bucket_suffixes, batches):
        positions = np.column_stack(
            [suffixes.doc, suffixes.start, suffixes.size]
        ).astype(np.uint64)
        scaled_hashes = hash_ngrams(positions.ravel(), 3)[::3] / 2.0**64
        keys = suffixes.range_keys(length)[
            scaled_hashes < SAMPLES_PER_BUCKET / bucket_suffixes
        ]
        yield pa.record_batch(
            {"key": pa.array([key.tobytes() for key in keys], pa.binary())}
        )


def _pack_suffixes_by_bucket(
    read: Callable[..., Iterator[_SuffixBatch]],
    length: int,
    splitters: Broadcast,
    share: range,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack the suffixes in the bucket range `share` into compressed blocks, with bucket ids relative to its start.

    Each block covers `width` adjacent buckets and is routed to one of them by hash.
    """
    for suffixes in read(batches):
        keys = suffixes.range_keys(length)
        buckets = (
            np.searchsorted(splitters.value, keys.view(f"S{keys.shape[1]}").ravel())
            - share.start
        )
        in_range = np.flatnonzero((buckets >= 0) & (buckets < len(share)))
        buckets = buckets // width * width
        if not len(in_range):
            continue
        order = in_range[np.argsort(buckets[in_range], kind="stable")]
        ends = np.cumsum(suffixes.size)
        blocks = []
        for first_bucket, run in runs(buckets[order]):
            indices = order[run]
            byte_ranges = zip(
                (ends[indices] - suffixes.size[indices]).tolist(),
                ends[indices].tolist(),
            )
            data = compress(
                b"".join([suffixes.data[start:end] for start, end in byte_ranges])
            )
            metadata = (
                pack(getattr(suffixes, name)[indices].astype(dtype))
                for name, dtype in _SUFFIX_DTYPES.items()
            )
            bucket = first_bucket + zlib.crc32(data) % min(
                width, len(share) - first_bucket
            )
            blocks.append((np.int32(bucket), np.int32(len(indices)), data, *metadata))
        yield pa.record_batch(
            list(map(pa.array, zip(*blocks))),
            ["bucket", "count", "data", *_SUFFIX_DTYPES],
        )


def _unpack_suffixes(
    limit: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[_SuffixBatch]:
    """Decompress packed blocks into batches of about `limit` suffixes."""
    for blocks in chunked(iter_rows(batches), lambda block: block[1], limit):
        _, _, data, *metadata = zip(*blocks)
        yield _SuffixBatch(
            b"".join(map(zstandard.decompress, data)),
            *map(unpack, metadata, _SUFFIX_DTYPES.values()),
        )


def _search_bucket(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for suffixes in _unpack_suffixes(math.inf, batches):
        yield from _find_repeats(length, suffixes)


def _find_repeats(length: int, suffixes: _SuffixBatch) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans, plus its boundary windows and their bytes for cross-bucket comparison."""
    words, offsets = words_at(suffixes.data), suffixes.places
    order = multikey_quicksort(words, offsets, length)
    lcp = adjacent_lcp_lengths(words, offsets[order], length)
    prefix_group = np.cumsum(lcp < _min_prefix_length(length))
    at_boundary = (prefix_group == 1) | (prefix_group == prefix_group[-1])
    is_candidate = at_boundary | (np.bincount(prefix_group)[prefix_group] > 1)
    order = order[is_candidate]
    lcp = lcp[is_candidate]
    at_boundary = at_boundary[is_candidate]
    offsets, doc, start, before = (
        offsets[order],
        suffixes.doc[order],
        suffixes.start[order],
        suffixes.before[order],
    )
    after = suffixes.size[order] - before

    rev_words = words_at(suffixes.data[::-1])
    rev_offsets = len(suffixes.data) - offsets
    rev_order = multikey_quicksort(
        rev_words, rev_offsets, length - _min_prefix_length(length)
    )
    rev_lcp = adjacent_lcp_lengths(rev_words, rev_offsets[rev_order], length)
    rev_rank = np.argsort(rev_order)
    position = np.unique(doc, return_inverse=True)[1] << 32 | start

    # All windows of a suffix overlap, so its duplicate windows merge into a single span.
    span_start = start + length
    span_end = start.copy()
    for shift in range(length - _min_prefix_length(length) + 1):
        rows = np.flatnonzero((shift <= before) & (length - shift <= after))
        window_ids = (
            np.cumsum(lcp < length - shift)[rows] << 32
            | np.cumsum(rev_lcp < shift)[rev_rank[rows]]
        )
        window_ids = np.unique(window_ids, return_inverse=True)[1]
        first_position = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(first_position, window_ids, position[rows])
        is_duplicate = position[rows] > first_position[window_ids]
        duplicate_rows, boundary_rows = (
            rows[is_duplicate],
            rows[~is_duplicate & at_boundary[rows]],
        )
        span_start[duplicate_rows] = start[duplicate_rows] - shift
        span_end[duplicate_rows] = np.maximum(
            span_end[duplicate_rows], start[duplicate_rows] - shift + length
        )
        boundary_rows = boundary_rows[
            np.unique(window_ids[~is_duplicate & at_boundary[rows]], return_index=True)[
                1
            ]
        ]
        if len(boundary_rows):
            windows = [
                suffixes.data[offset : offset + length]
                for offset in (offsets[boundary_rows] - shift).tolist()
            ]
            window_starts = start[boundary_rows] - shift
            yield pa.record_batch(
                [doc[boundary_rows], window_starts, window_starts + length, windows],
                _REPEATS_SCHEMA,
            )
    matches = np.flatnonzero(span_start < span_end)
    yield pa.record_batch(
        [doc[matches], span_start[matches], span_end[matches], [None] * len(matches)],
        _REPEATS_SCHEMA,
    )


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for columns in batches:
        rows = iter_rows([pa.record_batch(list(columns), ["text", "starts", "ends"])])
        for chunk in chunked(rows, lambda row: len(row[0]), CHUNK_BYTES):
            yield pa.array(
                [
                    _remove_spans(text, starts or [], ends or [])
                    for text, starts, ends in chunk
                ],
                _RESULT_TYPE,
            )


def _remove_spans(
    text: bytes, starts: list[int], ends: list[int]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove the given byte ranges from `text`, returning the remaining bytes and the merged ranges."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], min(end, len(text)))
        elif start < len(text):
            merged.append((start, min(end, len(text))))
    bounds = [0, *(bound for span in merged for bound in span), len(text)]
    return (
        b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        merged,
    )
