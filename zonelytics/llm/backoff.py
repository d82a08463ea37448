"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007) trained on the corpus itself.

The model is never collected on one node. For each n, the exploded n-grams are pre-aggregated per block of
documents and hash-partitioned. Each partition sums them into its shard of the count table and joins the
totals back to the n-grams it received. The totals are shuffled back to their blocks, where the scores are
summed per document. Each n-gram produces at most one entry per block, regardless of its frequency.

Data is shuffled as compressed columns, one message per block and partition, because one Spark row per
n-gram would take several times the size of the corpus. N-grams are identified by 64-bit hashes.
When a high partition count would make messages tiny, tree aggregation is used: intermediate combiners sum
the messages of several blocks for a range of partitions and forward the partial sums. This keeps the load
per task independent of corpus size, even for the most frequent word.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.arrays import (
    hash_ngrams,
    hash_words,
    pack,
    concat_ranges,
    runs,
    unpack,
)
from zonelytics.llm.routing import shuffle_widths
from zonelytics.llm.texts import CHUNK_BYTES, chunked, column, iter_rows, utf8
from zonelytics.sources.scratch import materialize, materialize_and_release

ORDER = 3
BACKOFF = 0.4
BLOCK_WORDS = 1 << 20
FAN_OUT = 4096

_NGRAMS_SCHEMA = "sender bigint, partition int, grams binary, counts binary"
_TOTALS_SCHEMA = "sender bigint, partition int, counts binary"


def backoff_scores(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_words: int = BLOCK_WORDS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the integer id, `n_words`, `log10_score`, `perplexity` and `n_backed_off` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. Scoring uses leave-one-out counts, since every n-gram
    would match if a document's own counts were included. A word scores count(context word) / count(context)
    for the longest context in which it was seen, times `backoff` for each context word dropped. With no
    context left it scores (count + 1) / (all words + 1).

    Null or blank text has no words, a score of 0 and a null perplexity. Ids are only passed through, so they
    may be null. Duplicate rows are separate documents that count towards each other's scores. Long texts are
    not truncated. Empty input produces an empty result, and other columns are ignored regardless of their names.

    `block_words` sets how many words a task holds at once. Each block is split into at most `fan_out` messages;
    higher partition counts use intermediate combiners. Neither parameter affects the result.
    """
    if order < 1 or fan_out < 2 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, the fan-out at least 2 and the backoff factor in (0, 1]"
        )
    texts = docs.select(
        column(id_col).cast("bigint").alias("id"), utf8(text_col).alias("text")
    )
    blocks = materialize(
        texts.mapInArrow(
            partial(_build_blocks, block_words),
            "ids array<bigint>, lengths array<bigint>, words binary",
        ).withColumn("block", F.monotonically_increasing_id())
    )
    corpus_words = (
        blocks.selectExpr(
            "sum(aggregate(lengths, 0L, (total, n) -> total + n))"
        ).first()[0]
        or 0
    )
    partitions = max(
        corpus_words // (2 * block_words),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    totals_by_order = (
        _count_corpus_ngrams(blocks, n, partitions, fan_out)
        for n in range(1, order + 1)
    )
    totals = reduce(DataFrame.unionByName, totals_by_order)
    scored = (
        blocks.withColumn("corpus_words", F.lit(corpus_words))
        .groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(
            lambda block, counts: _score_block(order, backoff, block, counts),
            "id bigint, n_words bigint, log10_score double, n_backed_off bigint",
        )
    )
    perplexity = F.pow(10, -F.try_divide("log10_score", "n_words")).alias("perplexity")
    return scored.select(
        F.col("id").alias(id_col), "n_words", "log10_score", perplexity, "n_backed_off"
    )


def _count_corpus_ngrams(
    blocks: DataFrame, n: int, partitions: int, fan_out: int
) -> DataFrame:
    """Return the corpus-wide counts of each block's n-grams, per block and partition, ordered by n-gram hash."""
    width, *combiner_widths = shuffle_widths(partitions, fan_out)
    ngrams = blocks.select("block", "lengths", "words").mapInArrow(
        partial(_explode_ngrams, n, partitions, width), _NGRAMS_SCHEMA
    )
    totals = materialize_and_release(
        _lookup_ngram_totals(ngrams, partitions, combiner_widths)
    )
    return totals.withColumnRenamed("sender", "block").withColumn("n", F.lit(n))


def _lookup_ngram_totals(
    ngrams: DataFrame, partitions: int, combiner_widths: Sequence[int]
) -> DataFrame:
    """Look up the corpus-wide counts of each message's n-grams, using one level of combiners per width."""
    if not combiner_widths:
        return ngrams.repartitionById(partitions, "partition").mapInArrow(
            _join_count_table, _TOTALS_SCHEMA
        )
    width, *remaining_widths = combiner_widths
    grouped = ngrams.groupBy("partition")
    partial_sums = grouped.applyInArrow(
        lambda received: _aggregate_and_forward(partitions, width, received),
        _NGRAMS_SCHEMA,
    )
    totals = _lookup_ngram_totals(
        partial_sums, partitions, remaining_widths
    ).withColumn("sender", F.col("sender").cast("int"))
    return grouped.cogroup(totals.groupBy("sender")).applyInArrow(
        _propagate_totals_back, _TOTALS_SCHEMA
    )


def _build_blocks(
    block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_hashed_docs() -> Iterator[tuple[int | None, np.ndarray]]:
        for chunk in chunked(
            iter_rows(batches), lambda row: len(row[1]) + 1, CHUNK_BYTES
        ):
            ids, texts = zip(*chunk)
            word_hashes, lengths = hash_words(texts)
            yield from zip(ids, np.split(word_hashes, np.cumsum(lengths)))

    for block in chunked(iter_hashed_docs(), lambda doc: len(doc[1]) + 16, block_words):
        ids, word_hashes = zip(*block)
        yield pa.record_batch(
            {
                "ids": pa.array([ids], pa.list_(pa.int64())),
                "lengths": [list(map(len, word_hashes))],
                "words": [zstandard.compress(np.concatenate(word_hashes).tobytes())],
            }
        )


def _extract_ngrams(
    word_hashes: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last-word position and hash of each n-gram that doesn't cross a document boundary."""
    starts = concat_ranges(np.cumsum(lengths) - lengths, np.maximum(lengths - n + 1, 0))
    return starts + n - 1, hash_ngrams(word_hashes, n)[starts]


def _explode_ngrams(
    n: int, partitions: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, lengths, compressed_hashes in iter_rows(batches):
        _, ngrams = _extract_ngrams(
            np.frombuffer(zstandard.decompress(compressed_hashes), np.uint64),
            np.array(lengths),
            n,
        )
        if len(ngrams):
            salt = zlib.crc32(block_id.to_bytes(8, "big"))
            yield _partition_ngrams(
                block_id,
                salt,
                partitions,
                width,
                *np.unique(ngrams, return_counts=True),
            )


def _partition_ngrams(
    sender: int,
    salt: int,
    partitions: int,
    width: int,
    ngrams: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Split sorted n-grams into one message per range of `width` partitions. `salt` picks the target in each range."""
    partition_ids = ((ngrams >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32)
    messages = [
        (
            sender,
            np.int32(range_start + salt % min(width, partitions - range_start)),
            pack(ngrams[run]),
            pack(counts[run]),
        )
        for range_start, run in runs(partition_ids // width * width)
    ]
    return pa.record_batch(
        list(map(pa.array, zip(*messages))), ["sender", "partition", "grams", "counts"]
    )


class _CountTable:
    """Aggregates the messages received by one partition into sorted, distinct `grams` and their summed `counts`."""

    def __init__(self, messages: Iterable[tuple]) -> None:
        self._senders, self._partitions, ngrams, counts = zip(*messages)
        counts = [unpack([part], np.int64) for part in counts]
        self._cuts = np.cumsum([len(part) for part in counts[:-1]], dtype=np.int64)
        self.grams, self._row_of = np.unique(
            unpack(ngrams, np.uint64), return_inverse=True
        )
        self.counts = np.zeros(len(self.grams), np.int64)
        np.add.at(self.counts, self._row_of, np.concatenate(counts))

    def answers(self, totals: np.ndarray) -> pa.RecordBatch:
        """Join `totals`, which is aligned with `grams`, back to the n-grams of each input message."""
        packed = pa.array(map(pack, np.split(totals[self._row_of], self._cuts)))
        columns = [
            pa.array(self._senders),
            pa.array(self._partitions, pa.int32()),
            packed,
        ]
        return pa.record_batch(columns, ["sender", "partition", "counts"])


def _join_count_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate one partition of the count table and look up the total for every n-gram it received."""
    if messages := list(iter_rows(batches)):
        table = _CountTable(messages)
        yield table.answers(table.counts)


def _aggregate_and_forward(partitions: int, width: int, received: pa.Table) -> pa.Table:
    """Aggregate one combiner's messages and forward the partial sums to narrower partition ranges."""
    table = _CountTable(iter_rows(received.to_batches()))
    combiner_id = received["partition"][0].as_py()
    return pa.table(
        _partition_ngrams(
            combiner_id, combiner_id, partitions, width, table.grams, table.counts
        )
    )


def _propagate_totals_back(received: pa.Table, answers: pa.Table) -> pa.Table:
    """Map the totals returned by the next aggregation level back to one combiner's input messages."""
    totals = unpack(answers.sort_by("partition")["counts"].to_pylist(), np.int64)
    return pa.table(_CountTable(iter_rows(received.to_batches())).answers(totals))


def _score_block(
    order: int, backoff: float, block: pa.Table, totals: pa.Table
) -> pa.Table:
    lengths = block["lengths"][0].values.to_numpy()
    word_hashes = np.frombuffer(
        zstandard.decompress(block["words"][0].as_py()), np.uint64
    )
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    messages = sorted(
        iter_rows(totals.select(["n", "partition", "counts"]).to_batches())
    )

    def count_in_other_docs(n: int) -> np.ndarray:
        """Return the leave-one-out count of the n-gram ending at each word."""
        last_positions, ngrams = _extract_ngrams(word_hashes, lengths, n)
        ngram_indices = np.unique(ngrams, return_inverse=True)[1]
        _, pair_indices, in_doc_counts = np.unique(
            doc_indices[last_positions] << 32 | ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        counts = np.zeros(len(word_hashes), np.int64)
        counts[last_positions] = (
            unpack([packed for size, _, packed in messages if size == n], np.int64)[
                ngram_indices
            ]
            - in_doc_counts[pair_indices]
        )
        return counts

    context_counts = count_in_other_docs(1)
    matched_order = np.ones(len(word_hashes), np.int64)
    ratio = (context_counts + 1) / (
        block["corpus_words"][0].as_py() - lengths[doc_indices] + 1
    )
    for n in range(2, order + 1):
        counts = count_in_other_docs(n)
        matches = np.flatnonzero(counts)
        ratio[matches], matched_order[matches] = (
            counts[matches] / np.maximum(context_counts[matches - 1], counts[matches]),
            n,
        )
        context_counts = counts
    backoff_steps = (
        np.minimum(concat_ranges(np.ones_like(lengths), lengths), order) - matched_order
    )
    scores = np.bincount(
        doc_indices, np.log10(ratio) + backoff_steps * math.log10(backoff), len(lengths)
    )
    return pa.table(
        {
            "id": block["ids"][0].values,
            "n_words": lengths,
            "log10_score": scores.astype(np.float64),
            "n_backed_off": np.bincount(
                doc_indices[backoff_steps > 0], minlength=len(lengths)
            ),
        }
    )
