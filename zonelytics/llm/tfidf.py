"""Sparse TF-IDF vectorization over hashed terms, with bounded sampling of training examples."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.texts import annotate, text_chunks, utf8

# Unique term indices and their corresponding values.
SparseVector = tuple[np.ndarray, np.ndarray]

# Maps a list of UTF-8 texts to one term frequency vector per text.
TermFrequencyFn = Callable[[list[bytes]], Iterable[SparseVector]]

_SAMPLING_HASH_RANGE = 1 << 52


class Example(NamedTuple):
    label: object
    terms: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Tfidf:
    """Converts UTF-8 texts to L2-normalized TF-IDF vectors using the given term frequency function."""

    frequencies: TermFrequencyFn
    idf: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str,
        frequencies: TermFrequencyFn,
        num_features: int,
    ) -> Tfidf:
        """Fit IDF weights on all documents. The data collected to the driver is bounded by `num_features`."""

        def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # The extra last element holds the total document count.
            counts = np.zeros(num_features + 1, np.int64)
            for chunk in (
                chunk for batch in batches for chunk in text_chunks(batch["text"])
            ):
                np.add.at(
                    counts,
                    np.concatenate([terms for terms, _ in frequencies(chunk)]),
                    1,
                )
                counts[-1] += len(chunk)
            yield pa.record_batch(
                {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
            )

        partial_counts = docs.select(utf8(text_col).alias("text")).mapInArrow(
            count_docs, "term bigint, documents bigint"
        )
        terms, sums = partial_counts.groupBy("term").sum("documents").toArrow().columns
        doc_freqs = np.zeros(num_features + 1)
        doc_freqs[terms.to_numpy()] = sums.to_numpy()
        return cls(
            frequencies,
            (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32),
        )

    def vectors(self, texts: list[bytes]) -> list[SparseVector]:
        weighted = (
            (terms, tf.astype(np.float32) * self.idf[terms])
            for terms, tf in self.frequencies(texts)
        )
        return [
            (terms, values / (np.sqrt(values @ values) or 1))
            for terms, values in weighted
        ]

    def sample(
        self, labelled: DataFrame, fraction: Column, max_rows: int
    ) -> list[Example]:
        """Sample (`text`, `label`) rows with probability `fraction` and return up to `max_rows` shuffled examples.

        Sampling is based on a hash of the text, so it is independent of partitioning. Duplicate rows count once.
        """
        priority = (
            F.pmod(F.xxhash64(utf8("text")), F.lit(_SAMPLING_HASH_RANGE))
            / _SAMPLING_HASH_RANGE
            / F.least(fraction, F.lit(1.0))
        )
        sampled = (
            labelled.select("text", "label", priority.alias("ticket"))
            .filter("ticket < 1")
            .distinct()
        )
        vectors = annotate(
            sampled,
            "text",
            lambda texts: zip(*self.vectors(texts)),
            "terms array<int>, values array<float>",
        )
        table = (
            vectors.drop("text")
            .filter("size(terms) > 0")
            .orderBy("ticket", "label")
            .limit(max_rows)
            .toArrow()
        )
        return [
            Example(label.as_py(), terms.values.to_numpy(), values.values.to_numpy())
            for label, terms, values in zip(
                table["label"], table["terms"], table["values"]
            )
        ]
