"""Document quality scoring using k-nearest neighbours (k-NN) in a latent semantic space.

Each text is represented as a TF-IDF vector of words, character shapes and word recurrence gaps, since low
quality shows in structure as much as in vocabulary. A truncated SVD of the labelled vectors defines the
latent space. The labelled vectors are broadcast, and each document's exact cosine similarity to all of
them is computed in blocks, so scoring requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.arrays import (
    HASH_MULTIPLIER_64,
    HASH_MULTIPLIER_32,
    hash_words,
    run_starts,
)
from zonelytics.llm.texts import annotate, column
from zonelytics.llm.tfidf import Example, SparseVector, Tfidf

TRAINING_ROWS = 6000
LATENT_DIMENSIONS = 48
NEIGHBOURS = 9

_WORD_TERMS = 2048
_SHAPE_BITS = 10
_RECURRENCE_TERMS = 33
_DIMENSIONS = _WORD_TERMS + (1 << _SHAPE_BITS) + _RECURRENCE_TERMS
_PRODUCTS_PER_BLOCK = 1 << 19

# Map lowercase letters and non-ASCII bytes to `a`, uppercase letters to `A` and digits to `0`. Keep all other bytes.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)

# Latent coordinates are quantised to multiples of 1 / _GRID. This makes dot products exact in any summation
# order, so scores and ties don't depend on which block a document falls in.
_GRID = 1 << 22


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted k-NN model: the latent-space projection, the projected training `vectors` and their `labels`."""

    tfidf: Tfidf
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(
        self, docs: DataFrame, text_col: str = "text", k: int = NEIGHBOURS
    ) -> DataFrame:
        """Add `score`, the mean label of the `k` nearest neighbours weighted by cosine similarity.

        Ties with the k-th neighbour are included. Null or blank texts score 0. Texts with no similar training
        example score 0.5, including when the training set is empty. Duplicate rows get identical scores.
        Long texts are not truncated, and empty input gives empty output. Existing columns are preserved unless
        they share a name with an output column.
        """
        if k < 1:
            raise ValueError("a vote needs at least one neighbour")

        def score_batch(texts: list[bytes]) -> list[np.ndarray]:
            features = self.tfidf.vectors(texts)
            return [
                self.vote(_project(features, self.projection), k)
                * [len(terms) > 0 for terms, _ in features]
            ]

        return annotate(docs, text_col, score_batch, "score double")

    def vote(self, embeddings: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
        """Return the similarity-weighted mean label of the `k` nearest neighbours of each L2-normalised row."""
        scores = np.full(len(embeddings), 0.5)
        n_train = len(self.labels)
        block_size = max(1, _PRODUCTS_PER_BLOCK // max(n_train, 1))
        kth = max(n_train - k, 0)
        for start in range(0, len(embeddings) if n_train else 0, block_size):
            sims = embeddings[start : start + block_size] @ self.vectors.T
            thresholds = np.maximum(np.partition(sims, kth, axis=1)[:, kth], 0)
            rows, neighbours = np.divmod(
                np.flatnonzero(sims >= thresholds[:, None]), n_train
            )
            weights = sims[rows, neighbours]
            total, positive = (
                np.bincount(rows, w, len(sims))
                for w in (weights, weights * self.labels[neighbours])
            )
            np.divide(
                positive, total, out=scores[start : start + block_size], where=total > 0
            )
        return scores


def fit_classifier(
    corpus: DataFrame,
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    training_rows: int = TRAINING_ROWS,
    n_components: int = LATENT_DIMENSIONS,
) -> QualityClassifier:
    """Fit a quality classifier on the rows labelled 0 or 1, using document frequencies from all of `corpus`.

    At most `training_rows` labelled rows are sampled, which also bounds the broadcast size. Rows with a null
    or any other label are ignored, and the sample is deduplicated.
    """
    tfidf = Tfidf.fit(corpus, text_col, style_terms, _DIMENSIONS)
    train_df = labelled.select(
        column(text_col).alias("text"),
        column(label_col).try_cast("double").alias("label"),
    )
    train_df = train_df.filter("label IN (0, 1)")
    examples = tfidf.sample(
        train_df, F.lit(training_rows / max(train_df.count(), 1)), training_rows
    )
    projection = _randomised_svd(examples, n_components)
    vectors = _project([example[1:] for example in examples], projection)
    return QualityClassifier(
        tfidf, projection, vectors, np.array([example.label for example in examples])
    )


def style_terms(texts: list[bytes]) -> list[SparseVector]:
    """Extract hashed word, shape trigram and recurrence gap features. Texts without words get an empty vector.

    Each value is the square root of the term's relative frequency within its feature group, so the three groups
    have equal weight regardless of text length.
    """

    def compute_tf(doc_ids: np.ndarray, terms: np.ndarray, size: int) -> np.ndarray:
        counts = (
            np.bincount(doc_ids * size + terms, minlength=len(texts) * size)
            .astype(np.float32)
            .reshape(-1, size)
        )
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    word_hashes, word_counts = hash_words(texts)
    doc_ids = np.repeat(np.arange(len(texts)), word_counts)
    features = [
        compute_tf(doc_ids, word_hashes.view(np.int64) % _WORD_TERMS, _WORD_TERMS),
        compute_tf(*_shape_trigrams(texts), 1 << _SHAPE_BITS)
        * (word_counts > 0)[:, None],
        compute_tf(
            doc_ids,
            np.frexp(_recurrence_gaps(word_hashes, doc_ids))[1],
            _RECURRENCE_TERMS,
        ),
    ]
    return [
        (terms := np.flatnonzero(row > 0).astype(np.int32), row[terms])
        for row in np.sqrt(np.hstack(features))
    ]


def _shape_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each character-shape trigram, after collapsing runs of the same shape."""
    shapes = np.frombuffer(
        b"".join(b"\n%b\n" % text for text in texts).translate(_CHAR_SHAPE_TABLE),
        np.uint8,
    )
    text_offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])
    is_run_start = run_starts(shapes)
    is_run_start[text_offsets[:-1]] = True
    run_offsets = np.flatnonzero(is_run_start)
    doc_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(run_offsets, text_offsets))
    )
    shapes = shapes[run_offsets].astype(np.uint32)
    same_doc = doc_ids[2:] == doc_ids[:-2]
    trigrams = (
        shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:]
    ) * HASH_MULTIPLIER_32 >> np.uint32(32 - _SHAPE_BITS)
    return doc_ids[2:][same_doc], trigrams[same_doc]


def _recurrence_gaps(words: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the distance in words to each word's previous occurrence in the same text, or 0 if there is none."""
    bits = len(words).bit_length()
    # Pack the position into the low bits so that each word sorts directly after its previous occurrence.
    keys = np.sort(
        (words + doc_ids.view(np.uint64) * HASH_MULTIPLIER_64).view(np.int64) << bits
        | np.arange(len(words))
    )
    gaps = np.empty(len(words), np.int64)
    gaps[keys & (1 << bits) - 1] = np.diff(keys, prepend=0) * ~run_starts(keys >> bits)
    return gaps


def _randomised_svd(examples: Sequence[Example], n_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration (Halko et al., 2011)."""
    matrix = np.zeros((max(len(examples), 1), _DIMENSIONS), np.float32)
    for row, (_, terms, values) in zip(matrix, examples):
        row[terms] = values
    sketch = np.random.default_rng(0).standard_normal(
        (n_components + 16, _DIMENSIONS), np.float32
    )
    for _ in range(3):
        sketch = np.linalg.qr(matrix @ sketch.T)[0].T @ matrix
    return np.ascontiguousarray(
        np.linalg.svd(sketch, full_matrices=False)[2][:n_components].T
    )


def _project(vectors: Sequence[SparseVector], projection: np.ndarray) -> np.ndarray:
    """Project sparse vectors into the latent space, then L2-normalise and quantise them. Zero vectors stay zero."""
    embeddings = np.zeros((len(vectors), projection.shape[1]))
    for row, (terms, values) in zip(embeddings, vectors):
        row[:] = values @ projection.take(terms, axis=0)
    norms = np.linalg.norm(embeddings, axis=1, keepdims=True)
    return (
        np.rint(np.divide(embeddings, norms, out=embeddings, where=norms > 0) * _GRID)
        / _GRID
    )
