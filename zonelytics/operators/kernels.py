"""NumPy kernels that run on executors over bounded Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits in matrix elements: the memory budget per chunk, and the amount that fits in the CPU cache.
_CELLS_PER_STEP = 1 << 19
_CACHED_CELLS = 1 << 15

_MIN_QUERIES_PER_STEP = 16
_QUERIES_PER_BATCH = 1024


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a float64 matrix with one row per vector."""
    if len(vectors) == 0:
        return np.empty((0, 0))
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def nearest_pairs(
    queries: np.ndarray, corpus: np.ndarray, k: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return query indices, corpus indices and squared distances for each query's `k` nearest neighbours.

    Results are sorted by query, then by distance, with ties broken by the lower corpus index.
    """
    if len(queries) == 0 or len(corpus) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    k = np.broadcast_to(np.minimum(k, len(corpus)), len(queries))
    sq_norms = np.einsum("ij,ij->i", corpus, corpus)
    chunk_size = max(_MIN_QUERIES_PER_STEP, _CELLS_PER_STEP // len(corpus))
    results = []
    for start in range(0, len(queries), chunk_size):
        query_idx, corpus_idx, distances = _nearest_pairs_chunk(
            queries[start : start + chunk_size],
            corpus,
            sq_norms,
            k[start : start + chunk_size],
        )
        results.append((query_idx + start, corpus_idx, distances))
    return tuple(np.concatenate(part) for part in zip(*results))


def _nearest_pairs_chunk(
    queries: np.ndarray, corpus: np.ndarray, sq_norms: np.ndarray, k: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select candidates with one matrix product, allowing for rounding error, then rerank them by exact distance."""
    scores = queries @ corpus.T
    scores *= -2
    scores += sq_norms
    kth_scores = np.partition(scores, np.unique(k) - 1, axis=1)[
        np.arange(len(k)), k - 1
    ]
    tolerance = 1e-12 * (sq_norms.max() + np.einsum("ij,ij->i", queries, queries))
    query_idx, corpus_idx = np.nonzero(scores <= (kth_scores + tolerance)[:, None])
    # Sum the squared differences in dimension order so identical vectors get exactly equal distances.
    chunks = np.array_split(
        np.arange(len(query_idx)), 1 + len(query_idx) * corpus.shape[1] // _CACHED_CELLS
    )
    diffs = (queries[query_idx[chunk]] - corpus[corpus_idx[chunk]] for chunk in chunks)
    distances = np.concatenate(
        [np.square(diff).cumsum(axis=1)[:, -1].copy() for diff in diffs]
    )
    order = np.lexsort((distances, query_idx))
    top_k = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k[query_idx]
    ]
    return query_idx[top_k], corpus_idx[top_k], distances[top_k]


def nearest_rows(queries: np.ndarray, corpus: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's `k` nearest corpus rows, nearest first."""
    return nearest_pairs(queries, corpus, k)[1].reshape(
        len(queries), min(k, len(corpus))
    )


def with_hits(
    queries: Iterable[pa.RecordBatch], corpus: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Replace each query's `embedding` with `hits`, its `_k` nearest corpus rows. `corpus` must be sorted by id."""
    matrix = to_matrix(corpus["embedding"])
    payload = corpus.drop_columns(["embedding"])
    for input_batch in queries:
        for start in range(0, input_batch.num_rows, _QUERIES_PER_BATCH):
            batch = input_batch.slice(start, _QUERIES_PER_BATCH)
            query_idx, corpus_idx, distances = nearest_pairs(
                to_matrix(batch["embedding"]), matrix, batch["_k"].to_numpy()
            )
            matches = payload.take(corpus_idx).append_column(
                "distance", pa.array(distances)
            )
            hits = pa.StructArray.from_arrays(
                [c.combine_chunks() for c in matches.columns], matches.column_names
            )
            offsets = np.searchsorted(query_idx, np.arange(batch.num_rows + 1)).astype(
                np.int32
            )
            yield batch.drop_columns(["embedding"]).append_column(
                "hits", pa.ListArray.from_arrays(offsets, hits)
            )


def project_batches(
    batches: Iterable[pa.ListArray], weights: np.ndarray | None, dimensions: int
) -> Iterator[pa.ListArray]:
    """Apply `project_terms` in chunks to bound memory, since the output vectors are far larger than the input terms."""
    chunk_size = _CELLS_PER_STEP // dimensions
    for terms in batches:
        for start in range(0, len(terms), chunk_size):
            yield project_terms(terms.slice(start, chunk_size), weights, dimensions)


def project_terms(
    terms: pa.ListArray, weights: np.ndarray | None, dimensions: int
) -> pa.ListArray:
    """Embed each list of term ids by random projection, as the L2-normalized weighted sum of its term vectors.

    Each term vector is a pseudo-random sign pattern seeded by the term id. Weights are integers, so the
    sum is exact and a document's embedding doesn't depend on how the input is batched.
    """
    term_ids = terms.flatten().to_numpy()
    doc_idx = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
    sums = np.zeros((len(terms), dimensions))
    chunk_size = _CELLS_PER_STEP // dimensions
    for start in range(0, len(term_ids), chunk_size):
        chunk_terms = term_ids[start : start + chunk_size]
        term_vectors = _sign_patterns(chunk_terms, dimensions) * (
            1 if weights is None else weights[chunk_terms, None]
        )
        chunk_doc_idx, offsets = np.unique(
            doc_idx[start : start + chunk_size], return_index=True
        )
        sums[chunk_doc_idx] += np.add.reduceat(term_vectors, offsets, dtype=np.int64)
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return as_lists(
        np.divide(sums, norms, out=sums, where=norms > 0).astype(np.float32)
    )


def _sign_patterns(term_ids: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate one +1/-1 vector per term from the output bits of SplitMix64 seeded with the term id."""
    counters = np.arange(1, -(-dimensions // 64) + 1, dtype=np.uint64)
    state = term_ids.astype(np.uint64)[:, None] + counters * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    state ^= state >> np.uint64(31)
    bits = np.unpackbits(state.astype("<u8").view(np.uint8), axis=1, count=dimensions)
    return bits.astype(np.int8) * 2 - 1
