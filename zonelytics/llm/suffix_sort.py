"""Sorting and longest common prefix (LCP) computation for selected suffixes of a byte string."""

from __future__ import annotations

import numpy as np

from zonelytics.llm.arrays import concat_ranges

_WORD_BYTES = 8


def words_at(data: bytes) -> np.ndarray:
    """Return the big-endian 64-bit word at each byte offset, so that numeric order matches lexicographic order."""
    return np.ndarray(len(data) + 1, ">u8", data + bytes(_WORD_BYTES), strides=(1,))


def _gather_words(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return words[np.minimum(positions, len(words) - 1)].astype(np.uint64)


def multikey_quicksort(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices that sort the suffixes at `starts` by their first `depth` bytes (Bentley and Sedgewick, 1997).

    Each range is partitioned three ways around a pivot word, and only suffixes equal to the pivot advance to
    their next word. Partitioning is vectorized across all unsorted ranges.
    """
    order = np.arange(len(starts))
    rng = np.random.default_rng(0)
    lows = np.array([0])
    sizes = np.array([len(starts)])
    offsets = np.array([0])
    while (unsorted := (sizes > 1) & (offsets < depth)).any():
        lows = lows[unsorted]
        sizes = sizes[unsorted]
        offsets = offsets[unsorted]
        suffix_ids = order[concat_ranges(lows, sizes)]
        range_starts = np.cumsum(sizes) - sizes
        keys = _gather_words(words, starts[suffix_ids] + np.repeat(offsets, sizes))
        samples = keys[
            range_starts + (rng.random((3, len(sizes))) * sizes).astype(np.int64)
        ]
        pivots = np.repeat(
            np.clip(samples[0], samples[1:].min(axis=0), samples[1:].max(axis=0)), sizes
        )
        partitions = []
        for mask, advance in (
            (keys < pivots, 0),
            (keys == pivots, _WORD_BYTES),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, range_starts, dtype=np.int64)
            order[concat_ranges(lows, counts)] = suffix_ids[np.flatnonzero(mask)]
            partitions.append((lows, counts, offsets + advance))
            lows = lows + counts
        lows, sizes, offsets = map(np.concatenate, zip(*partitions))
    return order


def adjacent_lcp_lengths(
    words: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor in `starts`, capped at `depth`."""
    lcp_lengths = np.zeros(len(starts), np.int64)
    active = np.arange(1, len(starts))
    byte_limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    for offset in range(0, depth, _WORD_BYTES):
        diff_bits = _gather_words(words, starts[active] + offset) ^ _gather_words(
            words, starts[active - 1] + offset
        )
        lcp_lengths[active] += _WORD_BYTES - np.searchsorted(
            byte_limits, diff_bits, "right"
        )
        active = active[diff_bits == 0]
    return np.minimum(lcp_lengths, depth)
