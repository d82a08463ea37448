"""NumPy routines that several operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# About 2^64 and 2^32 over the golden ratio: odd multipliers that spread any difference into the high bits.
HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)

# A table for `bytes.translate` that turns ASCII white space into spaces and lowers A-Z.
LOWERCASE_TABLE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ").lower()

_WORD_BYTES = 8
_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_WORD_BYTES + 1)], np.uint64
)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def find_words(
    texts: Sequence[bytes], fold: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Translate texts by `fold` and join them. Also return where each word starts and ends, and the words per text.

    Words are what lies between the bytes that `fold` turns into spaces.
    """
    joined = b" ".join([b"", *texts, b" " * _WORD_BYTES]).translate(fold)
    edges = np.flatnonzero(run_starts(np.frombuffer(joined, np.uint8) == ord(" ")))[1:]
    starts, ends = edges[::2].copy(), edges[1::2]
    return (
        joined,
        starts,
        ends,
        np.diff(
            np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
        ),
    )


def hash_words(
    texts: Sequence[bytes], fold: bytes = LOWERCASE_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of some texts, and the number of words in each text.

    A word is read eight bytes at a time. Each part is scrambled with its distance from the word's end, and summed.
    """
    joined, starts, ends, counts = find_words(texts, fold)
    parts = (ends - starts + _WORD_BYTES - 1) >> 3
    firsts = np.cumsum(parts) - parts
    word_of = np.repeat(np.arange(len(parts)), parts)
    places = (starts - _WORD_BYTES * firsts)[word_of] + _WORD_BYTES * np.arange(
        len(word_of)
    )
    left = ends[word_of] - places
    values = np.ndarray(len(joined) - _WORD_BYTES + 1, "<u8", joined, strides=(1,))[
        places
    ]
    values &= _BYTE_MASKS[np.minimum(left, _WORD_BYTES)]
    sums = np.cumsum(
        _mix_bits(_mix_bits(values) + left.view(np.uint64) * HASH_MULTIPLIER_64)
    )[firsts + parts - 1]
    return np.diff(sums, prepend=np.uint64(0)), counts


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER_64
    return values ^ (values >> np.uint64(29))


def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of `n` word hashes, by its first position."""
    size = max(len(words) - n + 1, 0)
    grams = words[:size]
    for offset in range(1, n):
        grams = _mix_bits(grams) + words[offset : offset + size]
    return grams


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` hashes, the position of the first that has the least upper half."""
    least = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least & _LOW_32_MASK).view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers of several ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each run of equal whole numbers, as its value and its place."""
    starts = np.flatnonzero(run_starts(values)).tolist()
    return zip(values[starts].tolist(), map(slice, starts, [*starts[1:], len(values)]))


def compress(data: bytes) -> bytes:
    return zstandard.compress(data, 1)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers byte plane by byte plane, which suits small or sorted ones."""
    return compress(
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )


def unpack(packed: Sequence[bytes], dtype: type) -> np.ndarray:
    """The numbers of several results of `pack`, one after another."""
    width = np.dtype(dtype).itemsize
    planes = [
        np.frombuffer(zstandard.decompress(part), np.uint8).reshape(width, -1)
        for part in packed
    ]
    return (
        np.ascontiguousarray(np.hstack([np.empty((width, 0), np.uint8), *planes]).T)
        .view(dtype)
        .ravel()
    )
