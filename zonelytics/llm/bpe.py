"""Linear-time byte-level BPE encoding, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation,
yields the same two tokens (Berglund and van der Merwe, 2023). The encoder therefore doesn't replay merges over
the text. It takes the longest match from an Aho-Corasick automaton, checks it against the previous token,
and backtracks to shorter tokens if they are incompatible. Dead-end positions are never retried.

Bytes are represented as Latin-1 characters because the automaton operates on strings. No shuffle is required.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Hashable, Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.pre_tokens import split_texts
from zonelytics.llm.texts import DeferredCall, annotate, column
from zonelytics.llm.vocabularies import read_ranks

# Pre-tokenization pattern for GPT-2 style vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MEMO_ENTRIES = 400_000

_MAX_CACHE_KEY_LENGTH = 64
_ROWS_PER_CHUNK = 512


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Add `token_ids` by encoding each match of `pattern` independently with the ranks in a `.tiktoken` file.

    With `round_trip`, the same task also decodes the ids into `decoded`. Special token strings are treated as
    ordinary text. Null and empty texts produce no tokens. Duplicate rows get identical results.
    Long texts are not truncated. Empty input stays empty. Other columns are preserved unless an output overwrites them.
    """
    ranks = read_ranks(ranks_path)
    encoder = DeferredCall(Encoder, ranks, pattern)
    decoder = DeferredCall(Decoder, ranks)

    def encode_batch(texts: list[bytes]) -> list[pa.Array]:
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)] if round_trip else [ids]

    return annotate(
        docs,
        text_col,
        encode_batch,
        "token_ids array<int>" + (", decoded binary" if round_trip else ""),
    )


def decode_tokens(
    rows: DataFrame, ranks_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token id lists into a binary `decoded` column. A null list, null id or unknown id produces null."""
    decoder = Decoder(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                yield decoder.decode(batch.slice(start, _ROWS_PER_CHUNK))

    return rows.withColumn(
        "decoded", decode_batches(column(ids_col).try_cast("array<int>"))
    )


class Decoder:
    """Decodes lists of token ids into bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        # Ids missing from the vocabulary map to null. The extra last entry is a null sentinel for out-of-range ids.
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32),
            len(self._tokens) - 1,
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0))).astype(
            np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(ids), mask=id_lists.is_null()
            ),
            b"",
        )


class _BoundedCache(dict):
    """Memoization cache that stores results only for short keys and evicts all entries when full."""

    def __init__(self, compute: Callable) -> None:
        self.compute = compute

    def __missing__(self, key: Hashable) -> object:
        result = self.compute(key)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


class Encoder:
    """BPE encoder that produces the same ids as tiktoken for the same ranks and pattern."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        self._pieces = _BoundedCache(self._encode_piece)
        self._compatible = _BoundedCache(self._survives_merging)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        encoded = [
            b"".join(map(self._pieces.__getitem__, pieces))
            for pieces in split_texts(texts, self._pattern)
        ]
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(encoded), np.int32)
        )

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            (
                token[:end]
                for end in range(len(token) - 1, 0, -1)
                if token[:end] in self._ranks
            ),
            "",
        )

    def _encode_piece(self, piece: str) -> bytes:
        """Encode one pattern match as packed 32-bit token ids."""
        text = piece.encode().decode("latin-1")
        tokens = [text] if text in self._ranks else self._backtrack(text)
        return struct.pack(f"{len(tokens)}i", *map(self._ranks.__getitem__, tokens))

    def _backtrack(self, text: str) -> list[str]:
        compatible = self._compatible
        longest_prefix = self._shorter
        text_length = len(text)
        # The next candidate token at each position. An empty string marks a dead end.
        candidates = [text] * (text_length + 1)
        for end_index, (offset, token) in self._automaton.iter(text):
            candidates[end_index - offset] = token
        tokens, position = [""], 0
        while position < text_length:
            token = candidates[position]
            if not token:
                position -= len(tokens.pop())
            elif candidates[position + len(token)] and compatible[tokens[-1], token]:
                tokens.append(token)
                position += len(token)
            else:
                candidates[position] = longest_prefix[token]
        return tokens[1:]

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        """Check whether merging two tokens' bytes in rank order yields the same tokens. The first may be empty."""
        get_rank = self._ranks.get
        parts = list(pair[0] + pair[1])
        ranks = [
            get_rank(left + right, math.inf) for left, right in zip(parts, parts[1:])
        ]
        while ranks and (min_rank := min(ranks)) < math.inf:
            merge_index = ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del ranks[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
                ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts == [token for token in pair if token]
