"""Token counting with a unigram vocabulary, without materializing the tokens.

The best segmentation of a prefix doesn't depend on what follows it. Each task therefore inserts its distinct
pre-tokens into a trie and runs one forward (Viterbi) step per new node, so shared prefixes are scored only
once. The count at a pre-token's final node is cached and reused for every occurrence.
No shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from zonelytics.llm.texts import annotate

TRIE_NODES = 400_000

# Matches a word with its leading spaces, a newline, or trailing spaces.
_PRE_TOKEN_PATTERN = re.compile(r" *[^ \n]+|\n| +")

# SentencePiece scores out-of-vocabulary characters as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_NUM_CODE_POINTS = 0x110000
_MAX_TRIE_DEPTH = 256


def count_tokens(
    docs: DataFrame,
    piece_scores: Mapping[str, float],
    text_col: str = "text",
    trie_nodes: int = TRIE_NODES,
) -> DataFrame:
    """Add `n_pre_tokens` and `n_tokens`, the number of tokens in the highest-scoring segmentation.

    As in SentencePiece, a space is prepended to the text, U+2581 is treated as a space, and ties are broken by
    the longer final piece. Out-of-vocabulary characters fall back to one token per byte.
    Null and empty texts have no tokens. Rows are independent, so duplicate rows get identical results.
    Long texts are not truncated. Empty input produces empty output. Existing columns are preserved unless
    they share a name with an output column.

    A task resets its trie once it reaches `trie_nodes` nodes, which bounds memory without affecting the result.
    """
    trie = PreTokenTrie(piece_scores, trie_nodes)
    schema = "n_pre_tokens bigint, n_tokens bigint"
    return annotate(
        docs, text_col, lambda texts: zip(*map(trie.measure, texts)), schema
    )


class PreTokenTrie(dict):
    """Maps each pre-token to its token count, computing and caching it on first lookup.

    Each node represents a prefix as (node id, forward score, token count, tail). The tail is the longest suffix
    that is a proper prefix of some piece. Together with the next character, it determines which pieces can end there.
    """

    def __init__(
        self, piece_scores: Mapping[str, float], trie_nodes: int = TRIE_NODES
    ) -> None:
        self._scores = dict(piece_scores)
        self._limit = trie_nodes
        self._unknown = min(piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._openings = {
            piece[:end] for piece in piece_scores for end in range(len(piece))
        } | {""}
        self._longest_path = _MAX_TRIE_DEPTH + max(map(len, piece_scores), default=1)
        self._steps: dict[str, tuple] = {}
        self.nodes: dict[int, tuple[int, float, int, str]] = {}

    def measure(self, text: bytes) -> tuple[int, int]:
        """Return the pre-token and token counts of a UTF-8 text."""
        normalized = (
            " "
            + text.decode(errors="replace").replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            if text
            else ""
        )
        pre_tokens = _PRE_TOKEN_PATTERN.findall(normalized)
        return len(pre_tokens), sum(map(self.__getitem__, pre_tokens))

    def __missing__(self, pre_token: str) -> int:
        nodes, steps = self.nodes, self._steps
        if len(nodes) >= self._limit:
            nodes.clear()
            self.clear()
        node = (0, 0.0, 0, "")
        path = [node]
        for character in pre_token:
            edge = node[0] + ord(character)
            child = nodes.get(edge)
            if child is None:
                suffix = node[3] + character
                tail, pieces = steps.get(suffix) or self._step(suffix)
                best_score, best_count = -math.inf, 0
                for offset, score, num_tokens in pieces:
                    prev_node = path[offset]
                    if (total_score := prev_node[1] + score) > best_score:
                        best_score = total_score
                        best_count = prev_node[2] + num_tokens
                child = (
                    (len(nodes) + 1) * _NUM_CODE_POINTS,
                    best_score,
                    best_count,
                    tail,
                )
                # Very long prefixes are rarely shared, so they are scored as usual but not cached. Their nodes
                # stay in a sliding window that covers the longest piece.
                if len(path) <= _MAX_TRIE_DEPTH:
                    nodes[edge] = child
                elif len(path) > self._longest_path:
                    del path[0]
            path.append(node := child)
        if len(pre_token) <= _MAX_TRIE_DEPTH:
            self[pre_token] = node[2]
        return node[2]

    def _step(self, suffix: str) -> tuple[str, list[tuple[int, float, int]]]:
        """Return the new tail and a (-length, score, token count) tuple for each piece that `suffix` ends with."""
        suffixes = [suffix[start:] for start in range(len(suffix) + 1)]
        pieces = [
            (-len(piece), self._scores[piece], 1)
            for piece in suffixes[:-1]
            if piece in self._scores
        ]
        if suffix[-1] not in self._scores:
            pieces.append((-1, self._unknown, len(suffix[-1].encode())))
        if 4 * len(self._steps) >= self._limit:
            self._steps.clear()
        self._steps[suffix] = step = (
            next(tail for tail in suffixes if tail in self._openings),
            pieces,
        )
        return step
