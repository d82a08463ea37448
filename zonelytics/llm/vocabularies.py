"""Readers for the vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import math
import os
from pathlib import Path

import sentencepiece

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Vocabularies are sent to every task, so file size is checked against this limit before reading.
MAX_FILE_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise FileNotFoundError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def _read(path: str) -> bytes:
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is too large for a vocabulary that is sent to every task"
        )
    return Path(path).read_bytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file. Ranks are also the token ids."""
    lines = (line.split() for line in _read(path).splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_piece_scores(path: str) -> dict[str, float]:
    """Read the log-probabilities of a SentencePiece model's non-special pieces, replacing U+2581 with a space.

    BPE models store merge ranks instead of the log-probabilities found in unigram models. Ranks follow
    frequency, so they are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=_read(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id).replace(
            "\N{LOWER ONE EIGHTH BLOCK}", " "
        ): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ranked, 1)
    }
