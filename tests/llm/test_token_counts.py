import struct
import tracemalloc

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_preserves_other_columns,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_sorted_tuples
from zonelytics.llm.queries import SENTENCEPIECE_MODEL_FILE
from zonelytics.llm.token_counts import PreTokenTrie, count_tokens
from zonelytics.llm.vocabularies import read_piece_scores, resolve_tokenizer_path


def build_unigram_model(scores):
    """Serialize piece scores as a SentencePiece protobuf model with byte fallback and no normalisation."""

    def encode_piece(text, score, piece_type):
        piece_bytes = text.replace(" ", "▁").encode()
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece_bytes),
            piece_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    return b"".join(pieces) + b"\x12\x05\x18\x01\x98\x02\x01" + b"\x1a\x02\x20\x00"


def segmentations(text, pieces):
    if not text:
        yield []
    for piece in filter(text.startswith, pieces):
        yield from (
            [piece, *rest] for rest in segmentations(text[len(piece) :], pieces)
        )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(-9, -1), max_size=10
    ),
    st.lists(st.text("ab", min_size=1, max_size=9)),
    st.sampled_from([3, 1000]),
)
def test_counts_match_brute_force_best_segmentation(
    multi_char_scores, words, trie_nodes
):
    scores = {"a": -3, "b": -2, **multi_char_scores}
    trie = PreTokenTrie(scores, trie_nodes)
    for word in words:
        best = max(
            segmentations(word, scores),
            key=lambda seg: (sum(map(scores.get, seg)), list(map(len, seg[::-1]))),
        )
        assert trie[word] == len(best)


def test_shared_prefix_is_scored_once():
    trie = PreTokenTrie({" ": -1, "a": -1, "b": -1})
    assert trie.measure(b"aab aaa aa aab") == (4, 15)
    assert len(trie.nodes) == len([" ", " a", " aa", " aab", " aaa"])


@pytest.mark.parametrize("trie_nodes", [800_000, 200])
def test_counts_match_sentencepiece_unigram_encoder(spark, tmp_path, trie_nodes):
    # SentencePiece sums scores in float32, so round to multiples of 1/16, which it represents exactly.
    raw_scores = read_piece_scores(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    scores = {piece: round(16 * score) / 16 for piece, score in raw_scores.items()}
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    model_path = str(tmp_path / "unigram.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, 100, lang) for lang in SYLLABLES),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    counts_df = count_tokens(
        docs_df, read_piece_scores(model_path), trie_nodes=trie_nodes
    )
    records = collect_records(counts_df)
    assert len(records) == len(rows)
    assert [row["n_tokens"] for row in records] == [
        len(encoder.encode(row["text"] or "")) for row in records
    ]
    assert_preserves_other_columns(counts_df, "n_tokens")


def test_scores_from_merge_ranks_encode_common_words_as_single_tokens():
    trie = PreTokenTrie(
        read_piece_scores(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )
    assert trie.measure(b"the middle of the world is interesting") == (7, 7)


def test_memory_does_not_grow_with_word_length():
    trie = PreTokenTrie({"a": -2, "aaa": -1})
    word = "a" * 90_001
    tracemalloc.start()
    try:
        assert trie[word] == 30_001
        assert tracemalloc.get_traced_memory()[1] < 500_000
    finally:
        tracemalloc.stop()


def test_handles_very_long_text_and_empty_input(spark):
    scores = {" ": -1, "a": -1, "aa": -1}
    assert collect_sorted_tuples(
        count_tokens(documents(spark, ["a" * 200_000 + " é"]), scores).drop("text")
    ) == [(0, 2, 100_004)]
    assert collect_sorted_tuples(count_tokens(documents(spark, []), scores)) == []
