import pytest
import regex
import tiktoken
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
from tests.support import get_physical_plan, collect_records, collect_sorted_tuples
from zonelytics.llm import bpe
from zonelytics.llm.bpe import SPLIT_PATTERN, Encoder, decode_tokens, encode_texts
from zonelytics.llm.pre_tokens import split_texts
from zonelytics.llm.queries import BPE_RANKS_FILE
from zonelytics.llm.vocabularies import read_ranks, resolve_tokenizer_path
from zonelytics.sources.datasets import create_local_dataframe


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path(BPE_RANKS_FILE)


@pytest.fixture(scope="module")
def encoder(ranks_path):
    return Encoder(read_ranks(ranks_path))


def tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    return tiktoken_encoder(read_ranks(ranks_path))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("ab -=\n'sé0", max_size=200)
)
def test_encoding_matches_tiktoken_for_any_text(encoder, expected_ids, text):
    assert encoder.encode([text.encode()]).to_pylist() == [expected_ids(text)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.text("abc", max_size=60),
)
def test_encoding_matches_tiktoken_for_any_merge_order(tokens, text):
    single_bytes = [bytes([byte]) for byte in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate([*single_bytes, *map(str.encode, tokens)])
    }
    assert Encoder(ranks).encode([text.encode()]).to_pylist() == [
        tiktoken_encoder(ranks)(text)
    ]


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_unicode_character_classes_match_tiktoken(pattern):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
    )
    (pre_tokens,) = split_texts([characters.encode()], regex.compile(pattern))
    assert (
        set("".join(pre_tokens))
        ^ set(reference_encoding.decode(reference_encoding.encode_ordinary(characters)))
        == set()
    )


def test_recently_assigned_unicode_letter_does_not_start_a_word(encoder, expected_ids):
    texts = ["plain", "a\ua7ce's 1\U00011de0'll \U000323b0!", "", "it's"]
    assert encoder.encode([text.encode() for text in texts]).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_full_cache_does_not_affect_encoding(encoder, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 20)
    assert encoder.encode([generate_text(1, 400).encode()]).to_pylist() == [
        expected_ids(generate_text(1, 400))
    ]


def test_round_trip_through_spark(spark, ranks_path, expected_ids):
    text_without_spaces = generate_text(2, 8000).replace(" ", "")
    rows = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, 200, lang) for lang in SYLLABLES),
        text_without_spaces,
        (None, "twice"),
        (None, "twice"),
    ]
    result = decode_tokens(
        encode_texts(with_conflicting_columns(documents(spark, rows)), ranks_path),
        ranks_path,
    )
    records = collect_records(result)
    assert len(records) == len(rows) and "Exchange" not in get_physical_plan(result)
    for row in records:
        assert (row["token_ids"], row["decoded"]) == (
            expected_ids(row["text"] or ""),
            (row["text"] or "").encode(),
        )
    assert_preserves_other_columns(result, "token_ids")


def test_invalid_token_ids_decode_to_null(spark, ranks_path):
    tokens_df = create_local_dataframe(
        spark,
        enumerate([None, [None], [10**6], [-1, 0], [], [0]]),
        "n int, token_ids array<bigint>",
    )
    assert [
        row[2]
        for row in collect_sorted_tuples(
            decode_tokens(tokens_df.coalesce(1), ranks_path)
        )
    ] == [*[None] * 4, b"", b"!"]


def test_empty_table(spark, ranks_path):
    assert (
        collect_sorted_tuples(
            decode_tokens(encode_texts(documents(spark, []), ranks_path), ranks_path)
        )
        == []
    )
