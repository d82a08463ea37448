"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Letters and numbers assigned after Unicode 16. The `regex` module recognises them, but tiktoken doesn't.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTER = "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _NEWER_CODE_POINTS) + "]"
_UNASSIGNED_CHARACTER = "\uffff"


def split_texts(texts: list[bytes], pattern: regex.Pattern) -> Iterator[list[str]]:
    """Yield the matches of `pattern` in each UTF-8 text, using Unicode 16 letter and number classes.

    Newer characters are masked with an unassigned code point during matching so that token ids match tiktoken's.
    Invalid bytes are decoded as U+FFFD.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    array = pa.array(decoded, pa.string())
    for text, scalar, has_newer in zip(
        decoded, array, pc.match_substring_regex(array, _NEWER_CHARACTER).to_pylist()
    ):
        if has_newer:
            masked = pc.replace_substring_regex(
                scalar, _NEWER_CHARACTER, _UNASSIGNED_CHARACTER
            ).as_py()
            yield [
                text[match.start() : match.end()]
                for match in pattern.finditer(masked, concurrent=False)
            ]
        else:
            yield pattern.findall(text, concurrent=False)
