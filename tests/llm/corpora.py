"""Small synthetic test corpora built from nonsense words."""

import random

from zonelytics.sources.datasets import create_local_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing wh ly".split(),
    "de": "sch ung keit ein ber ge zu pf tz ä ü ß lich".split(),
    "fr": "eau ou oi é è ç ment elle que ier aux tre".split(),
    "ru": "ст но то на ен ов ни ра во ко ий ый".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 ... !!!",
    "ÀB ab İ ß ǅ   a b   é",
    "日本語のテキスト 😀👩‍👩‍👧 مرحبا",
    "nul\x00in \x1c\x1f\x85 the middle\x00",
    "<|endoftext|> it's we'll I'M   spaced  \n\n out  ",
    "a" * 3000,
    "ab " * 700,
]

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key bucket content id length doc start window fingerprint label ticket words score lang_pred n_words "
    "N_TOKENS token_ids kept kept_bytes contaminated _salt _label a.b"
).split()


def generate_text(seed, num_words=60, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from `(doc_id, text)` tuples or plain texts, which use their index as `doc_id`."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, pairs, "doc_id bigint, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df, *columns):
    """Collect `columns` into a dict keyed by `doc_id`, with tuples for multiple columns and bare values for one."""
    rows = [
        tuple(row.values())
        for row in df.select("doc_id", *columns).toArrow().to_pylist()
    ]
    return {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}


def assert_preserves_other_columns(result, *replaced_columns):
    """Assert that column names are unique and conflicting columns are unchanged, except for `replaced_columns`."""
    preserved_columns = [
        name
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in replaced_columns
    ]
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert all(
        row[name] == "theirs"
        for row in result.toArrow().to_pylist()
        for name in preserved_columns
    )
