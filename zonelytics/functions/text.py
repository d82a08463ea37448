"""Column expressions for tokenizing, formatting and quoting text."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def wording(text: Column | str) -> Column:
    """Normalize text to tokens joined and padded with single spaces, so that `contains` matches whole words."""
    return F.concat(F.lit(" "), F.array_join(words(text), " "), F.lit(" "))


def has_ascii_word(text: Column | str) -> Column:
    """Return whether the text contains an ASCII letter or digit."""
    return F.regexp_like(text, F.lit("[A-Za-z0-9]"))


def strip_blanks(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n"))


def parse_name_list(column: str) -> Column:
    """Parse comma-separated names into an array of trimmed, non-empty names, keeping the first of any duplicates."""
    names = f"transform(split(coalesce({column}, ''), ','), name -> trim(name))"
    return F.expr(f"array_distinct(array_remove({names}, ''))")


def format_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each `{name}` placeholder with the matching column's value, like `str.format`."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field_name:
            parts.append(values[field_name])
    return F.concat(*parts)


def plain_decimal(number: Column) -> Column:
    """Format a number with one or two decimal places and no scientific notation: 12.0, 12.5, 12.34."""
    return F.regexp_replace(number.cast("decimal(38,2)").cast("string"), "0$", "")


def csv_field(value: Column) -> Column:
    """Escape a value as a CSV field. Null becomes an empty field, so empty strings are quoted to distinguish them."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(text.isNull(), "")
        .when((text == "") | text.rlike('[,"\r\n]'), quoted)
        .otherwise(text)
    )
