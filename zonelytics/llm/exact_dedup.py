"""Sort-based exact deduplication using only DataFrame operations.

Rows are range-partitioned on their normalised bytes using sampled splitters. Spark's external sort makes equal
texts adjacent, and each row is compared in full with the previous one: hashes are only used for partitioning.
Splitters end in a tie-breaker, so a heavily duplicated text can span multiple buckets instead of causing skew.
A group that spans buckets is then merged using its first row in each bucket.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. The text with the
most code points is kept, with ties broken by smallest id (nulls last). Identical rows count as duplicates,
and exactly one row per group is kept. Texts are never truncated for comparison. Empty input
returns an empty result, and other columns, whatever their names, do not affect deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.llm.splitters import SAMPLES_PER_BUCKET, choose_splitters
from zonelytics.llm.texts import column
from zonelytics.operators.joins import join_lookup
from zonelytics.sources.scratch import materialize

BUCKET_BYTES = 16 << 20

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_PREFIX_BYTES = 16
_CONTENT_DIGITS = 2 * _PREFIX_BYTES + 16
_BYTES_PER_ROW = 128


def find_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return each row's id, `keep_id` (the id retained for its group), `group_size`, `kept` and `text_sha256`."""
    groups = _sort_and_group_duplicates(
        docs.select(column(id_col), column(text_col)),
        id_col,
        text_col,
        [id_col],
        bucket_bytes,
    )
    return groups.select("row.*", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the deduplicated rows with all their original columns."""
    return (
        _sort_and_group_duplicates(docs, id_col, text_col, docs.columns, bucket_bytes)
        .filter("kept")
        .select("row.*")
    )


def _normalize_text(text: Column) -> Column:
    for char in _WHITE_SPACE:
        text = F.replace(text, F.lit(char))
    return text.cast("binary")


def _range_key(content: Column, row_id: Column) -> Column:
    """Build a hex range-partitioning key from the content prefix, content hash and row id hash.

    The content hash separates texts with a common prefix, and the id hash separates duplicates.
    """
    prefix = F.rpad(
        F.hex(F.substring(content, 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"
    )
    return F.concat(
        prefix, F.lpad(F.hex(F.xxhash64(content)), 16, "0"), F.hex(F.xxhash64(row_id))
    )


def _sort_and_group_duplicates(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    output_cols: Sequence[str],
    bucket_bytes: int,
) -> DataFrame:
    rows = docs.select(F.struct("*").alias("row"))
    row_id = F.col("row")[id_col]
    text = F.coalesce(F.col("row")[text_col].cast("string"), F.lit(""))

    def with_range_key(df: DataFrame) -> DataFrame:
        content_df = df.withColumn("content", _normalize_text(text))
        return content_df.select(
            "row", _range_key(F.col("content"), row_id).alias("key")
        )

    # Sample rows in proportion to their size so that buckets are balanced by bytes.
    stride = max(1, bucket_bytes // SAMPLES_PER_BUCKET)
    is_sampled = (
        F.pmod(F.xxhash64(text, row_id), F.lit(stride))
        < F.octet_length(text) + _BYTES_PER_ROW
    )
    splitters = choose_splitters(with_range_key(rows.filter(is_sampled)).select("key"))

    bucketed_df = _with_bucket(with_range_key(rows), splitters).repartitionById(
        len(splitters) + 1, "bucket"
    )
    normalized_df = bucketed_df.select(
        "bucket",
        "at_boundary",
        F.struct(*(F.col("row")[name].alias(name) for name in output_cols)).alias(
            "row"
        ),
        row_id.alias("id"),
        F.char_length(text).alias("length"),
        _normalize_text(text).alias("content"),
    )
    return _merge_groups_across_buckets(
        materialize(_group_within_buckets(normalized_df))
    )


def _with_bucket(rows: DataFrame, splitters: list[str]) -> DataFrame:
    """Assign buckets by binary search and flag rows whose duplicates may fall in an adjacent bucket."""
    bounds = F.split(F.lit(",".join(splitters) or None).cast("string"), ",")
    steps = F.lit([1 << bit for bit in range(len(splitters).bit_length(), -1, -1)])
    bucket = F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds, low + step - 1) <= F.col("key"), low + step
        ).otherwise(low),
    )
    content_key = F.substring("key", 1, _CONTENT_DIGITS)
    at_lower, at_upper = (
        F.get(bounds, F.col("bucket") + offset).startswith(content_key)
        for offset in (-1, 0)
    )
    return rows.withColumn("bucket", bucket).select(
        "row", "bucket", (at_lower | at_upper).alias("at_boundary")
    )


def _dedup_order() -> list[Column]:
    return [F.desc("length"), F.asc_nulls_last("id")]


def _group_within_buckets(df: DataFrame) -> DataFrame:
    """Number the runs of equal texts in each bucket. Only the first row of a boundary run retains its `content`."""
    sort_window = Window.partitionBy("bucket").orderBy("content", *_dedup_order())
    flagged_df = df.withColumns(
        {
            "leads": ~F.col("content").eqNullSafe(F.lag("content").over(sort_window)),
            "place": F.row_number().over(sort_window),
        }
    ).withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "content": F.when(F.col("leads") & F.col("at_boundary"), F.col("content")),
        }
    )
    cumulative_window = (
        Window.partitionBy("bucket")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("bucket", "run")
    return flagged_df.withColumn(
        "run", F.count_if("leads").over(cumulative_window)
    ).withColumns(
        {
            "keep_id": F.max(F.when(F.col("leads"), F.col("id"))).over(run_window),
            "group_size": F.count("*").over(run_window),
        }
    )


def _merge_groups_across_buckets(runs_df: DataFrame) -> DataFrame:
    """Merge groups by comparing the first rows of boundary runs. Each text has at most one such row per bucket."""
    rank_window = Window.partitionBy("content").orderBy(*_dedup_order())
    merged_group = F.struct(
        F.first("id").over(rank_window).alias("keep_id"),
        F.sum("group_size").over(Window.partitionBy("content")).alias("group_size"),
        (F.row_number().over(rank_window) == 1).alias("wins"),
    )
    boundary_df = runs_df.filter("content IS NOT NULL").select(
        "bucket", "run", merged_group.alias("whole")
    )
    return join_lookup(
        runs_df.drop("content"), boundary_df, ["bucket", "run"], "left", salts=1
    ).selectExpr(
        "row",
        "coalesce(whole, struct(keep_id, group_size, true AS wins)).keep_id AS keep_id",
        "coalesce(whole.group_size, group_size) AS group_size",
        "leads AND coalesce(whole.wins, true) AS kept",
        "text_sha256",
    )
