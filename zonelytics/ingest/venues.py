"""Build the raw venue table from a worldwide places release, and merge updates between releases."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.geometry import BoundingBox
from zonelytics.operators.merge import latest_per_key
from zonelytics.sources import files
from zonelytics.sources.datasets import (
    entry_name,
    create_local_dataframe,
    read_conformed,
    read_dataset,
)
from zonelytics.sources.schemas import VENUE_COLUMNS, conform_to_schema, to_ddl
from zonelytics.sources.tables import Table, read_table_or_parquet, create_scratch_table

log = logging.getLogger(__name__)

# The bounding box of the city.
CITY_BOUNDS = BoundingBox(west=-74.27, east=-73.68, south=40.49, north=40.92)

FILES_PER_CORE = 16
UPDATE_ORDER = ("changed_at", "update_id")

# Prefix of the empty marker file in the checkpoint folder that records how many source files the extract covers.
_COMBINED_MARKER_PREFIX = "_COMBINED_"


def is_in_city() -> Column:
    """Return whether a place is inside the city's bounding box, or null if it has no coordinates."""
    return CITY_BOUNDS.holds(F.col("longitude"), F.col("latitude"))


def is_open_in_city() -> Column:
    """Return whether a place is open and in the city. Any non-null `date_closed`, even an empty string, means closed."""
    return is_in_city() & F.col("date_closed").isNull()


def extract_venues(
    spark: SparkSession,
    release_dir: str,
    output_dir: str,
    files_per_job: int | None = None,
    count_rows: bool = True,
) -> DataFrame:
    """Extract the city's open places from a release to `output_dir/extract`, and return the extract.

    Each release file becomes a partition in `output_dir/slices`. Files are processed in batches large enough
    to keep the cluster busy, then checkpointed in `output_dir/finished`. A restart skips checkpointed files and
    overwrites any partial output from the rest. The partitions are then compacted, unless the extract is already
    up to date. A file missing a required column raises an error. Use a separate `output_dir` for each release.
    Callers that report the venue count themselves can disable `count_rows`.
    """
    files_per_job = (
        files_per_job or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    staging_dir = f"{output_dir}/slices"
    checkpoint_dir = f"{output_dir}/finished"
    release_files = files.list_entries(spark, release_dir)
    if not release_files:
        raise FileNotFoundError(f"{release_dir} holds no release files")
    files.claim_output_folder(spark, staging_dir)
    processed_files = _read_processed_files(spark, checkpoint_dir)
    pending_files = sorted(set(release_files) - processed_files)
    for start in range(0, len(pending_files), files_per_job):
        batch = pending_files[start : start + files_per_job]
        _write_extract_partitions(spark, release_dir, batch, staging_dir)
        checkpoint_df = create_local_dataframe(
            spark, [(name,) for name in batch], "file string"
        )
        checkpoint_df.coalesce(1).write.mode("append").parquet(checkpoint_dir)

    table = Table(spark, f"{output_dir}/extract")
    marker = f"{_COMBINED_MARKER_PREFIX}{len(processed_files) + len(pending_files)}"
    if (
        not pending_files
        and table.exists()
        and files.glob_paths(spark, checkpoint_dir, marker)
    ):
        log.info("the extract already holds all %d files", len(release_files))
        return table.read()

    combined = (
        spark.read.schema(to_ddl(VENUE_COLUMNS))
        .parquet(staging_dir)
        .select(*VENUE_COLUMNS)
    )
    extract = table.replace(combined.hint("rebalance"))
    files.touch(spark, f"{checkpoint_dir}/{marker}")
    log.info("read %d of %d files", len(pending_files), len(release_files))
    if count_rows:
        log.info("the extract holds %d venues", extract.count())
    return extract


def _read_processed_files(spark: SparkSession, checkpoint_dir: str) -> set[str]:
    if not files.glob_paths(spark, checkpoint_dir, "*.parquet"):
        return set()
    return {row.file for row in spark.read.parquet(checkpoint_dir).collect()}


def _write_extract_partitions(
    spark: SparkSession, release_dir: str, file_names: list[str], staging_dir: str
) -> None:
    places = read_conformed(
        spark, [f"{release_dir}/{name}" for name in file_names], VENUE_COLUMNS
    )
    (
        places.filter(is_open_in_city())
        .select(*VENUE_COLUMNS, entry_name(spark, release_dir).alias("slice"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slice")
        .parquet(staging_dir)
    )


def load_venues(extract_path: str, table: Table) -> int:
    """Overwrite the venue table with an extract, and return the number of venues."""
    extract = conform_to_schema(
        read_table_or_parquet(table.spark, extract_path), VENUE_COLUMNS
    )
    venue_count = table.replace(extract).count()
    log.info("%s now holds %d venues", table.path, venue_count)
    return venue_count


def summarize_postcodes(venues: DataFrame) -> DataFrame:
    """Count venues, labels, and null or empty label arrays per postcode, to verify that a load preserved the arrays."""
    label_count = F.array_size("fsq_category_labels")
    return venues.groupBy("postcode").agg(
        F.count("*").alias("venues"),
        F.count_if(label_count.isNull()).alias("null_lists"),
        F.count_if(label_count == 0).alias("empty_lists"),
        F.zeroifnull(F.sum(label_count)).alias("labels"),
    )


def get_venue_upserts(updates: DataFrame) -> DataFrame:
    """Return the latest update per place, excluding places that end up deleted, closed or outside the city."""
    latest = latest_per_key(updates, "fsq_place_id", UPDATE_ORDER)
    return latest.filter(~F.col("is_deleted") & is_open_in_city()).select(
        *VENUE_COLUMNS
    )


def apply_venue_updates(venues: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates to the raw venues, tagging each row with its `origin`.

    `updates` is the full change log since the release; it may be out of order and contain duplicates.
    """
    origin = (
        F.col("origin")
        if "origin" in venues.columns
        else F.lit("release").alias("origin")
    )
    unchanged = venues.join(
        updates.select("fsq_place_id").distinct(), "fsq_place_id", "left_anti"
    )
    upserts = get_venue_upserts(updates).withColumn("origin", F.lit("update"))
    return unchanged.select(*VENUE_COLUMNS, origin).unionByName(upserts)


def merge_updates(table: Table, updates: DataFrame) -> DataFrame:
    """Merge the change log into the stored venue table, and return the result."""
    return table.replace(apply_venue_updates(table.read(), updates))


def read_release_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city's open places from `data_dir`, projected to `VENUE_COLUMNS`."""
    return (
        read_dataset(spark, data_dir, "places")
        .filter(is_open_in_city())
        .select(*VENUE_COLUMNS)
    )


def merge_place_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the release's venues, merge the later updates into them, and return the table."""
    table = create_scratch_table(spark, "venues")
    table.replace(read_release_venues(spark, data_dir))
    return merge_updates(table, read_dataset(spark, data_dir, "place_updates"))
