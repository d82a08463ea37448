"""Parquet tables whose readers never see a partial write."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from zonelytics.sources import files
from zonelytics.sources.datasets import create_local_dataframe
from zonelytics.sources.scratch import new_scratch_path

_VERSION_MARKER_PREFIX = "_VERSION_"

# Parquet caps a page at 20,000 rows, or 160 kB for numeric columns. The default 1 MB buffers for
# each open file waste memory when a write opens one file per day.
PARTITIONED_WRITE_OPTIONS = {"parquet.page.size": str(160 * 1024)}


class MissingTableError(FileNotFoundError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class Table:
    """A versioned table that alternates writes between two Parquet directories, `blue` and `green`.

    Each write goes to the inactive directory and commits by creating a version marker there.
    Readers use the directory with the highest version, so an interrupted write has no visible effect
    and a new version can be computed from the current one. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def _served(self) -> tuple[int, str | None]:
        markers = (
            marker_path.split(f"/{_VERSION_MARKER_PREFIX}")
            for marker_path in files.glob_paths(
                self.spark, self.path, f"*/{_VERSION_MARKER_PREFIX}*"
            )
        )
        return max(
            ((int(version), subdir) for subdir, version in markers), default=(-1, None)
        )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._served()[0]

    def exists(self) -> bool:
        return self.version() >= 0

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays valid until the second subsequent overwrite."""
        _, df = self.read_versioned()
        if df is None:
            raise MissingTableError(self.path)
        return df

    def read_versioned(self) -> tuple[int, DataFrame | None]:
        """Return the current version and its data, or (-1, None) if nothing is committed.

        The two are consistent even if a write commits during the call.
        """
        version, active_dir = self._served()
        return version, (
            None
            if active_dir is None
            else self.spark.read.parquet(f"{self.path}/{active_dir}")
        )

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame backed by the written files."""
        current_version, active_dir = self._served()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            raise ValueError(f"{self.path} is already at version {current_version}")
        target_path = f"{self.path}/{'green' if active_dir == 'blue' else 'blue'}"
        files.claim_output_folder(self.spark, self.path)
        df.write.mode("overwrite").parquet(target_path)
        files.touch(self.spark, f"{target_path}/{_VERSION_MARKER_PREFIX}{version}")
        return self.spark.read.schema(df.schema).parquet(target_path)


@dataclass(frozen=True)
class PartitionedTable:
    """A large table partitioned by the column `key` and written one partition at a time.

    Writes overwrite the partition, so retries are idempotent. A partition is visible once Spark has
    committed it with a `_SUCCESS` marker. `schema` includes the partition columns.
    """

    spark: SparkSession
    path: str
    key: str
    schema: str

    def values(self) -> list[str]:
        """Return the `key` values of committed partitions, or an empty list if the table doesn't exist."""
        markers = files.glob_paths(self.spark, self.path, f"{self.key}=*/_SUCCESS")
        return [parse_partition_values(marker)[self.key] for marker in markers]

    def read(self, partition_values: Iterable[object] | None = None) -> DataFrame:
        """Read the committed partitions, optionally restricted to `partition_values`."""
        committed_values = set(self.values())
        selected_values = (
            committed_values
            if partition_values is None
            else committed_values & set(map(str, partition_values))
        )
        return self.read_folders(
            [f"{self.key}={value}" for value in sorted(selected_values)]
        )

    def read_folders(self, partition_dirs: Sequence[str]) -> DataFrame:
        """Read the given partition directories, relative to the table root."""
        if not partition_dirs:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{partition_dir}" for partition_dir in partition_dirs)
        )

    def replace(
        self,
        partition_value: object,
        df: DataFrame,
        subpartition_cols: Sequence[str] = (),
    ) -> None:
        """Overwrite the partition for `partition_value` with `df`."""
        self.replace_folder(f"{self.key}={partition_value}", df, subpartition_cols)

    def replace_many(self, partition_values: Sequence[str], df: DataFrame) -> None:
        """Overwrite several partitions in a single pass over `df`, which must include the partition column."""
        files.claim_output_folder(self.spark, self.path)
        writer = df.filter(df[self.key].isin(list(partition_values))).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.key
        ).parquet(self.path)
        # Dynamic overwrite swaps in new directories without `_SUCCESS` markers. A partition that still has
        # its marker received no rows and contains stale data.
        untouched_values = set(self.values())
        for value in partition_values:
            if value in untouched_values:
                self.replace(value, df.limit(0))
            else:
                files.touch(self.spark, f"{self.path}/{self.key}={value}/_SUCCESS")

    def replace_folder(
        self, partition_dir: str, df: DataFrame, subpartition_cols: Sequence[str] = ()
    ) -> None:
        """Overwrite one partition directory at any depth, like `INSERT OVERWRITE`."""
        files.claim_output_folder(self.spark, self.path)
        (
            df.drop(*parse_partition_values(partition_dir))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .options(**PARTITIONED_WRITE_OPTIONS)
            .partitionBy(*subpartition_cols)
            .parquet(f"{self.path}/{partition_dir}")
        )


def parse_partition_values(relative_path: str) -> dict[str, str]:
    """Parse the `column=value` segments of a relative path into a dict."""
    return dict(
        segment.split("=", 1) for segment in relative_path.split("/") if "=" in segment
    )


def read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a path that contains either a `Table` or plain Parquet files."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def create_scratch_table(spark: SparkSession, name: str) -> Table:
    """Return a table at an unused path in the shared checkpoint directory."""
    return Table(spark, new_scratch_path(spark, name))
