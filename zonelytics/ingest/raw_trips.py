"""The raw trip table."""

from __future__ import annotations

import operator
from collections.abc import Container, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.clock import midnight, month_start
from zonelytics.ingest.trip_files import get_source_months
from zonelytics.periods import Period
from zonelytics.session import run_concurrently
from zonelytics.sources import files
from zonelytics.sources.schemas import (
    TRIP_COLUMNS_WITH_SOURCE_MONTH,
    TRIP_COLUMNS,
    ColumnTypes,
    conform_to_schema,
    to_ddl,
)
from zonelytics.sources.tables import PartitionedTable, parse_partition_values

RAW_COLUMNS: ColumnTypes = {**TRIP_COLUMNS_WITH_SOURCE_MONTH, "pickup_day": "date"}

# Prefixes of the empty marker files that record which months a load replaces and that it is committed.
_REPLACES = "_REPLACES_"
_COMMITTED = "_COMMITTED_"


def is_retained(cutoff: date) -> Column:
    """Return whether a row is within the retention period. Rows with a null pickup time never expire."""
    pickup = F.col("tpep_pickup_datetime")
    return pickup.isNull() | (pickup >= midnight(cutoff))


def _parse_load_id(folder: str) -> int:
    return int(parse_partition_values(folder)["load"])


@dataclass(frozen=True)
class Expired:
    """The number of rows and pickup days deleted by one retention run."""

    rows: int
    days: int


@dataclass(frozen=True)
class RawTripTable:
    """Trips in Parquet, partitioned as `load=/pickup_month=/pickup_day=`.

    Each write, whether a set of monthly files or a streaming micro-batch, is one job into a new `load` partition.
    The partition is only visible once its commit marker exists, so an interrupted write has no effect. A load
    containing a full monthly file supersedes that `source_month` in all earlier loads; superseded rows are filtered
    on read until retention deletes them. Retention works on `pickup_month` and readers prune on `pickup_day`.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    @property
    def _loads(self) -> PartitionedTable:
        schema = to_ddl({**RAW_COLUMNS, "pickup_month": "date", "load": "int"})
        return PartitionedTable(self.spark, self.path, "load", schema)

    def exists(self) -> bool:
        return bool(self._markers(_COMMITTED))

    def stored_months(self) -> list[str]:
        """Return the months whose full source file is stored, or an empty list if the table doesn't exist."""
        return sorted(self._latest_loads(dict(self._markers(_COMMITTED))))

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read all rows, or only those whose `source_month` is in `months`."""
        trips = self._read(files.glob_paths(self.spark, self.path, "load=*"))
        return (
            trips
            if months is None
            else trips.filter(F.col("source_month").isin(list(months)))
        )

    def read_days(self, period: Period) -> DataFrame:
        """Read the trips picked up in `period`. Partition pruning avoids listing other months or scanning other days."""
        month_folders = self._pickup_month_folders(
            Period(period.start.replace(day=1), period.end)
        )
        return self._read(month_folders).filter(period.holds_day(F.col("pickup_day")))

    def store(self, trips_by_month: Mapping[str, DataFrame]) -> None:
        """Atomically replace the stored rows of the given source months."""
        monthly_dfs = [
            conform_to_schema(df, TRIP_COLUMNS).withColumn("source_month", F.lit(month))
            for month, df in trips_by_month.items()
        ]
        if monthly_dfs:
            self._add_load(reduce(DataFrame.unionByName, monthly_dfs), trips_by_month)

    def store_stacked(
        self, trips: DataFrame, months: Iterable[str] | None = None
    ) -> None:
        """Like `store`, for a union of full monthly files tagged with `source_month`. `months` defaults to all present."""
        self._add_load(trips, get_source_months(trips) if months is None else months)

    def append(self, trips: DataFrame, batch_name: str) -> None:
        """Append trips tagged with `source_month`, skipping the write if `batch_name` is already committed."""
        if batch_name not in (name for _, name in self._markers(_COMMITTED)):
            self._add_load(trips, [], batch_name)

    def expire(self, cutoff: date) -> Expired:
        """Delete the trips picked up before `cutoff`, which must be the first day of a month.

        Each expired `pickup_month` partition is overwritten with an empty DataFrame, like `TRUNCATE TABLE ... PARTITION`.
        Retained rows are never read or rewritten, so an interrupted run is safe to retry.
        """
        if cutoff.day != 1:
            raise ValueError(
                f"retention works on whole months, but the cutoff is {cutoff}"
            )
        self._require_own_layout()
        expired_folders = self._pickup_month_folders(Period(date.min, cutoff))
        nonempty_folders = [
            folder
            for folder in expired_folders
            if files.list_entries(self.spark, f"{self.path}/{folder}")
        ]
        if not nonempty_folders:
            return Expired(rows=0, days=0)
        row_count, day_count = (
            self._read(nonempty_folders)
            .agg(F.count("*"), F.count_distinct("pickup_day"))
            .first()
        )
        empty_df = self._loads.read_folders([])
        run_concurrently(
            self.spark,
            lambda folder: self._loads.replace_folder(folder, empty_df, ["pickup_day"]),
            nonempty_folders,
        )
        return Expired(row_count, day_count)

    def _add_load(
        self, trips: DataFrame, replaced_months: Iterable[str], batch_name: str = ""
    ) -> None:
        self._require_own_layout()
        load_id = 1 + max(
            map(_parse_load_id, files.glob_paths(self.spark, self.path, "load=*")),
            default=0,
        )
        pickup = "tpep_pickup_datetime"
        partition_columns = {
            "pickup_month": month_start(pickup),
            "pickup_day": F.to_date(pickup),
        }
        # Rebalancing writes one file per low-volume day and splits skewed days across many tasks.
        rebalanced = (
            conform_to_schema(trips, TRIP_COLUMNS_WITH_SOURCE_MONTH)
            .withColumns(partition_columns)
            .hint("rebalance", "pickup_day")
        )
        self._loads.replace(load_id, rebalanced, list(partition_columns))
        for marker in [
            *(_REPLACES + month for month in replaced_months),
            _COMMITTED + batch_name,
        ]:
            files.touch(self.spark, f"{self.path}/load={load_id}/{marker}")

    def _require_own_layout(self) -> None:
        if unexpected := [
            name
            for name in files.glob_paths(self.spark, self.path, "[!_.]*")
            if not name.startswith("load=")
        ]:
            raise files.ForeignFolderError(
                f"{self.path} is not a raw trip table: it holds {unexpected[0]}"
            )

    def _markers(self, prefix: str) -> list[tuple[int, str]]:
        marker_paths = files.glob_paths(self.spark, self.path, f"load=*/{prefix}*")
        return sorted(
            (_parse_load_id(marker), marker.partition(prefix)[2])
            for marker in marker_paths
        )

    def _latest_loads(self, committed_loads: Container[int]) -> dict[str, int]:
        """Map each fully stored source month to the ID of its latest committed load."""
        return {
            month: load_id
            for load_id, month in self._markers(_REPLACES)
            if load_id in committed_loads
        }

    def _read(self, folders: list[str]) -> DataFrame:
        """Read the committed rows in `folders`, excluding those superseded by a later load."""
        committed_loads = dict(self._markers(_COMMITTED))
        trips = self._loads.read_folders(
            [folder for folder in folders if _parse_load_id(folder) in committed_loads]
        )
        superseded_conditions = [
            (F.col("source_month") == month) & (F.col("load") < load_id)
            for month, load_id in self._latest_loads(committed_loads).items()
            if load_id > min(committed_loads)
        ]
        return trips.filter(
            ~reduce(operator.or_, superseded_conditions, F.lit(False))
        ).select(*RAW_COLUMNS)

    def _pickup_month_folders(self, period: Period) -> list[str]:
        def is_in_period(folder: str) -> bool:
            return (
                period.start.isoformat()
                <= parse_partition_values(folder)["pickup_month"]
                < period.end.isoformat()
            )

        return list(
            filter(
                is_in_period,
                files.glob_paths(self.spark, self.path, "load=*/pickup_month=[0-9]*"),
            )
        )
