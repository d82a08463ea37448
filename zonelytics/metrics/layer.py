"""Execute a single metric request: any metrics grouped by any dimensions, with optional sorting and limit."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.metrics.definitions import (
    DIMENSIONS,
    MEASURES,
    TRIP_ZONE_KEY,
    ZONE_KEY,
    metric_columns,
    rolled_up_measures,
)
from zonelytics.metrics.requests import check_requests
from zonelytics.models.staging import stage_trips
from zonelytics.models.venue_marts import zone_dimension
from zonelytics.periods import REPORT_DATE
from zonelytics.sources.datasets import create_local_dataframe


class MetricQueryError(ValueError):
    """Raised when a request has invalid metrics, dimensions, sort column or limit."""


@dataclass(frozen=True)
class Request:
    """A validated metric request."""

    metrics: Sequence[str]
    dimensions: Sequence[str] = ()
    order_name: str | None = None
    descending: bool = False
    limit: int = 0

    @classmethod
    def parse(
        cls,
        spark: SparkSession,
        metrics: str,
        group_by: str = "",
        order_by: str = "",
        limit: int = 0,
    ) -> Request:
        """Parse user input using the same rules as saved requests. Raises `MetricQueryError` if invalid."""
        schema = "metrics string, group_by string, order_by string, row_limit int"
        row = check_requests(
            create_local_dataframe(
                spark, [(metrics, group_by, order_by, limit)], schema
            )
        ).first()
        if row.error:
            raise MetricQueryError(row.error)
        return cls(
            row.metric_names,
            row.dimension_names,
            row.order_name,
            row.descending,
            limit or 0,
        )

    def ordering(self, precedence: Iterable[str] = DIMENSIONS) -> list[Column]:
        """Return a deterministic sort order: the requested key, then the dimensions in `precedence` order.

        Nulls sort as the smallest value.
        """
        tie_breakers = [F.col(name) for name in precedence if name in self.dimensions]
        if self.order_name is None:
            return tie_breakers
        key = F.expr(sort_key(self.order_name))
        return [key.desc() if self.descending else key.asc(), *tie_breakers]


def sort_key(name: str) -> str:
    """Return the SQL sort expression for a result column. Metrics equal to six decimal places are tied."""
    return name if name in DIMENSIONS else f"round({name}, 6)"


@dataclass
class MetricLayer:
    """Governed metrics over staged trips.

    `load_zones` returns the zone dimension. It is only called if a request needs a zone attribute.
    """

    trips: DataFrame
    load_zones: Callable[[], DataFrame]

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
    ) -> MetricLayer:
        """Create a metric layer from the datasets in `data_dir`."""
        return cls(
            stage_trips(spark, data_dir, run_date),
            lambda: zone_dimension(spark, data_dir),
        )

    def query(
        self, metrics: str, group_by: str = "", order_by: str = "", limit: int = 0
    ) -> DataFrame:
        """Parse and run an ad hoc request.

        `metrics` and `group_by` are comma-separated names. `order_by` is one of those names, with a
        leading `-` for descending. A `limit` of 0 returns all rows.
        """
        return self.answer(
            Request.parse(self.trips.sparkSession, metrics, group_by, order_by, limit)
        )

    def answer(self, request: Request) -> DataFrame:
        """Return the requested dimensions followed by the metrics; a single row if there are no dimensions."""
        result = self.totals(request.dimensions).select(
            *request.dimensions, *metric_columns(request.metrics)
        )
        if request.dimensions and (request.order_name or request.limit):
            result = result.orderBy(*request.ordering())
        return result.limit(request.limit) if request.limit else result

    def totals(self, dimension_names: Sequence[str]) -> DataFrame:
        """Aggregate all measures by the given dimensions. Catalyst prunes unused measures."""
        subtotals = self.subtotals(dimension_names)
        if ZONE_KEY not in subtotals.columns:
            return subtotals
        return subtotals.groupBy(*dimension_names).agg(*rolled_up_measures())

    def subtotals(self, dimension_names: Sequence[str]) -> DataFrame:
        """Aggregate like `totals`, but also group by zone id if any dimension is a zone attribute.

        Trips are pre-aggregated to a few rows per zone before joining the zone dimension, so busy zones
        don't skew the join. Trips with no matching zone get null zone attributes.
        """
        dimensions = [DIMENSIONS[name] for name in dimension_names]
        trip_cols = [
            dimension.value() for dimension in dimensions if not dimension.of_zone
        ]
        zone_cols = [dimension.value() for dimension in dimensions if dimension.of_zone]
        measures = [measure.total() for measure in MEASURES.values()]
        if not zone_cols:
            return self.trips.groupBy(*trip_cols).agg(*measures)
        zone_totals = self.trips.groupBy(
            F.col(TRIP_ZONE_KEY).alias(ZONE_KEY), *trip_cols
        ).agg(*measures)
        return zone_totals.join(
            self._zones.select(ZONE_KEY, *zone_cols), ZONE_KEY, "left"
        )

    @cached_property
    def _zones(self) -> DataFrame:
        """The zone dimension. A duplicate join key fails the query, since it would double-count trips."""
        zones = self.load_zones().withColumn(
            "key_rows", F.count("*").over(Window.partitionBy(ZONE_KEY))
        )
        error_message = F.format_string(
            "zone %s has several rows in the zone dimension", ZONE_KEY
        )
        return zones.filter(
            F.assert_true(F.col("key_rows") == 1, error_message).isNull()
        )
