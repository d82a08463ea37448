"""Single source of truth for measure, metric and dimension definitions.

A *measure* is an integer that is additive across trips, so it can be rolled up repeatedly. A
*metric* is computed from aggregated measures, which makes every ratio a ratio of sums.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelytics.functions.amounts import from_hundredths, to_hundredths


@dataclass(frozen=True)
class Measure:
    """The sum of a staged trip column in hundredths, or the trip count if no column is given."""

    name: str
    column: str | None = None

    def total(self) -> Column:
        return (
            F.sum(to_hundredths(self.column)) if self.column else F.count("*")
        ).alias(self.name)

    def value(self) -> Column:
        return (
            from_hundredths(F.col(self.name))
            if self.column
            else F.zeroifnull(self.name)
        )


@dataclass(frozen=True)
class Metric:
    """A metric defined as either a single measure or the ratio of two other metrics."""

    name: str
    label: str
    description: str
    measure: str | None = None
    numerator: str | None = None
    denominator: str | None = None

    @property
    def kind(self) -> str:
        return "simple" if self.measure else "ratio"

    def value(self) -> Column:
        """Return the metric expression over aggregated measures. Ratios are null when the denominator is 0."""
        if self.measure:
            return MEASURES[self.measure].value()
        return F.try_divide(
            METRICS[self.numerator].value(), METRICS[self.denominator].value()
        )


@dataclass(frozen=True)
class Dimension:
    """A grouping attribute, defined as SQL over staged trips or, if `of_zone` is set, over the zone dimension."""

    name: str
    label: str
    sql: str
    data_type: str
    of_zone: bool = False

    def value(self) -> Column:
        return F.expr(self.sql).alias(self.name)


def _index_by_name(*definitions):
    return {definition.name: definition for definition in definitions}


# Join key from trips to the zone dimension. It must be unique in the zone table.
TRIP_ZONE_KEY = "pickup_zone_id"
ZONE_KEY = "zone_id"

MEASURES: dict[str, Measure] = _index_by_name(
    Measure("trip_count"),
    Measure("revenue_sum", "total_amount"),
    Measure("fare_sum", "fare_amount"),
    Measure("tip_sum", "tip_amount"),
    Measure("distance_sum", "trip_distance"),
)

METRICS: dict[str, Metric] = _index_by_name(
    Metric(
        "total_trips",
        "Total trips",
        "How many clean trips were made.",
        measure="trip_count",
    ),
    Metric(
        "total_revenue",
        "Total revenue",
        "Everything riders paid, in dollars.",
        measure="revenue_sum",
    ),
    Metric(
        "total_fares",
        "Total fares",
        "Fares before extras and tips, in dollars.",
        measure="fare_sum",
    ),
    Metric(
        "total_tip_amount",
        "Total tips",
        "Recorded tips, in dollars.",
        measure="tip_sum",
    ),
    Metric(
        "avg_fare",
        "Average fare",
        "Dollars of fare for each trip made.",
        numerator="total_fares",
        denominator="total_trips",
    ),
    Metric(
        "avg_tip_pct",
        "Avg tip %",
        "Dollars tipped for each dollar of fare, as a fraction.",
        numerator="total_tip_amount",
        denominator="total_fares",
    ),
)

# Dimensions are used as tie-breakers in this order when sorting results.
DIMENSIONS: dict[str, Dimension] = _index_by_name(
    Dimension(
        "metric_time__month", "month", "trunc(to_date(pickup_at), 'month')", "date"
    ),
    Dimension("metric_time__day", "day", "to_date(pickup_at)", "date"),
    Dimension("trip__payment_type", "payment type", "payment_type", "bigint"),
    Dimension("trip__pickup_hour", "hour", "hour(pickup_at)", "int"),
    Dimension("pickup_zone__zone_name", "zone", "zone_name", "string", of_zone=True),
    Dimension("pickup_zone__borough", "borough", "borough", "string", of_zone=True),
    Dimension(
        "pickup_zone__nightlife_tier",
        "nightlife tier",
        "nightlife_tier",
        "string",
        of_zone=True,
    ),
)


def rolled_up_measures() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated measures to a coarser grain."""
    return [F.sum(name).alias(name) for name in MEASURES]


def metric_columns(names: Iterable[str] = METRICS) -> list[Column]:
    """Return the named metrics over aggregated measures, each with its description as the column comment."""
    metrics = (METRICS[name] for name in names)
    return [
        metric.value().alias(metric.name, metadata={"comment": metric.description})
        for metric in metrics
    ]
