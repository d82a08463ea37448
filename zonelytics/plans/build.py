"""Build the models from the raw tables, layer by layer, with optional data quality gates."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession

from zonelytics.ingest.venues import read_release_venues
from zonelytics.ingest.zones import parse_zones
from zonelytics.models import descriptions
from zonelytics.models.profiles import compose_profiles
from zonelytics.models.staging import clean_trips, clean_venues
from zonelytics.models.trip_marts import (
    date_spine,
    summarize_days,
    summarize_pickup_zones,
)
from zonelytics.models.venue_marts import count_zone_venues, index_zones
from zonelytics.periods import REPORT_DATE, reporting_window
from zonelytics.quality.checks import failed_tests
from zonelytics.quality.suites import SUITES, run_suites
from zonelytics.session import run_concurrently
from zonelytics.sources.datasets import create_local_dataframe, read_dataset
from zonelytics.sources.scratch import new_scratch_path
from zonelytics.sources.tables import Table

log = logging.getLogger(__name__)


class BuildError(RuntimeError):
    """Raised when a model fails to build."""


@dataclass(frozen=True)
class RawSources:
    """The three raw source tables. Field names match the names that models reference."""

    raw_trips: DataFrame
    raw_venues: DataFrame
    raw_zones: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> RawSources:
        return cls(
            raw_trips=read_dataset(spark, data_dir, "yellow_trips"),
            raw_venues=read_release_venues(spark, data_dir),
            raw_zones=read_dataset(spark, data_dir, "taxi_zones"),
        )


@dataclass(frozen=True)
class Model:
    """A view or table built by applying `define` to the upstream sources and models listed in `reads`."""

    name: str
    materialized: Literal["view", "table"]
    reads: Sequence[str]
    define: Callable[..., DataFrame]
    description: descriptions.Description

    def rows(self, relations: Mapping[str, DataFrame]) -> DataFrame:
        return self.description.attach(
            self.define(*(relations[name] for name in self.reads))
        )


VENUE_STAGING = [
    Model(
        "stage_venues", "view", ["raw_venues"], clean_venues, descriptions.STAGE_VENUES
    ),
    Model("stage_zones", "view", ["raw_zones"], parse_zones, descriptions.STAGE_ZONES),
]
VENUE_MART = Model(
    "zone_venue_counts",
    "table",
    ["stage_venues", "stage_zones"],
    lambda venues, zones: count_zone_venues(venues, index_zones(zones)),
    descriptions.ZONE_VENUE_COUNTS,
)
PROFILE_LAYER = [
    Model(
        "zone_profiles",
        "table",
        ["zone_venue_counts", "zone_trip_stats"],
        compose_profiles,
        descriptions.ZONE_PROFILES,
    )
]


def staging_layer(run_date: date) -> list[Model]:
    """Return the staging models, which are views over the raw tables."""
    stage_trips = partial(clean_trips, window=reporting_window(run_date))
    return [
        Model(
            "stage_trips", "view", ["raw_trips"], stage_trips, descriptions.STAGE_TRIPS
        ),
        *VENUE_STAGING,
    ]


def mart_layer(spark: SparkSession) -> list[Model]:
    """Return the mart models: the tables built from the staging views, plus the date spine."""
    return [
        Model(
            "daily_trip_metrics",
            "table",
            ["stage_trips"],
            summarize_days,
            descriptions.DAILY_TRIP_METRICS,
        ),
        Model(
            "zone_trip_stats",
            "table",
            ["stage_trips"],
            summarize_pickup_zones,
            descriptions.ZONE_TRIP_STATS,
        ),
        VENUE_MART,
        Model(
            "date_spine",
            "table",
            [],
            lambda: date_spine(spark),
            descriptions.DATE_SPINE,
        ),
    ]


@dataclass
class BuildRun:
    """The state of a single build, including each model's status.

    A model is `built`, `failed`, or `skipped` when an upstream dependency is missing or failed a data test.
    A model that isn't built keeps its previous data and doesn't block independent models.
    """

    spark: SparkSession
    output_dir: str
    relations: dict[str, DataFrame]
    models: list[Model] = field(default_factory=list)
    errors: dict[str, Exception] = field(default_factory=dict)
    held: set[str] = field(default_factory=set)
    test_results: list[Row] = field(default_factory=list)

    def add_layer(self, models: Sequence[Model]) -> None:
        """Build a layer of models concurrently. The models must not depend on each other."""
        self.models.extend(models)
        available = self.relations.keys() - self.held
        run_concurrently(
            self.spark,
            self._build,
            [model for model in models if available >= set(model.reads)],
        )

    def gate(self, name: str) -> None:
        """Run the data tests for a source or model, if present, and block downstream models on failure."""
        if name not in self.relations:
            return
        results = run_suites(self.relations, {name: SUITES[name]}).collect()
        self.test_results.extend(results)
        if failed := failed_tests(results):
            log.warning(
                "holding back everything that reads %s; failed: %s",
                name,
                ", ".join(failed),
            )
            self.held.add(name)

    def status(self, name: str) -> str:
        if name in self.errors:
            return "failed"
        return "built" if name in self.relations else "skipped"

    def raise_on_error(self) -> None:
        if self.errors:
            cause = next(iter(self.errors.values()))
            raise BuildError(
                f"could not build {', '.join(sorted(self.errors))}"
            ) from cause

    def report(self) -> DataFrame:
        """Return each model's materialization, status and current row count (null if it wasn't built)."""

        def summarize_model(model: Model) -> tuple:
            row_count = (
                self.relations[model.name].count()
                if model.name in self.relations
                else None
            )
            return model.name, model.materialized, self.status(model.name), row_count

        schema = "model string, materialized string, status string, row_count bigint"
        return create_local_dataframe(
            self.spark,
            run_concurrently(self.spark, summarize_model, self.models),
            schema,
        )

    def _build(self, model: Model) -> None:
        try:
            df = model.rows(self.relations)
            if model.materialized == "table":
                df = Table(self.spark, f"{self.output_dir}/{model.name}").replace(df)
            df.createOrReplaceTempView(model.name)
        except Exception as error:
            log.error("could not build %s: %s", model.name, error)
            self.errors[model.name] = error
        else:
            self.relations[model.name] = df


def build_all(sources: RawSources, output_dir: str, run_date: date) -> BuildRun:
    """Build the staging views, then the marts and the date spine, registering each as a temp view."""
    spark = sources.raw_trips.sparkSession
    build = BuildRun(spark, output_dir, dict(vars(sources)))
    build.add_layer(staging_layer(run_date))
    build.add_layer(mart_layer(spark))
    return build


def build_gated(sources: RawSources, output_dir: str, run_date: date) -> BuildRun:
    """Build all models and the zone profiles, with a data quality gate before each layer."""
    spark = sources.raw_trips.sparkSession
    build = BuildRun(spark, output_dir, dict(vars(sources)))
    build.gate("raw_trips")
    build.add_layer(staging_layer(run_date))
    build.gate("stage_trips")
    build.add_layer(mart_layer(spark))
    build.gate("daily_trip_metrics")
    build.add_layer(PROFILE_LAYER)
    return build


def register_models(sources: RawSources, output_dir: str, run_date: date) -> None:
    """Register the staging models and any previously built tables as temp views in this session."""
    spark = sources.raw_trips.sparkSession
    for model in staging_layer(run_date):
        model.rows(vars(sources)).createOrReplaceTempView(model.name)
    for model in [*mart_layer(spark), *PROFILE_LAYER]:
        if (table := Table(spark, f"{output_dir}/{model.name}")).exists():
            table.read().createOrReplaceTempView(model.name)


def build_models(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Build the seven models from `data_dir` and return each model's materialization and row count."""
    build = build_all(
        RawSources.in_folder(spark, data_dir),
        new_scratch_path(spark, "models"),
        run_date,
    )
    build.raise_on_error()
    return build.report().drop("status")
