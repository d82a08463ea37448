"""A data catalogue that documents the built models for their consumers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.models.descriptions import COLUMN_COMMENT, MODEL_COMMENT
from zonelytics.periods import REPORT_DATE
from zonelytics.plans.build import BuildRun, Model, RawSources, build_all
from zonelytics.quality.suites import SUITES
from zonelytics.session import run_concurrently
from zonelytics.sources.datasets import create_local_dataframe
from zonelytics.sources.scratch import new_scratch_path

_SCHEMA = (
    "model string, column_name string, materialized string, model_description string, column_description string, "
    "upstream_models array<string>, tests array<string>, row_count bigint, null_rows bigint"
)


def build_catalogue(build: BuildRun) -> DataFrame:
    """Return one row per built model and column, with descriptions, upstream models, tests, and row and null counts.

    Columns and descriptions come from each relation's schema. Counts are computed in a single pass per relation.
    """
    built_models = [model for model in build.models if model.name in build.relations]

    def profile(model: Model) -> list[tuple]:
        df = build.relations[model.name]
        row_count, *non_null_counts = df.agg(
            F.count("*"), *map(F.count, df.columns)
        ).first()
        upstream = sorted(
            other.name for other in build.models if other.name in model.reads
        )
        checks = SUITES[model.name].checks if model.name in SUITES else []
        return [
            (
                model.name,
                column.name,
                model.materialized,
                column.metadata[MODEL_COMMENT],
                column.metadata[COLUMN_COMMENT],
                upstream,
                sorted(check.kind for check in checks if check.column == column.name),
                row_count,
                row_count - non_null_count,
            )
            for column, non_null_count in zip(df.schema, non_null_counts)
        ]

    return create_local_dataframe(
        build.spark,
        sum(run_concurrently(build.spark, profile, built_models), []),
        _SCHEMA,
    )


def model_catalogue(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Build the seven models from `data_dir` and return their column-level catalogue."""
    build = build_all(
        RawSources.in_folder(spark, data_dir),
        new_scratch_path(spark, "models"),
        run_date,
    )
    build.raise_on_error()
    return build_catalogue(build)
