"""Low-cost approximations with known error bounds: sketches, heavy hitters and weighted sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.analytics.flows import ROUTE_KEYS, filter_routed_trips
from zonelytics.functions.clock import month_start
from zonelytics.models.staging import stage_trips
from zonelytics.operators.sampling import stratified_sample, with_content_ids
from zonelytics.periods import REPORT_DATE, reporting_window
from zonelytics.sources.scratch import materialize

FARE_QUANTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
# With 2 ** 14 HyperLogLog registers, a distinct count has a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14
BUSY_ROUTE_SUPPORT_DENOMINATOR = 500
SAMPLE_ONE_IN, SAMPLE_AT_LEAST = 100, 30


def approx_fare_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fare per pickup zone using mergeable sketches."""
    quantiles = F.percentile_approx(
        "fare_amount", list(FARE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        stage_trips(spark, data_dir, run_date)
        .groupBy(F.col("pickup_zone_id").alias("zone_id"))
        .agg(
            F.count("*").alias("trips"),
            *(quantiles[i].alias(name) for i, name in enumerate(FARE_QUANTILES)),
        )
    )


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate distinct routes per day, month and reporting window by merging daily HyperLogLog sketches."""
    daily_sketches = (
        filter_routed_trips(stage_trips(spark, data_dir, run_date))
        .groupBy(F.to_date("pickup_at").alias("day"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.concat_ws(">", *ROUTE_KEYS), SKETCH_REGISTER_BITS).alias(
                "sketch"
            ),
        )
    )
    start_by_grain = {
        "day": F.col("day"),
        "month": month_start("day"),
        "window": F.lit(reporting_window(run_date).start),
    }
    periods = F.map_from_arrays(
        F.lit(list(start_by_grain)), F.array(*start_by_grain.values())
    )
    return (
        daily_sketches.select(
            F.explode(periods).alias("grain", "period_start"), "trips", "sketch"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
    )


def approx_busiest_routes(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the routes that account for at least 1 in 500 trips.

    There are few distinct zone pairs, so exact counts with map-side aggregation cost about the same as a sketch.
    """
    route_counts = materialize(
        filter_routed_trips(stage_trips(spark, data_dir, run_date))
        .groupBy(*ROUTE_KEYS)
        .count()
    )
    total_trips = route_counts.agg(F.sum("count")).scalar()
    return route_counts.filter(
        F.col("count") * BUSY_ROUTE_SUPPORT_DENOMINATOR >= total_trips
    ).withColumnRenamed("count", "estimated_trips")


def sample_trips_by_zone(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE, seed: int = 0
) -> DataFrame:
    """Return a weighted 1% sample stratified by pickup zone, with at least 30 trips per zone where available."""

    def sample_size(trip_count: Column) -> Column:
        return F.greatest(F.lit(SAMPLE_AT_LEAST), F.ceil(trip_count / SAMPLE_ONE_IN))

    trips = stage_trips(spark, data_dir, run_date).select(
        "pickup_zone_id", "pickup_at", "fare_amount", "tip_amount"
    )
    return stratified_sample(
        with_content_ids(trips, "_id"), "pickup_zone_id", "_id", sample_size, seed
    ).drop("_id")
