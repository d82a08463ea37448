"""Zone clustering by venue mix, and zone demand forecasting."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.analytics.demand import count_daily_pickups
from zonelytics.functions.categories import KIND_PREFIXES
from zonelytics.models.staging import stage_trips
from zonelytics.models.venue_marts import counts_by_zone_id, venue_mart_rows
from zonelytics.operators.joins import measure
from zonelytics.periods import REPORT_DATE, Period, reporting_window
from zonelytics.session import run_concurrently
from zonelytics.sources.scratch import materialize

SEGMENTS = 6
KMEANS_STARTS = 4

FORECAST_DAYS = 28
# The citywide level and trend are fitted on the latest weeks, and the trend is damped for each week ahead.
TREND_WEEKS = 6
TREND_DAMPING = 0.9
# A zone's share of citywide trips uses a longer, exponentially weighted history.
SHARE_HALF_LIFE_DAYS = 120
# A zone's own weekly seasonality outweighs the citywide prior once it is based on more trips than this.
SEASONALITY_PRIOR_TRIPS = 100.0
# Up to this many days per zone may be one-off outliers with no predictive value.
SPIKE_DAYS = 3


def cluster_zones(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute each zone's venue shares by category, and assign a k-means `segment` based on those shares."""
    shares = {
        f"{kind}_share": F.col(f"{kind}_venues") / F.col("total_venues")
        for kind in KIND_PREFIXES
    }
    zone_shares = (
        counts_by_zone_id(venue_mart_rows(spark, data_dir))
        .withColumns(shares)
        .select("zone_id", *shares)
    )
    # K-means initialisation depends on row order, so sort the rows (one per zone) to make it deterministic.
    zones = measure(zone_shares.repartition(1).sortWithinPartitions("zone_id"))
    if zones.rows == 0:
        return zones.frame.withColumn("segment", F.lit(0))

    features_df = zones.frame.withColumn("features", array_to_vector(F.array(*shares)))

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        # The default block solver fails if there are fewer distinct points than segments.
        return KMeans(
            k=SEGMENTS, seed=seed + seed_offset, solver="row", predictionCol="segment"
        ).fit(features_df)

    models = run_concurrently(spark, fit_kmeans, range(KMEANS_STARTS))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def forecast_pickups(pickups: DataFrame, horizon: Period) -> DataFrame:
    """Compute `forecast_trips` per `zone_id` and `trip_date` in the horizon from the daily pickups before it.

    Most zones have too few trips for a model of their own, so the forecast is the product of the citywide
    weekly total, the zone's share of that total and a weekday share. The weekday share is shrunk towards
    the citywide seasonality for zones with few trips.
    """
    age_days = F.datediff(F.lit(horizon.start), "trip_date")
    history = _winsorize_pickups(pickups.filter(age_days > 0))
    weighted_trips = F.col("trips") * F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS)

    def sum_by_bucket(value: Column, bucket: Column, n_buckets: int) -> Column:
        return F.array(
            *(F.sum(F.when(bucket == i, value).otherwise(0)) for i in range(n_buckets))
        )

    weekday = F.weekday("trip_date")
    seasonality = sum_by_bucket(weighted_trips, weekday, 7).alias("rhythm")
    weekly_totals = sum_by_bucket(
        F.col("trips"), F.floor((age_days - 1) / 7), TREND_WEEKS
    )
    city_seasonality, recent_totals, history_days = history.agg(
        seasonality, weekly_totals, F.max(age_days)
    ).first()
    if history_days is None:
        return history.select(
            "zone_id", "trip_date", F.lit(0.0).alias("forecast_trips")
        )
    weekly_forecast = _extrapolate_trend(
        recent_totals[: max(1, history_days // 7)], math.ceil(horizon.days / 7)
    )

    zone_trips = F.col("zone_trips")
    prior = (
        SEASONALITY_PRIOR_TRIPS
        * F.lit(city_seasonality)[weekday]
        / sum(city_seasonality)
    )
    weekday_share = (F.col("rhythm")[weekday] + prior) / (
        zone_trips + SEASONALITY_PRIOR_TRIPS
    )
    forecast = (
        F.lit(weekly_forecast)[F.floor(-age_days / 7)]
        * zone_trips
        / sum(city_seasonality)
        * weekday_share
    )
    return (
        history.groupBy("zone_id")
        .agg(seasonality, F.sum(weighted_trips).alias("zone_trips"))
        .withColumn("trip_date", horizon.each_day())
        .select("zone_id", "trip_date", F.round(forecast, 6).alias("forecast_trips"))
    )


def _winsorize_pickups(pickups: DataFrame) -> DataFrame:
    """Cap each zone's daily trips at about twice its busiest non-outlier day, if it has one."""
    zone_window = Window.partitionBy("zone_id").orderBy(F.desc("trips"))
    unbounded_window = zone_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_outlier_max = F.nth_value("trips", SPIKE_DAYS + 1).over(unbounded_window)
    return pickups.withColumn("trips", F.least("trips", 2 * non_outlier_max + 2))


def _extrapolate_trend(recent_totals: list[int], horizon_weeks: int) -> list[float]:
    """Forecast weekly totals with a damped least-squares trend. `recent_totals` is ordered newest first."""
    n_observed = len(recent_totals)
    slope, level = (
        np.polyfit(-np.arange(n_observed), recent_totals, 1)
        if n_observed > 2
        else (0, np.mean(recent_totals))
    )
    return np.maximum(
        level + slope * np.cumsum(TREND_DAMPING ** np.arange(1, horizon_weeks + 1)), 0
    ).tolist()


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Backtest the forecast on the reporting window's last four weeks, with actuals and a seasonal naive baseline."""
    end = reporting_window(run_date).end
    horizon = Period(end - timedelta(days=FORECAST_DAYS), end)
    pickups = materialize(count_daily_pickups(stage_trips(spark, data_dir, run_date)))
    last_week = pickups.filter(
        Period(horizon.start - timedelta(days=7), horizon.start).holds_day(
            F.col("trip_date")
        )
    )
    actuals = pickups.filter(horizon.holds_day(F.col("trip_date"))).withColumnRenamed(
        "trips", "actual_trips"
    )
    baseline = last_week.selectExpr(
        "zone_id", "weekday(trip_date) AS weekday", "trips AS naive_trips"
    )
    return (
        forecast_pickups(pickups, horizon)
        .join(actuals, ["zone_id", "trip_date"], "left")
        .withColumn("weekday", F.weekday("trip_date"))
        .join(baseline, ["zone_id", "weekday"], "left")
        .select("zone_id", "trip_date", "actual_trips", "naive_trips", "forecast_trips")
        .fillna(0, ["actual_trips", "naive_trips"])
    )
