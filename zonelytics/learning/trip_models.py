"""Fare prediction and tip probability models. Both train on earlier trips and score later ones."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.clock import midnight
from zonelytics.models.staging import clean_trips, stage_trips
from zonelytics.operators.quantiles import MEDIAN, exact_quantiles
from zonelytics.periods import REPORT_DATE, reporting_window, shift_month
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.scratch import materialize

SCORED_MONTHS = 2

FLAT_RATE_CODE = 2
# Cauchy loss scale for each fitting iteration, as a fraction of the median fare.
FARE_ERROR_SCALES = (0.5, 0.2, 0.05)

CARD_PAYMENT = 1
# Distance is binned on a log scale, with this many bins per doubling of (1 + miles).
BINS_PER_DOUBLING = 2
# Ridge penalty, in units of trips. It shrinks the coefficients of rare zones towards zero.
TIP_PRIOR_WEIGHT = 5.0


def _encode_cyclical_hour(hour: Column) -> dict[str, Column]:
    """Encode the hour as sine and cosine features, so that 23 and 0 are adjacent."""
    angle = hour * (2 * math.pi / 24)
    return {"hour_sin": F.sin(angle), "hour_cos": F.cos(angle)}


def _train_test_split(trips: DataFrame, run_date: date) -> tuple[DataFrame, DataFrame]:
    is_test = F.col("pickup_at") >= midnight(shift_month(run_date, -SCORED_MONTHS))
    return trips.filter(~is_test), trips.filter(is_test)


def fit_fare_quote(trips: DataFrame) -> Column:
    """Fit a fare model on staged trips with a `ratecodeid`, and return its prediction as a column expression.

    A metered fare is a base plus a per-mile rate that varies with the time of day. Flat-rate trips and
    zero-distance trips each get a constant fare. The fit is initialised from medians and minimises a Cauchy
    loss by iteratively reweighted least squares, so fare and distance outliers are down-weighted, not dropped.
    """
    distance = F.col("trip_distance")
    fare = F.col("fare_amount")
    is_flat = F.col("ratecodeid").eqNullSafe(FLAT_RATE_CODE)
    medians = _compute_medians(
        trips, {"fare": fare, "rate": F.when(distance > 0, fare / (distance + 1))}
    )
    if not medians.get("rate") or not medians["fare"]:
        return F.lit(medians.get("fare", 0.0))

    metered_miles = F.when(is_flat, 0.0).otherwise(distance)
    features = {
        "is_flat": is_flat.cast("double"),
        "is_unmeasured": (~is_flat & (distance == 0)).cast("double"),
        "metered_miles": metered_miles,
        **{
            name: metered_miles * feature
            for name, feature in _encode_cyclical_hour(F.hour("pickup_at")).items()
        },
    }
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(trips.withColumns(features))
    estimator = LinearRegression(
        labelCol="fare_amount", weightCol="weight", solver="normal", regParam=1e-6
    )
    prediction = medians["rate"] * (distance + 1)
    for scale in FARE_ERROR_SCALES:
        model = estimator.fit(
            train_df.withColumn(
                "weight",
                1 / (1 + ((fare - prediction) / (scale * medians["fare"])) ** 2),
            )
        )
        # Round the coefficients to remove floating-point noise caused by the order of partial sums.
        terms = (
            round(float(coef), 6) * feature
            for coef, feature in zip(model.coefficients, features.values())
        )
        prediction = sum(terms, F.lit(round(model.intercept, 6)))
    return F.greatest(prediction, F.lit(0.0))


def _compute_medians(trips: DataFrame, exprs: dict[str, Column]) -> dict[str, float]:
    """Return the exact median of each expression to two decimals, omitting those that are always null."""
    wide_df = trips.select(
        *(F.rint(expr * 100).alias(name) for name, expr in exprs.items())
    )
    long_df = wide_df.unpivot([], list(exprs), "name", "value")
    medians = exact_quantiles(
        long_df, ["name"], "value", {"median": MEDIAN}, count="trips"
    )
    return {row["name"]: row["median"] / 100 for row in medians.collect()}


def fit_tip_probability(trips: DataFrame) -> Column:
    """Fit a model of `tipped` on pickup zone, distance and hour, and return the probability as a column expression.

    Trips are pre-aggregated by feature values, so the size of the logistic regression's training set is
    bounded by zones, distance bins and hours rather than by the number of trips.
    """
    distance_bin = F.floor(BINS_PER_DOUBLING * F.log2(F.col("trip_distance") + 1))
    hour = F.hour("pickup_at")
    labelled = trips.withColumns(
        {"band": distance_bin, "hour": hour, "label": F.col("tipped").cast("double")}
    )
    trip_counts = materialize(
        labelled.groupBy("pickup_zone_id", "band", "hour", "label").count()
    )
    zone_ids = (
        trip_counts.select("pickup_zone_id")
        .dropna()
        .distinct()
        .toArrow()["pickup_zone_id"]
        .to_numpy()
    )
    zone_index = F.zeroifnull(
        F.array_position(F.lit(np.sort(zone_ids)), F.col("pickup_zone_id"))
    )
    categories = {"zone": zone_index, "band": distance_bin}
    n_trips, n_tipped = trip_counts.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()
    if not n_trips or n_tipped in (0, n_trips):
        return F.lit(n_tipped / n_trips if n_trips else 0.5)

    hour_features = _encode_cyclical_hour(F.col("hour"))
    one_hot_cols = [f"is_{name}" for name in categories]
    stages = [
        OneHotEncoder(
            inputCols=list(categories), outputCols=one_hot_cols, dropLast=False
        ),
        VectorAssembler(
            inputCols=[*one_hot_cols, *hour_features], outputCol="features"
        ),
        LogisticRegression(
            weightCol="count",
            regParam=TIP_PRIOR_WEIGHT / n_trips,
            standardization=False,
            maxIter=30,
        ),
    ]
    encoder, _, model = (
        Pipeline(stages=stages)
        .fit(trip_counts.withColumns({**hour_features, "zone": zone_index}))
        .stages
    )

    # A native expression keeps scoring in generated code and avoids sending the model to the executors.
    *category_coefs, hour_coefs = np.split(
        model.coefficients.toArray(), np.cumsum(encoder.categorySizes)
    )
    log_odds = F.lit(model.intercept)
    for coefs, category in zip(category_coefs, categories.values()):
        log_odds += F.zeroifnull(F.get(F.lit(coefs), category.cast("int")))
    for coef, feature in zip(hour_coefs.tolist(), _encode_cyclical_hour(hour).values()):
        log_odds += coef * feature
    return 1 / (1 + F.exp(-log_odds))


def predict_fare(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Predict the fare of each trip in the last two months, using a model trained on the preceding months."""
    trips = clean_trips(
        read_dataset(spark, data_dir, "yellow_trips"),
        reporting_window(run_date),
        "ratecodeid",
    )
    train_df, test_df = _train_test_split(trips, run_date)
    prediction = fit_fare_quote(train_df).alias("predicted_fare")
    return test_df.select(
        "pickup_at",
        "pickup_zone_id",
        "dropoff_zone_id",
        "trip_distance",
        "fare_amount",
        prediction,
    )


def predict_tipping(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Predict the tip probability of each card trip in the last two months. Cash tips aren't recorded."""
    trips = stage_trips(spark, data_dir, run_date).withColumn(
        "tipped", F.col("tip_amount") > 0
    )
    train_df, test_df = _train_test_split(
        trips.filter(
            (F.col("payment_type") == CARD_PAYMENT) & F.isnotnull("tip_amount")
        ),
        run_date,
    )
    probability = fit_tip_probability(train_df).alias("tip_probability")
    return test_df.select(
        "pickup_at", "pickup_zone_id", "fare_amount", "tipped", probability
    )
