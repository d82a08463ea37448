import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import (
    at,
    place,
    collect_records,
    run_sql,
    trip,
    collect_sorted_tuples,
    write_datasets,
)
from zonelytics.learning.text_models import (
    TextClassifier,
    classify_venue_category,
    route_questions,
)
from zonelytics.learning.trip_models import predict_fare, predict_tipping
from zonelytics.learning.zone_models import cluster_zones, forecast_zone_demand
from zonelytics.models.sql import (
    STAGE_TRIPS_SQL,
    STAGE_VENUES_SQL,
    ZONE_VENUE_COUNTS_SQL,
)
from zonelytics.sources.datasets import create_local_dataframe

SCORING_START = at("2026-07-01")


@pytest.fixture(scope="module")
def trips(data_dir):
    return run_sql(data_dir, STAGE_TRIPS_SQL).to_pandas()


def test_fare_model_beats_median_baseline_on_holdout_trips(spark, data_dir, trips):
    predictions = predict_fare(spark, data_dir).toArrow().to_pandas()
    median_fare = trips[trips.pickup_at < SCORING_START].fare_amount.median()
    assert len(predictions) == (trips.pickup_at >= SCORING_START).sum()
    assert predictions.predicted_fare.between(0, 10_000).all()
    median_abs_error = (
        (predictions.predicted_fare - predictions.fare_amount).abs().median()
    )
    assert (
        median_abs_error <= 0.4 * (median_fare - predictions.fare_amount).abs().median()
    )


def test_fare_model_recovers_tariff_despite_outliers_without_target_leakage(
    spark, tmp_path
):
    training_trips = [
        trip(
            f"2026-03-10 {hour:02}:00",
            trip_distance=float(miles),
            fare_amount=3 + 2.5 * miles,
        )
        for hour in range(24)
        for miles in (1, 2, 5, 9)
    ]
    training_trips += [
        trip(fare_amount=7812.5),
        trip(trip_distance=90000.0, fare_amount=8.0),
        trip(fare_amount=0.0),
    ]
    training_trips += [
        trip(ratecodeid=2, trip_distance=miles, fare_amount=64.0)
        for miles in (14.0, 18.0)
    ]
    holdout_trips = [
        trip(
            "2026-07-01 00:00", trip_distance=4.0, fare_amount=999.0, pulocationid=None
        ),
        trip("2026-07-02 00:00", trip_distance=16.0, fare_amount=0.0, ratecodeid=2),
        trip("2026-07-03 00:00", trip_distance=300.0),
    ]
    predictions = collect_sorted_tuples(
        predict_fare(
            spark, write_datasets(tmp_path, yellow_trips=training_trips + holdout_trips)
        )
    )
    assert [row[-1] for row in predictions[:2]] == pytest.approx([13.0, 64.0], abs=0.01)
    assert predictions[2][-1] == pytest.approx(753, rel=0.001)


def test_tip_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, data_dir, trips
):
    predictions = predict_tipping(spark, data_dir).toArrow().to_pandas()
    is_card_trip = (trips.payment_type == 1) & trips.tip_amount.notna()
    assert len(predictions) == (is_card_trip & (trips.pickup_at >= SCORING_START)).sum()
    num_tipped = predictions.tipped.sum()
    num_untipped = (~predictions.tipped).sum()
    rank_sum = predictions.tip_probability.rank()[predictions.tipped].sum()
    area_under_roc = (rank_sum - num_tipped * (num_tipped + 1) / 2) / (
        num_tipped * num_untipped
    )
    assert area_under_roc >= 0.62
    assert predictions.tip_probability.mean() == pytest.approx(
        predictions.tipped.mean(), abs=0.05
    )


def test_models_score_edge_case_rows(spark, odd_dir):
    # Once a session has used an Observation, MLlib models that reference the session can't be serialized to executors.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert all(
        0 <= row["predicted_fare"] < math.inf
        for row in collect_records(predict_fare(spark, odd_dir))
    )
    assert all(
        0 <= row["tip_probability"] <= 1
        for row in collect_records(predict_tipping(spark, odd_dir))
    )
    assert all(
        0 <= row["forecast_trips"] < math.inf
        for row in collect_records(forecast_zone_demand(spark, odd_dir))
    )
    assert all(
        0 <= row["segment"] <= 5
        for row in collect_records(cluster_zones(spark, odd_dir))
    )
    assert all(
        row["predicted_category"] is not None
        for row in collect_records(classify_venue_category(spark, odd_dir))
    )


def test_models_fall_back_to_constant_without_training_data(spark, tmp_path):
    question = {"question_id": 1, "asked_at": at("2026-09-02"), "question": "Hello"}
    data_dir = write_datasets(
        tmp_path, yellow_trips=[trip("2026-08-20 10:00")], zone_questions=[question]
    )
    assert [
        row[-1] for row in collect_sorted_tuples(predict_fare(spark, data_dir))
    ] == [0.0]
    assert [
        row[-1] for row in collect_sorted_tuples(predict_tipping(spark, data_dir))
    ] == [0.5]
    assert collect_sorted_tuples(route_questions(spark, data_dir)) == [
        (1, None, "search")
    ]
    assert collect_sorted_tuples(forecast_zone_demand(spark, data_dir)) == []


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, trips):
    rows = collect_sorted_tuples(forecast_zone_demand(spark, data_dir))
    zoned_trips = trips.dropna(subset="pickup_zone_id")
    pickup_counts = Counter(
        zip(zoned_trips.pickup_zone_id, zoned_trips.pickup_at.dt.date)
    )
    start = date(2026, 8, 4)
    baseline_days = {
        start + timedelta(offset): start + timedelta(offset % 7 - 7)
        for offset in range(28)
    }
    assert [row[:4] for row in rows] == [
        (
            zone_id,
            day,
            pickup_counts[zone_id, day],
            pickup_counts[zone_id, baseline_day],
        )
        for zone_id in sorted(
            {zone_id for zone_id, day in pickup_counts if day < start}
        )
        for day, baseline_day in baseline_days.items()
    ]
    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    assert np.linalg.norm(forecast - actual) < np.linalg.norm(naive - actual)


def test_forecast_captures_trend_and_is_robust_to_outliers(spark, tmp_path):
    days = [date(2026, 5, 12) + timedelta(offset) for offset in range(112)]
    trend_trips = [
        trip(f"{day} 10:00")
        for offset, day in enumerate(days)
        for _ in range(20 + offset // 7)
    ]
    spike_trips = [trip("2026-05-20 10:00")] * 2000
    rows = collect_records(
        forecast_zone_demand(
            spark, write_datasets(tmp_path, yellow_trips=trend_trips + spike_trips)
        )
    )
    assert [row["forecast_trips"] for row in rows] == pytest.approx(
        [row["actual_trips"] for row in rows], rel=0.15
    )
    forecast_error, naive_error = (
        sum((row[column] - row["actual_trips"]) ** 2 for row in rows)
        for column in ("forecast_trips", "naive_trips")
    )
    assert forecast_error < naive_error


def test_forecast_does_not_leak_holdout_data(spark, tmp_path):
    training_trips = [trip(f"2026-07-{day:02} 10:00") for day in range(1, 31)]
    holdout_trips = [
        trip("2026-08-04 00:00"),
        trip("2026-08-20 10:00", pulocationid=9),
    ] * 50

    def run_forecast(subdir, rows):
        forecast_df = forecast_zone_demand(
            spark, write_datasets(tmp_path / subdir, yellow_trips=rows)
        )
        return collect_sorted_tuples(
            forecast_df.select("zone_id", "trip_date", "forecast_trips")
        )

    without_holdout = run_forecast("without", training_trips)
    with_holdout = run_forecast("including", training_trips + holdout_trips)
    assert len(without_holdout) == 28
    assert without_holdout == with_holdout


def test_segments_explain_most_variance_and_are_deterministic(spark, data_dir):
    rows = collect_sorted_tuples(cluster_zones(spark, data_dir))
    bar_share_sql = f"SELECT zone_id, sum(bar_venues) / sum(total_venues) FROM ({ZONE_VENUE_COUNTS_SQL}) GROUP BY 1 ORDER BY 1"
    assert [(row[0], row[2]) for row in rows] == [
        tuple(row.values()) for row in run_sql(data_dir, bar_share_sql).to_pylist()
    ]
    shares = np.array([row[1:-1] for row in rows])
    segments = np.array([row[-1] for row in rows])

    def sum_of_squares(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(segments) <= set(range(6))
    assert (
        sum(sum_of_squares(shares[segments == segment]) for segment in set(segments))
        <= sum_of_squares(shares) / 2
    )
    assert rows == collect_sorted_tuples(cluster_zones(spark, data_dir))


def test_venue_classifier_predicts_category_from_name(spark, data_dir):
    venues_sql = f"FROM ({STAGE_VENUES_SQL}) JOIN places ON venue_id = fsq_place_id"
    venues = run_sql(data_dir, venues_sql).to_pandas()
    is_training = venues.primary_category.notna() & (venues.source_file < 80)
    predictions = classify_venue_category(spark, data_dir).toArrow().to_pandas()
    assert sorted(predictions.venue_id) == sorted(venues[~is_training].venue_id)
    assert set(predictions.predicted_category) <= set(
        venues[is_training].primary_category
    )
    labelled = predictions.dropna()
    assert (labelled.primary_category == labelled.predicted_category).mean() >= 0.75


def test_venue_classifier_handles_single_training_class(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path, places=[place("a"), place("b", labels=None, name="")]
    )
    assert collect_sorted_tuples(classify_venue_category(spark, data_dir)) == [
        ("b", None, "Retail")
    ]


def test_router_meets_accuracy_threshold_on_holdout_questions(spark, data_dir):
    labelled = route_questions(spark, data_dir).toArrow().to_pandas().dropna()
    assert (labelled.tool_label == labelled.predicted_tool).mean() >= 0.8


def test_router_ignores_case_and_whitespace_and_skips_questions_without_tokens(
    spark, tmp_path
):
    # These questions are synthetic test data.
    questions = [
        ("2026-08-01", "how many trips", "metrics"),
        ("2026-08-01", "describe the area", "search"),
        ("2026-08-01", " HOW MANY?\n", "Metrics"),
        ("2026-09-01", "how many?", "search"),
        ("2026-08-01", "Describe it", None),
        ("2026-09-01", "¿?", None),
    ]
    rows = [
        {"question_id": n, "asked_at": at(day), "question": text, "tool_label": label}
        for n, (day, text, label) in enumerate(questions)
    ]
    predictions = collect_sorted_tuples(
        route_questions(spark, write_datasets(tmp_path, zone_questions=rows))
    )
    assert predictions == [
        (2, "Metrics", "metrics"),
        (3, "search", "metrics"),
        (4, None, "search"),
    ]


def test_text_classifier_predicts_many_rare_classes_from_tokens_seen_once(spark):
    majority_rows = [(" ".join(f"common{n}" for n in range(140_000)), "large")] * 2
    rare_rows = [(f"The rare{n}", f"class {n}") for n in range(100)]
    training_df = create_local_dataframe(
        spark, rare_rows + majority_rows, "name string, label string"
    )
    predictions_df = TextClassifier.fit(training_df, "name", "label").predict(
        training_df.where("label != 'large'"), "guess"
    )
    assert [
        label == prediction
        for _, label, prediction in collect_sorted_tuples(predictions_df)
    ] == [True] * 100


def test_forecast_does_not_clip_new_high_volume_zone(spark, tmp_path):
    existing_zone_trips = [trip(f"2026-07-{day:02} 10:00") for day in range(1, 32)] * 10
    new_zone_trips = [
        trip(f"2026-08-0{day} 10:00", pulocationid=7) for day in (1, 2, 3)
    ] * 300
    forecast_df = forecast_zone_demand(
        spark,
        write_datasets(tmp_path, yellow_trips=existing_zone_trips + new_zone_trips),
    )
    assert forecast_df.where("zone_id = 7").agg(F.avg("forecast_trips")).first()[0] > 30
