import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from tests.support import at, run_sql, trip, collect_sorted_tuples, write_datasets
from zonelytics.analytics.estimates import (
    approx_distinct_routes,
    approx_fare_quantiles,
    sample_trips_by_zone,
)
from zonelytics.models.sql import STAGE_TRIPS_SQL


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def trips(folder):
    return run_sql(folder, STAGE_TRIPS_SQL).to_pylist()


def test_fare_quantiles_are_within_rank_error_bound(spark, folder, trips):
    rows = collect_sorted_tuples(approx_fare_quantiles(spark, folder))
    assert {zone_id: trip_count for zone_id, trip_count, *_ in rows} == Counter(
        trip["pickup_zone_id"] for trip in trips
    )
    for zone_id, trip_count, *estimates in rows:
        fares = sorted(
            trip["fare_amount"] for trip in trips if trip["pickup_zone_id"] == zone_id
        )
        assert estimates == sorted(estimates)
        for quantile, fare in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(bisect_left(fares, fare) + 1, bisect_right(fares, fare) + 1)
            assert any(
                abs(rank - quantile * trip_count) <= 0.005 * trip_count + 1
                for rank in ranks
            )


def test_distinct_route_estimates_are_within_five_percent(spark, folder, trips):
    routes_by_period = {}
    for trip in trips:
        route = (trip["pickup_zone_id"], trip["dropoff_zone_id"])
        day = trip["pickup_at"].date()
        if None not in route:
            for period in (
                ("day", day),
                ("month", day.replace(day=1)),
                ("window", date(2025, 9, 1)),
            ):
                routes_by_period.setdefault(period, []).append(route)
    assert collect_sorted_tuples(approx_distinct_routes(spark, folder)) == [
        (*period, len(routes), pytest.approx(len(set(routes)), rel=0.05, abs=3))
        for period, routes in sorted(routes_by_period.items())
    ]


def test_sample_has_exact_stratum_sizes_and_is_subset_of_population(
    spark, folder, trips
):
    sample = collect_sorted_tuples(sample_trips_by_zone(spark, folder))
    counts_by_zone = Counter(trip["pickup_zone_id"] for trip in trips)
    stratum_sizes = {
        zone_id: (n, min(n, max(30, math.ceil(n / 100))))
        for zone_id, n in counts_by_zone.items()
    }
    assert Counter((row[0], row[4]) for row in sample) == {
        (zone_id, n / k): k for zone_id, (n, k) in stratum_sizes.items()
    }
    population = Counter(
        (t["pickup_zone_id"], t["pickup_at"], t["fare_amount"], t["tip_amount"])
        for t in trips
    )
    assert Counter(row[:4] for row in sample) <= population


def test_weighted_sample_estimates_population_proportions(spark, data_dir):
    pickups = run_sql(data_dir, STAGE_TRIPS_SQL)["pickup_at"].to_pylist()
    sample = collect_sorted_tuples(sample_trips_by_zone(spark, data_dir))
    for predicate in (
        lambda pickup: pickup < at("2026-03-01"),
        lambda pickup: pickup.hour < 12,
    ):
        estimate = sum(row[4] for row in sample if predicate(row[1]))
        assert estimate / len(pickups) == pytest.approx(
            sum(map(predicate, pickups)) / len(pickups), abs=0.07
        )


def test_duplicate_trips_are_sampled_independently(spark, tmp_path):
    trips = [
        trip(fare_amount=1.0),
        trip(fare_amount=2.0),
        trip(fare_amount=2.0),
    ] * 30_000
    fare_counts = Counter(
        row[2]
        for row in collect_sorted_tuples(
            sample_trips_by_zone(spark, write_datasets(tmp_path, yellow_trips=trips))
        )
    )
    assert fare_counts.total() == 900
    assert fare_counts[1.0] == pytest.approx(300, abs=55)
