"""Tests for reports and audits against hand-calculated results on a small synthetic dataset."""

from datetime import date

import pytest

from tests.support import (
    BAR,
    at,
    place,
    trip,
    collect_sorted_tuples,
    update,
    write_datasets,
    zone,
)
from zonelytics.analytics import demand, estimates, flows, venue_mix
from zonelytics.metrics import reports, requests
from zonelytics.models import incremental, trip_marts
from zonelytics.quality import suites, trip_audits, zone_audits

MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)

# Five clean trips and one refund. 2026-03-10 is a Tuesday and 2026-03-14 a Saturday.
TRIPS = [
    trip(),
    trip(source_month="2026-04"),
    trip(fare_amount=-10.0, tip_amount=-2.0, total_amount=-13.0),
    trip(
        "2026-03-14 23:00",
        30,
        pulocationid=2,
        dolocationid=1,
        fare_amount=40.0,
        total_amount=43.0,
    ),
    trip("2026-03-17 12:00", 20, dolocationid=1, fare_amount=20.0, tip_amount=None),
    trip("2026-04-01 12:00", pulocationid=3, dolocationid=9, cbd_congestion_fee=0.75),
]
ZONES = [
    zone(1),
    zone(2, "City AIRPORT", "South", (-73.9, 40.7, -73.8, 40.8)),
    *[zone(3, "Marsh", "North", None)] * 2,
]
PLACES = [
    place("bar", labels=[BAR, "Retail"]),
    place("books", labels=["Retail > Books"]),
    place("shop"),
    place("lounge", lon=-73.85, labels=[BAR]),
    place("pier", lon=-73.7, labels=[]),
    place("closed", date_closed=""),
    place("abroad", lon=0.0),
]


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("town"),
        yellow_trips=TRIPS,
        taxi_zones=ZONES,
        places=PLACES,
        place_updates=[
            update(1, "2026-08-09", "lounge", is_deleted=True),
            update(2, "2026-08-09", "shop", labels=[BAR]),
        ],
        metric_requests=[
            {"request_id": 1, "metrics": "avg_fare, avg_fare,Total_Trips"},
            {"request_id": 2},
        ],
    )


# Maps each query to (filter condition on its output, expected rows).
CASES = {
    demand.airport_trip_share: (
        "true",
        [(MARCH, 4, 1, 2, 3, 0.75, 0.75), (APRIL, 1, 0, 0, 0, 0.0, 0.0)],
    ),
    demand.congestion_fee_by_month: (
        "true",
        [
            (MARCH, "North", 3, 0, 0, None, None),
            (MARCH, "South", 1, 0, 0, None, None),
            (APRIL, "North", 1, 1, 1, 0.75, 1.0),
        ],
    ),
    demand.rolling_zone_demand: (
        "zone_id = 1 AND trip_date IN ('2025-09-07', '2026-03-16', '2026-03-17', '2026-04-07')",
        [
            (1, date(2025, 9, 7), 0, 0, 0, None),
            (1, date(2026, 3, 16), 0, 2, 2, 0),
            (1, date(2026, 3, 17), 1, 1, 3, 2),
            (1, date(2026, 4, 7), 0, 0, 1, 0),
        ],
    ),
    reports.weekday_weekend_metrics: (
        "true",
        [
            ("weekday", 12, 4, 261, 4 / 261, 12.5, 0.12),
            ("weekend", 23, 1, 104, 1 / 104, 40.0, 0.05),
        ],
    ),
    reports.metrics_cube: (
        "grouped_by IN ('', 'pickup_hour,borough')",
        [
            ("", None, None, None, None, 5, 95.0, 90.0, 8.0, 18.0, 8 / 90),
            (
                "pickup_hour,borough",
                None,
                12,
                None,
                None,
                1,
                13.0,
                10.0,
                2.0,
                10.0,
                0.2,
            ),
            (
                "pickup_hour,borough",
                None,
                12,
                "North",
                None,
                3,
                39.0,
                40.0,
                4.0,
                40 / 3,
                0.1,
            ),
            (
                "pickup_hour,borough",
                None,
                23,
                "South",
                None,
                1,
                43.0,
                40.0,
                2.0,
                40.0,
                0.05,
            ),
        ],
    ),
    trip_marts.daily_trips_on_spine: (
        "date_day IN ('2024-01-01', '2026-03-10', '2026-03-31', '2026-04-01')",
        [
            (date(2024, 1, 1), False, 0, 0.0, 0),
            (date(2026, 3, 10), True, 2, 26.0, 2),
            (date(2026, 3, 31), True, 0, 0.0, 4),
            (APRIL, True, 1, 13.0, 1),
        ],
    ),
    incremental.zone_tier_changes: (
        "true",
        [(1, 3, 3, 1, 2, "low", "low", 0), (2, 1, 0, 1, 0, "low", None, 1)],
    ),
    trip_audits.stray_trip_audit: (
        "true",
        [
            ("2026-03", "2026-03", 4, 3, 0, False, True),
            ("2026-04", "2026-03", 1, 1, 1, False, True),
            ("2026-04", "2026-04", 1, 1, 0, False, True),
        ],
    ),
    trip_audits.duplicate_trip_audit: (
        "true",
        [("2026-03", 4, 0, 0, 0.0), ("2026-04", 2, 1, 1, 13.0)],
    ),
    trip_audits.trip_column_profile: (
        "column_name IN ('tip_amount', 'cbd_congestion_fee')",
        [
            ("2026-03", "cbd_congestion_fee", 4, 4, 0, 0, None, None, None),
            ("2026-03", "tip_amount", 4, 1, 1, 2, -2.0, 2.0, None),
            ("2026-04", "cbd_congestion_fee", 2, 1, 0, 1, 0.75, 0.75, "appeared"),
            ("2026-04", "tip_amount", 2, 0, 0, 1, 2.0, 2.0, None),
        ],
    ),
    trip_audits.reversed_trip_revenue: (
        "true",
        [(MARCH, 4, 1, 80.0, 10.0, 70.0), (APRIL, 1, 0, 10.0, 0.0, 10.0)],
    ),
    zone_audits.zone_key_checks: (
        "true",
        [
            ("pickup_zone_without_venues", 3, 1),
            ("repeated_in_source", 3, 2),
            ("unknown_dropoff_zone", 9, 1),
        ],
    ),
    zone_audits.venue_loss_report: (
        "true",
        [
            (0, "closed", 1, 0),
            (0, "no_zone", 1, 1),
            (0, "one_zone", 4, 0),
            (0, "outside_box", 1, 0),
        ],
    ),
    flows.zone_flow_matrix: (
        "true",
        [
            (1, 1, 1, 1 / 3, 2, 1200, 1),
            (1, 2, 2, 2 / 3, 1, 600, 1),
            (2, 1, 1, 1.0, 1, 1800, 2),
            (3, 9, 1, 1.0, 1, 600, 0),
        ],
    ),
    venue_mix.venue_category_tree: (
        "true",
        [
            ("Dining and Drinking", 1, None, 2, 2),
            (BAR, 2, "Dining and Drinking", 2, 2),
            ("Retail", 1, None, 3, 2),
            ("Retail > Books", 2, "Retail", 1, 1),
        ],
    ),
    venue_mix.zone_top_categories: (
        "true",
        [
            (1, 1, "Retail", 2, 2 / 3, 4 / 3),
            (1, 2, "Dining and Drinking", 1, 1 / 3, 2 / 3),
            (2, 1, "Dining and Drinking", 1, 1.0, 2.0),
        ],
    ),
    venue_mix.venue_demand_correlation: (
        "venue_measure = 'total_venues' OR (venue_measure = 'bar_venues' AND trip_measure = 'total_trips')",
        [
            ("bar_venues", "total_trips", 2, None),
            ("total_venues", "avg_tip_pct", 2, 1.0),
            ("total_venues", "late_night_trips", 2, -1.0),
            ("total_venues", "total_trips", 2, 1.0),
        ],
    ),
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_report_returns_expected_rows(spark, town, query):
    condition, expected = CASES[query]
    assert collect_sorted_tuples(query(spark, town).filter(condition)) == [
        pytest.approx(row) for row in expected
    ]


def test_metric_catalogue_counts_distinct_requests_and_is_case_sensitive(spark, town):
    catalogue_df = requests.metric_catalogue(spark, town).drop("description")
    requested_metrics = collect_sorted_tuples(catalogue_df.filter("requests > 0"))
    assert requested_metrics == [
        ("avg_fare", "ratio", "Average fare", "total_fares", "total_trips", 1)
    ]


def test_fare_outliers_must_exceed_iqr_fence_in_band_with_enough_trips(spark, tmp_path):
    fares = [*range(1, 19), 45.0, 45.01]
    trips = [trip(fare_amount=float(fare)) for fare in fares] + [
        trip(trip_distance=5.0, fare_amount=9999.0)
    ]
    outliers_df = trip_audits.fare_outliers(
        spark, write_datasets(tmp_path, yellow_trips=trips)
    )
    assert collect_sorted_tuples(outliers_df) == [
        (at("2026-03-10 12:00"), 1, 2.0, 45.01, 2, 5.0, 15.0, 45.0)
    ]


def test_busiest_routes_require_at_least_one_in_500_trips(spark, tmp_path):
    trips = (
        [trip()] * 1496
        + [trip(dolocationid=3)] * 3
        + [trip(dolocationid=4)]
        + [trip(dolocationid=None)] * 900
    )
    busiest_routes_df = estimates.approx_busiest_routes(
        spark, write_datasets(tmp_path, yellow_trips=trips)
    )
    assert collect_sorted_tuples(busiest_routes_df) == [(1, 2, 1496), (1, 3, 3)]


def test_zone_mart_tests_warn_on_duplicate_ids_null_ids_and_out_of_range_tips(
    spark, tmp_path
):
    trips = [trip(tip_amount=11.0), trip(pulocationid=None)]
    input_dir = write_datasets(
        tmp_path,
        yellow_trips=trips,
        places=[place("a")],
        taxi_zones=[zone(1), zone(1, "Birch")],
    )
    assert collect_sorted_tuples(
        suites.run_zone_mart_tests(spark, input_dir).filter("status != 'pass'")
    ) == [
        ("zone_trip_stats", "tip_pct_0_to_100", "warn", 2, 1, "warn"),
        ("zone_trip_stats", "zone_not_null", "warn", 2, 1, "warn"),
        ("zone_venue_counts", "zone_unique", "warn", 2, 1, "warn"),
    ]
