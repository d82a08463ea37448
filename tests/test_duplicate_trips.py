"""Tests for the duplicate trip audit. All trips are synthetic test data."""

from itertools import product

from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_stage_metrics,
    trip,
    collect_sorted_tuples,
    write_datasets,
)
from zonelytics.quality.sql import DUPLICATE_TRIP_AUDIT_SQL
from zonelytics.quality.trip_audits import duplicate_trip_audit

MONTHS = ("2026-02", "2026-03", "2026-04", "2026-05")


def count_shuffled_rows(spark, df):
    return sum(
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(spark, df.collect)
    )


def test_trips_are_shuffled_once_and_never_broadcast(spark, tmp_path):
    trips = [trip(minutes=minutes) for minutes in range(1000)]
    trips += [
        trip(minutes=minutes, source_month=month)
        for minutes, month in enumerate(MONTHS)
    ]
    audit_df = duplicate_trip_audit(spark, write_datasets(tmp_path, yellow_trips=trips))
    assert count_shuffled_rows(spark, audit_df) < 1.1 * len(trips)
    assert "Broadcast" not in get_physical_plan(audit_df)


def test_duplicates_are_aggregated_before_shuffle(spark, tmp_path):
    trips = [trip(source_month=month) for month in MONTHS] * 500
    audit_df = duplicate_trip_audit(spark, write_datasets(tmp_path, yellow_trips=trips))
    assert count_shuffled_rows(spark, audit_df) < 20
    later_month_rows = [(month, 500, 500, 500, 6500.0) for month in MONTHS[1:]]
    assert collect_sorted_tuples(audit_df) == [
        ("2026-02", 500, 499, 0, 6487.0),
        *later_month_rows,
    ]


def test_audit_matches_sql_for_all_duplicate_distributions_across_source_months(
    spark, tmp_path
):
    base_trips = [
        trip(),
        trip(pickup=None),
        trip(total_amount=None),
        trip(total_amount=-0.07),
        trip("2009-01-01 00:00"),
    ]
    trips = [
        {**base_trip, "vendorid": vendor_id, "source_month": month}
        for base_trip in base_trips
        for vendor_id, monthly_counts in enumerate(
            product(range(3), repeat=len(MONTHS))
        )
        for month, count in zip(MONTHS, monthly_counts)
        for _ in range(count)
    ]
    null_trips = [{"source_month": month} for month in MONTHS] * 2
    data_dir = write_datasets(tmp_path, yellow_trips=trips + null_trips)
    assert_matches_sql(
        duplicate_trip_audit(spark, data_dir), data_dir, DUPLICATE_TRIP_AUDIT_SQL
    )


def test_duplicate_detection_normalizes_signed_zeros_and_nans(spark, tmp_path):
    distances = [
        ("2026-03", 0.0),
        ("2026-04", -0.0),
        ("2026-03", float("nan")),
        ("2026-04", -float("nan")),
    ]
    trips = [
        trip(source_month=month, trip_distance=distance)
        for month, distance in distances
    ]
    audit_df = duplicate_trip_audit(spark, write_datasets(tmp_path, yellow_trips=trips))
    assert collect_sorted_tuples(audit_df) == [
        ("2026-03", 2, 0, 0, 0.0),
        ("2026-04", 2, 2, 2, 26.0),
    ]


def test_rows_with_null_source_month_are_not_treated_as_originals(spark, tmp_path):
    trips = [trip(source_month=None), trip(), trip(pickup=None), trip(pickup=None)]
    audit_df = duplicate_trip_audit(spark, write_datasets(tmp_path, yellow_trips=trips))
    assert collect_sorted_tuples(audit_df) == [
        (None, 3, None, 3, 0.0),
        ("2026-03", 1, 0, 0, 0.0),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_tuples(duplicate_trip_audit(spark, write_datasets(tmp_path)))
        == []
    )
