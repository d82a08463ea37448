import pytest

from tests.support import make_df, get_physical_plan, trip, collect_sorted_tuples
from zonelytics.models.staging import clean_trips
from zonelytics.periods import REPORT_DATE, reporting_window
from zonelytics.quality.checks import (
    DataTestError,
    RowCheck,
    UniqueCheck,
    in_range,
    not_null,
    raise_on_failure,
    run_checks,
)
from zonelytics.quality.publishing import publish_files, quarantine
from zonelytics.quality.suites import SUITES, Suite, run_suites
from zonelytics.sources.datasets import create_local_dataframe, read_dataset
from zonelytics.sources.tables import Table

WINDOW = reporting_window(REPORT_DATE)


def test_each_check_type_counts_failures(spark):
    df = create_local_dataframe(
        spark,
        [(1, -1), (1, 0), (1, 10), (2, 11), (None, None), (None, 5)],
        "id int, amount int",
    )
    checks = [
        not_null("a_filled", "id"),
        UniqueCheck("b_unique", "id"),
        UniqueCheck("c_unique", "amount"),
        in_range("d_range", "amount", 0, 10, severity="warn"),
        RowCheck("e_custom", "amount > 100"),
    ]
    results_df = run_checks(df, "demo", checks)
    assert collect_sorted_tuples(results_df) == [
        ("demo", "a_filled", "error", 6, 2, "fail"),
        ("demo", "b_unique", "error", 6, 1, "fail"),
        ("demo", "c_unique", "error", 6, 0, "pass"),
        ("demo", "d_range", "warn", 6, 2, "warn"),
        ("demo", "e_custom", "error", 6, 0, "pass"),
    ]
    raise_on_failure(results_df.filter("status != 'fail'").collect())
    with pytest.raises(DataTestError, match="demo.a_filled"):
        raise_on_failure(results_df.collect())
    assert {
        row[3:]
        for row in collect_sorted_tuples(run_checks(df.limit(0), "demo", checks))
    } == {(0, 0, "pass")}


def test_single_pass_raw_and_staging_checks_match_separate_runs(spark, odd_dir):
    invalid_trips = [
        trip(None),
        trip(fare_amount=None),
        trip(minutes=-1),
        *[trip(total_amount=None, pulocationid=None)] * 2,
    ]
    stored_df = read_dataset(spark, odd_dir, "yellow_trips")
    for raw_df in (
        stored_df.limit(0),
        make_df(spark, "yellow_trips", invalid_trips),
        stored_df,
    ):
        relations = {"raw_trips": raw_df, "stage_trips": clean_trips(raw_df, WINDOW)}
        strict_checks = [
            UniqueCheck("one_at_a_time", "pickup_at"),
            *(not_null(c, c) for c in relations["stage_trips"].columns),
        ]
        for suites in (
            SUITES,
            {**SUITES, "stage_trips": Suite("staging", strict_checks)},
        ):
            assert (
                run_suites(relations, suites, WINDOW).collect()
                == run_suites(relations, suites).collect()
            )
    assert (
        get_physical_plan(run_suites(relations, staged_for=WINDOW)).count("ReadSchema")
        == 1
    )


def test_quarantine_preserves_total_row_count_and_overwrites_on_rerun(
    spark, tmp_path, odd_dir
):
    clean_table = Table(spark, str(tmp_path / "clean"))
    rejected_table = Table(spark, str(tmp_path / "rejected"))
    raw_df = read_dataset(spark, odd_dir, "yellow_trips")
    assert (
        quarantine(raw_df, WINDOW, clean_table, rejected_table).count()
        + clean_table.read().count()
        == raw_df.count()
    )

    invalid_trip = trip(
        "2026-09-01 00:00", minutes=-1, fare_amount=-1.0, trip_distance=None
    )
    quarantine(
        make_df(
            spark, "yellow_trips", [invalid_trip, trip(minutes=0, fare_amount=0.0)]
        ),
        WINDOW,
        clean_table,
        rejected_table,
    )
    reasons = [
        "negative_fare",
        "null_distance",
        "outside_window",
        "dropoff_before_pickup",
    ]
    assert (
        collect_sorted_tuples(rejected_table.read().select("reasons")),
        clean_table.read().count(),
    ) == ([(reasons,)], 1)


def test_held_file_is_published_after_data_is_fixed(spark, tmp_path):
    base_trips = [
        trip("2026-01-05 10:00"),
        trip("2026-02-05 10:00"),
        trip("2026-02-05 10:00", minutes=-1),
        trip(),
    ]

    def publish(trips):
        report_df = publish_files(
            make_df(spark, "yellow_trips", trips), WINDOW, str(tmp_path)
        )
        return collect_sorted_tuples(
            report_df.select("source_month", "status", "published_rows")
        )

    accepted = [("2026-01", "passed", 1), ("2026-02", "warned", 1)]
    assert publish([*base_trips, trip(total_amount=None)]) == [
        *accepted,
        ("2026-03", "held", 0),
    ]
    assert not (tmp_path / "source_month=2026-03").exists()
    assert publish([*base_trips, trip()]) == [*accepted, ("2026-03", "passed", 2)]
