from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_df,
    make_arrow_table,
    at,
    trip,
    collect_sorted_tuples,
    write_file,
)
from zonelytics.ingest.raw_trips import Expired, RawTripTable
from zonelytics.ingest.reissues import reissue
from zonelytics.ingest.trip_files import list_monthly_files
from zonelytics.ingest.trip_loads import catch_up, load_trips
from zonelytics.periods import REPORT_DATE, Period
from zonelytics.sources import files
from zonelytics.sources.schemas import MissingColumnsError


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def table(spark, tmp_path):
    return RawTripTable(spark, str(tmp_path / "raw"))


def write_monthly_file(input_dir, month, trips):
    write_file(input_dir / f"trips_{month}.parquet", "yellow_trips", trips)


def make_monthly_dfs(spark, trips_by_month):
    return {
        month: make_df(spark, "yellow_trips", trips)
        for month, trips in trips_by_month.items()
    }


def pickups(table):
    return collect_sorted_tuples(
        table.read().select("source_month", "tpep_pickup_datetime")
    )


def with_injected_failure(trips):
    return trips.filter(
        F.assert_true(F.day("tpep_pickup_datetime") < 20, "stopped on purpose").isNull()
    )


def test_load_ingests_candidate_months_and_applies_retention(inbox, table):
    write_monthly_file(inbox, "2025-08", [trip("2025-09-02 10:00")])
    write_monthly_file(
        inbox,
        "2025-09",
        [trip("2025-08-31 23:59:59.999999"), trip("2025-09-01 00:00"), trip(None)],
    )
    write_monthly_file(
        inbox, "2026-09", [trip("2041-03-08 10:00", fare_amount=-1.0)] * 2
    )
    write_monthly_file(inbox, "2026-10", [trip("2026-10-01 10:00")])
    report = load_trips(str(inbox), table, REPORT_DATE)
    assert (
        report.loaded,
        report.skipped,
        len(report.unpublished),
        report.table_rows,
    ) == (
        ["2025-09", "2026-09"],
        [],
        11,
        4,
    )
    expected = [
        ("2025-09", None),
        ("2025-09", at("2025-09-01")),
        *[("2026-09", at("2041-03-08 10:00"))] * 2,
    ]
    assert pickups(table) == expected

    rerun_report = load_trips(str(inbox), table, REPORT_DATE)
    assert (rerun_report.loaded, rerun_report.skipped, pickups(table)) == (
        [],
        report.loaded,
        expected,
    )


def test_resume_loads_missing_month_despite_out_of_month_rows_and_failed_write(
    spark, inbox, table
):
    march_trips = [trip("2026-03-01 10:00"), trip("2026-03-25 10:00")]
    april_trips = [trip("2026-03-31 10:00")] * 1000
    write_monthly_file(inbox, "2026-03", march_trips)
    write_monthly_file(inbox, "2026-04", april_trips)
    table.store(make_monthly_dfs(spark, {"2026-04": april_trips}))
    uncommitted_dfs = make_monthly_dfs(spark, {"2026-05": march_trips})
    with pytest.raises(Exception, match="stopped on purpose"):
        table.store(
            {
                **uncommitted_dfs,
                "2026-03": with_injected_failure(
                    spark.read.parquet(str(inbox / "trips_2026-03.parquet"))
                ),
            }
        )
    assert table.stored_months() == ["2026-04"]
    report = load_trips(str(inbox), table, REPORT_DATE)
    assert (report.loaded, report.table_rows) == (["2026-03"], 1002)


def test_load_normalizes_schema_drift(inbox, table):
    write_monthly_file(inbox, "2026-03", [trip()])
    source_table = make_arrow_table("yellow_trips", [trip()]).append_column(
        "booking_fee", pa.array([1.5])
    )
    type_overrides = {
        "passenger_count": pa.float64(),
        "payment_type": pa.int32(),
        "vendorid": pa.int16(),
    }
    schema = pa.schema(
        [
            (field.name, type_overrides.get(field.name, field.type))
            for field in reversed(source_table.schema)
        ]
    )
    drifted_table = (
        source_table.select(schema.names)
        .cast(schema)
        .rename_columns({"vendorid": "VendorID"})
    )
    pq.write_table(drifted_table, inbox / "trips_2026-04.parquet")
    load_trips(str(inbox), table, REPORT_DATE)
    first, second = collect_sorted_tuples(table.read().drop("source_month"))
    assert first == second


def test_invalid_input_raises_instead_of_reporting_unpublished_months(
    spark, tmp_path, inbox, table
):
    with pytest.raises(FileNotFoundError):
        load_trips(str(inbox), table, REPORT_DATE)
    inbox.mkdir()
    # Write a corrupt file to fail the load.
    (inbox / "trips_2026-03.parquet").write_text("not a Parquet file at all")
    with pytest.raises(Exception, match="trips_2026-03"):
        load_trips(str(inbox), table, REPORT_DATE)
    pq.write_table(
        make_arrow_table("yellow_trips", [trip()]).drop_columns(["tip_amount"]),
        inbox / "trips_2026-03.parquet",
    )
    with pytest.raises(MissingColumnsError, match="tip_amount"):
        load_trips(str(inbox), table, REPORT_DATE)
    write_file(inbox / "copy_2026-03.parquet", "yellow_trips", [trip()])
    with pytest.raises(ValueError, match="more than one delivery"):
        list_monthly_files(spark, str(inbox))
    assert table.stored_months() == []


def test_catch_up_detects_loaded_months_by_pickup_count(spark, inbox, table):
    table.store(
        make_monthly_dfs(
            spark,
            {
                "2026-01": [trip("2026-01-05 10:00")] * 999,
                "2026-02": [trip("2026-02-05 10:00")] * 1000,
            },
        )
    )
    write_monthly_file(
        inbox, "2026-01", [trip("2026-01-06 10:00")] * 5 + [trip("2026-02-01 10:00")]
    )
    # Write a corrupt file to verify that a month considered loaded is not read.
    (inbox / "trips_2026-02.parquet").write_text("not a Parquet file at all")
    report = collect_sorted_tuples(catch_up(str(inbox), table, REPORT_DATE))
    assert report[4:7] == [
        ("2026-01", 999, "loaded", 5),
        ("2026-02", 1000, "skipped", 1001),
        ("2026-03", 0, "unpublished", 0),
    ]
    pickups_before = pickups(table)
    catch_up(str(inbox), table, REPORT_DATE)
    assert pickups(table) == pickups_before


def test_catch_up_warns_when_out_of_month_rows_mask_unloaded_file(
    spark, inbox, table, caplog
):
    table.store(make_monthly_dfs(spark, {"2026-04": [trip("2026-03-31 10:00")] * 1000}))
    write_monthly_file(inbox, "2026-03", [trip()])
    assert ("2026-03", 1000, "skipped", 1000) in collect_sorted_tuples(
        catch_up(str(inbox), table, REPORT_DATE)
    )
    assert "only strays make 2026-03 look loaded" in caplog.text


def test_retention_frees_storage_without_rewriting_retained_rows(
    spark, tmp_path, table
):
    march_trips = [
        trip("2026-02-27 10:00"),
        trip("2026-02-28 23:59:59"),
        trip("2026-03-01 00:00"),
        trip(None),
    ]
    table.store(
        make_monthly_dfs(
            spark,
            {
                "2026-02": [trip("2026-02-27 10:00"), trip("0999-01-01 10:00")],
                "2026-03": march_trips,
            },
        )
    )
    retained_files = {
        path
        for path in tmp_path.rglob("*.parquet")
        if "day=2026-03" in str(path) or "DEFAULT" in str(path)
    }
    assert table.expire(date(2026, 3, 1)) == Expired(rows=4, days=3)
    assert set(tmp_path.rglob("*.parquet")) == retained_files
    assert pickups(table) == [("2026-03", None), ("2026-03", at("2026-03-01"))]
    assert table.expire(date(2026, 3, 1)) == Expired(rows=0, days=0)
    assert table.read(["2026-02"]).count() == 0
    with pytest.raises(ValueError, match="whole months"):
        table.expire(date(2026, 3, 2))


def test_read_days_prunes_partitions(spark, tmp_path, table):
    days = ["2026-02-27", "2026-02-28", "2026-03-01", "2026-03-02"]
    table.store(
        make_monthly_dfs(spark, {"2026-05": [trip(f"{day} 00:00") for day in days]})
    )
    for day in (days[0], days[-1]):
        # Corrupt the partitions outside the period to verify that they are not read.
        next(tmp_path.rglob(f"pickup_day={day}/*.parquet")).write_text(
            "not a Parquet file at all"
        )
    result_df = table.read_days(Period(date(2026, 2, 28), date(2026, 3, 2)))
    assert collect_sorted_tuples(result_df.select("tpep_pickup_datetime")) == [
        (at("2026-02-28"),),
        (at("2026-03-01"),),
    ]


def test_reissue_replaces_source_month_and_counts_duplicates(spark, table):
    duplicate_trip = trip(tip_amount=None)
    removed_trip = trip("2026-03-20 10:00")
    out_of_month_trip = trip("2026-03-21 10:00")
    table.store(
        make_monthly_dfs(
            spark,
            {
                "2026-03": [duplicate_trip] * 3 + [removed_trip],
                "2026-04": [out_of_month_trip],
            },
        )
    )
    reissued_dfs = make_monthly_dfs(
        spark,
        {
            "2026-03": [duplicate_trip, trip("2026-03-02 10:00")],
            "2026-09": [out_of_month_trip],
        },
    )
    assert collect_sorted_tuples(reissue(table, reissued_dfs)) == [
        ("2026-03", "replaced", 4, 2, 3, 1),
        ("2026-04", "kept", 1, 1, 0, 0),
        ("2026-09", "added", 0, 1, 0, 1),
    ]
    rows_after_first_run = collect_sorted_tuples(table.read())
    reissue(table, reissued_dfs)
    with pytest.raises(Exception, match="stopped on purpose"):
        reissue(
            table,
            {
                "2026-03": with_injected_failure(
                    make_df(spark, "yellow_trips", [duplicate_trip, removed_trip])
                )
            },
        )
    assert collect_sorted_tuples(table.read()) == rows_after_first_run


def test_month_replacement_is_atomic(spark, inbox, table, monkeypatch):
    table.store(make_monthly_dfs(spark, {"2026-03": [trip()] * 100}))
    pickups_before = pickups(table)
    original_touch = files.touch
    write_monthly_file(
        inbox, "2026-03", [trip("2026-03-01 10:00"), trip("2026-03-25 10:00")]
    )
    corrected_df = spark.read.parquet(str(inbox))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.store({"2026-03": with_injected_failure(corrected_df)})
    assert pickups(table) == pickups_before

    def fail_before_commit(session, path):
        if "COMMITTED" in path:
            raise RuntimeError("stopped on purpose")
        original_touch(session, path)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(files, "touch", fail_before_commit)
        table.store({"2026-03": corrected_df})
    table.store(make_monthly_dfs(spark, {"2026-04": []}))
    assert pickups(table) == pickups_before
    assert collect_sorted_tuples(reissue(table, {"2026-03": corrected_df})) == [
        ("2026-03", "replaced", 100, 2, 100, 2)
    ]
    assert table.expire(date(2026, 4, 1)) == Expired(rows=2, days=2)


def test_load_writes_one_file_per_pickup_day_across_source_months(
    tmp_path, inbox, table
):
    for month in ("2026-03", "2026-04", "2026-05"):
        write_monthly_file(
            inbox, month, [trip("2026-03-10 10:00"), trip(f"{month}-10 11:00")]
        )
    load_trips(str(inbox), table, REPORT_DATE)
    assert len(list((tmp_path / "raw").rglob("*.parquet"))) == 3


def test_retention_rejects_unexpected_directory_layout(tmp_path, table):
    write_file(
        tmp_path / "raw" / "pickup_day=2020-01-01" / "old.parquet",
        "yellow_trips",
        [trip("2020-01-01 10:00")],
    )
    with pytest.raises(files.ForeignFolderError, match="not a raw trip table"):
        table.expire(date(2026, 3, 1))
