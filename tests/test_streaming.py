"""Batch boundaries, arrival order, restarts and replayed batches must not change a stream's final table."""

import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    make_df,
    make_arrow_table,
    assert_matches_sql,
    at,
    place,
    trip,
    collect_sorted_tuples,
    update,
    write_file,
    zone,
)
from zonelytics.functions.amounts import exact_sum
from zonelytics.ingest.raw_trips import Expired, RawTripTable
from zonelytics.periods import REPORT_DATE
from zonelytics.session import setting
from zonelytics.sources.datasets import read_dataset, stream_files
from zonelytics.sources.schemas import DATASETS
from zonelytics.sources.tables import PartitionedTable, Table
from zonelytics.streaming import sql
from zonelytics.streaming.landing import start_trip_dedup, start_trip_ingest
from zonelytics.streaming.question_hits import start_question_hits
from zonelytics.streaming.spells import (
    compact_spells,
    read_sessions,
    start_activity_spells,
)
from zonelytics.streaming.trip_reports import (
    start_borough_demand,
    start_daily_metrics,
    start_quality_alerts,
)
from zonelytics.streaming.venue_counts import start_zone_venue_counts

RUN_DATE_KWARGS = {"run_date": REPORT_DATE}

# Each job with the dataset that it streams, the static ones, its other arguments and its expected table.
JOBS = {
    start_daily_metrics: (
        "yellow_trips",
        [],
        RUN_DATE_KWARGS,
        sql.STREAM_DAILY_METRICS_SQL,
    ),
    start_borough_demand: (
        "yellow_trips",
        ["taxi_zones"],
        RUN_DATE_KWARGS,
        sql.STREAM_BOROUGH_DEMAND_WINDOWS_SQL,
    ),
    start_quality_alerts: ("yellow_trips", [], {}, sql.STREAM_QUALITY_ALERTS_SQL),
    start_activity_spells: (
        "yellow_trips",
        [],
        RUN_DATE_KWARGS,
        sql.STREAM_ZONE_ACTIVITY_SPELLS_SQL,
    ),
    start_zone_venue_counts: (
        "place_updates",
        ["places", "taxi_zones"],
        {},
        sql.STREAM_ZONE_VENUE_COUNTS_SQL,
    ),
    start_question_hits: (
        "zone_questions",
        ["zone_documents"],
        {},
        sql.STREAM_QUESTION_HITS_SQL,
    ),
}


def write_input_splits(data_dir, dataset, inbox, *parts):
    """Deliver some thirds of a dataset, whose rows are dealt out at random."""
    rows = pq.read_table(f"{data_dir}/{dataset}.parquet").to_pylist()
    random.Random(8).shuffle(rows)
    for part in parts:
        write_file(inbox / f"{part}.parquet", dataset, rows[part::3])


def read_input_stream(spark, inbox, dataset):
    inbox.mkdir(exist_ok=True)
    return stream_files(spark, str(inbox), DATASETS[dataset], files_per_batch=1)


@pytest.mark.parametrize("start", JOBS, ids=lambda start: start.__name__)
def test_stream_survives_a_stop_between_writing_and_committing(
    spark, odd_dir, tmp_path, monkeypatch, start
):
    dataset, static, options, expected = JOBS[start]
    inbox = tmp_path / "inbox"
    sink = PartitionedTable if start is start_activity_spells else Table
    write = sink.replace

    def run():
        lookups = (read_dataset(spark, odd_dir, name) for name in static)
        return start(
            read_input_stream(spark, inbox, dataset),
            *lookups,
            str(tmp_path / "out"),
            **options,
        ).finish()

    def write_then_stop(*args, **kwargs):
        write(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    run().collect()
    write_input_splits(odd_dir, dataset, inbox, 0)
    run()
    write_input_splits(odd_dir, dataset, inbox, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(sink, "replace", write_then_stop)
        run()
    assert_matches_sql(run(), odd_dir, expected)


def test_dedup_carries_on_after_a_failed_batch(spark, odd_dir, tmp_path):
    inbox = tmp_path / "inbox"

    def run():
        return start_trip_dedup(
            read_input_stream(spark, inbox, "yellow_trips"),
            str(tmp_path / "out"),
            REPORT_DATE,
        ).finish()

    assert run().count() == 0
    write_input_splits(odd_dir, "yellow_trips", inbox, 0)
    run()
    # This file is corrupted on purpose, and repaired below.
    (inbox / "1.parquet").write_text("not a Parquet file at all")
    with pytest.raises(StreamingQueryException):
        run()
    write_input_splits(odd_dir, "yellow_trips", inbox, 1, 2)
    assert_matches_sql(run(), odd_dir, sql.STREAM_TRIP_DEDUP_SQL)


def test_ingest_carries_on_after_a_failed_and_a_replayed_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    table = RawTripTable(spark, str(tmp_path / "raw"))
    append = RawTripTable.append

    def run():
        return start_trip_ingest(
            table, str(inbox), str(tmp_path / "out"), REPORT_DATE, files_per_batch=1
        ).finish()

    def append_then_stop(*args):
        append(*args)
        raise RuntimeError("stopped on purpose")

    write_input_splits(odd_dir, "yellow_trips", inbox, 0)
    stored = run().count()
    # This file is corrupted on purpose, and repaired below.
    (inbox / "1.parquet").write_text("not a Parquet file at all")
    with pytest.raises(StreamingQueryException):
        run()
    assert table.read().count() == stored
    write_input_splits(odd_dir, "yellow_trips", inbox, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(RawTripTable, "append", append_then_stop)
        run()
    totals = F.count("*").alias("raw_rows"), exact_sum("total_amount").alias(
        "total_amount"
    )
    assert_matches_sql(
        run().groupBy("source_month", "pickup_day").agg(*totals),
        odd_dir,
        sql.STREAM_TRIP_INGEST_SQL,
    )
    assert list((tmp_path / "raw").glob("*/*/pickup_day=2026-03-10"))


def test_drifted_files_stream_into_the_loaded_table_and_expire_with_it(spark, tmp_path):
    inbox = tmp_path / "in box"
    table = RawTripTable(spark, str(tmp_path / "raw"))
    table.store({"2026-02": make_df(spark, "yellow_trips", [trip("2026-02-01 10:00")])})
    write_file(inbox / "0.parquet", "yellow_trips", [trip()])
    drifted = make_arrow_table(
        "yellow_trips", [trip(), trip("2026-04-01 10:00")]
    ).drop_columns(["passenger_count"])
    pq.write_table(
        drifted.append_column("Passenger_Count", pa.array([2.0, 3.0])),
        inbox / "1.parquet",
    )
    assert (
        start_trip_ingest(table, str(inbox), str(tmp_path / "out"), REPORT_DATE)
        .finish()
        .count()
        == 4
    )
    assert table.expire(date(2026, 4, 1)) == Expired(rows=3, days=2)
    assert collect_sorted_tuples(
        table.read().select("source_month", "passenger_count")
    ) == [("2026-04", 3)]


def test_a_batch_reads_none_of_the_history_of_twenty_batches(spark, tmp_path):
    out = tmp_path / "out"
    static = make_df(spark, "places", map(place, map(str, range(500)))), make_df(
        spark, "taxi_zones", [zone(1)]
    )

    def run(days):
        for day in days:
            write_file(
                tmp_path / "trips" / f"{day}.parquet",
                "yellow_trips",
                [trip(f"2026-03-{day:02} 10:00")] * 2,
            )
            write_file(
                tmp_path / "news" / f"{day}.parquet",
                "place_updates",
                [update(day, "2026-08-09", f"new{day}")],
            )
        trips = read_input_stream(spark, tmp_path / "trips", "yellow_trips")
        updates = read_input_stream(spark, tmp_path / "news", "place_updates")
        with setting(spark, "spark.sql.shuffle.partitions", 1):
            jobs = [
                start_trip_dedup(trips, str(out / "dedup"), REPORT_DATE),
                start_activity_spells(trips, str(out / "spells"), REPORT_DATE),
                start_zone_venue_counts(updates, *static, str(out / "counts")),
            ]
        for job in jobs:
            job.query.awaitTermination()
        return jobs

    run(range(1, 21))
    # All that is stored, but for the one row of counts, is corrupted on purpose: reading it would fail.
    history = {
        path: path.read_bytes()
        for path in out.rglob("*.parquet")
        if "counts/table" not in str(path)
    }
    for path in history:
        path.write_text("not a Parquet file at all")
    dedup, spells, counts = run([21])
    for path, content in history.items():
        path.write_bytes(content)
    assert (
        dedup.read().count(),
        spells.read().count(),
        collect_sorted_tuples(counts.read()),
    ) == (21, 21, [(1, 521, 0, "low")])
    assert [
        job.query.lastProgress.stateOperators[0].numRowsUpdated
        for job in (dedup, counts)
    ] == [1, 1]


def test_compacted_spells_are_still_bridged_and_their_batches_are_not_read_again(
    spark, tmp_path
):
    inbox, out = tmp_path / "inbox", tmp_path / "out"

    def deliver(*pickups):
        for pickup in pickups:
            write_file(
                inbox / f"{at(pickup):%H%M}.parquet", "yellow_trips", [trip(pickup)]
            )
        return collect_sorted_tuples(
            start_activity_spells(
                read_input_stream(spark, inbox, "yellow_trips"), str(out), REPORT_DATE
            ).finish()
        )

    assert compact_spells(spark, str(out)) == 0
    apart = deliver("2026-03-10 23:30", "2026-03-11 00:30")
    assert [compact_spells(spark, str(out)) for _ in range(2)] == [2, 0]
    # The compacted batches are corrupted on purpose: reading them would fail.
    for path in (out / "table").rglob("*.parquet"):
        path.write_text("not a Parquet file at all")
    assert (
        len(apart) == 2
        and collect_sorted_tuples(read_sessions(spark, str(out))) == apart
    )
    bridged = [(1, at("2026-03-10 23:30"), at("2026-03-11 00:30"), 3, 30.0)]
    assert deliver("2026-03-11 00:00") == bridged
    assert (
        compact_spells(spark, str(out)) == 1
        and collect_sorted_tuples(read_sessions(spark, str(out))) == bridged
    )


def test_a_late_pickup_bridges_two_spells_while_the_job_runs(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = start_activity_spells(
        read_input_stream(spark, inbox, "yellow_trips"),
        str(tmp_path / "out"),
        REPORT_DATE,
        "1 second",
    )

    def spells_after(*pickups):
        make_df(spark, "yellow_trips", map(trip, pickups)).coalesce(1).write.mode(
            "append"
        ).parquet(str(inbox))
        job.query.processAllAvailable()
        return collect_sorted_tuples(job.read())

    try:
        assert (
            len(
                spells_after(
                    "2026-03-10 23:30", "2026-03-11 00:30", "2026-03-11 01:00:00.000001"
                )
            )
            == 3
        )
        bridged, _ = spells_after("2026-03-11 00:00")
    finally:
        job.query.stop()
    assert bridged == (1, at("2026-03-10 23:30"), at("2026-03-11 00:30"), 3, 30.0)
