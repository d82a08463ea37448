from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    BAR,
    make_df,
    place,
    collect_records,
    count_input_rows,
    trip,
    collect_sorted_tuples,
    update,
    write_datasets,
    write_file,
    zone,
)
from zonelytics.ingest.raw_trips import RawTripTable
from zonelytics.models.incremental import update_daily_mart
from zonelytics.models.profiles import compose_profiles, build_profile_facts
from zonelytics.models.staging import clean_trips
from zonelytics.models.trip_marts import summarize_days, summarize_pickup_zones
from zonelytics.models.venue_marts import VENUE_COUNT_COLUMNS
from zonelytics.periods import REPORT_DATE, reporting_window
from zonelytics.plans.build import BuildError, RawSources, build_all, build_gated
from zonelytics.plans.catalogue import model_catalogue
from zonelytics.plans.refresh import refresh
from zonelytics.plans.venue_refresh import refresh_venues
from zonelytics.retrieval.stores import DocumentStore
from zonelytics.sources.datasets import create_local_dataframe
from zonelytics.sources.tables import Table

WINDOW = reporting_window(REPORT_DATE)


@pytest.fixture
def sources(spark):
    return RawSources(
        make_df(spark, "yellow_trips", [trip(), trip("2026-03-11 23:00")]),
        make_df(spark, "places", [place("a", labels=[BAR])]),
        make_df(spark, "taxi_zones", [zone(1)]),
    )


def make_staged_trips(spark, trips):
    return clean_trips(make_df(spark, "yellow_trips", trips), WINDOW)


def make_venue_mart(spark, *rows):
    schema = ", ".join(
        [
            "zone_id bigint, zone_name string, borough string",
            *(f"{name} bigint" for name in VENUE_COUNT_COLUMNS),
        ]
    )
    return create_local_dataframe(spark, rows, schema)


def get_models_with_status(build, status):
    return {model.name for model in build.models if build.status(model.name) == status}


def test_zone_stats_use_ratio_of_sums_and_count_late_night_trips(spark):
    trips = [
        trip(f"2026-03-10 {hour:02}:30", fare_amount=0.0)
        for hour in (21, 22, 23, 0, 4, 5)
    ]
    trips += [
        trip(pulocationid=2, fare_amount=1.0, tip_amount=-0.49),
        trip(pulocationid=2, fare_amount=3.0, tip_amount=None),
    ]
    trips += [trip(pulocationid=None, tip_amount=None)]
    assert collect_sorted_tuples(
        summarize_pickup_zones(make_staged_trips(spark, trips))
    ) == [
        (None, 1, 10.0, None, 2.0, 0),
        (1, 6, 0.0, None, 2.0, 4),
        (2, 2, 2.0, -12.3, 2.0, 0),
    ]


def test_tag_thresholds_are_inclusive(spark):
    venue_counts_df = make_venue_mart(
        spark,
        (1, "A", "N", 999, 799, 49, 399, 0, 39, 149),
        (2, "B", "N", 999, 800, 150, 400, 0, 40, 150),
        (3, "C", "N", 999, 149, 149, 0, 0, 0, 0),
    )
    facts_df = build_profile_facts(
        venue_counts_df, summarize_pickup_zones(make_staged_trips(spark, []))
    )
    assert [
        tags for _, tags in collect_sorted_tuples(facts_df.select("zone_id", "tags"))
    ] == [
        "",
        "one of the city's busiest nightlife and bar districts, a major office and business district, "
        "a tourist and hotel hub, rich in arts and entertainment, a dining destination",
        "an active nightlife scene",
    ]


def test_profile_renders_nulls_as_unknown_and_formats_numbers(spark):
    stats_df = summarize_pickup_zones(
        make_staged_trips(
            spark,
            [trip("2026-03-10 23:00", tip_amount=None, trip_distance=2.25)] * 1200,
        )
    )
    [(_, _, _, document)] = collect_sorted_tuples(
        compose_profiles(
            make_venue_mart(spark, (1, "Alder", None, 1500, 60, 50, 3, 4, 5, 6)),
            stats_df,
        )
    )
    assert document == (
        "Alder is a taxi zone in unknown. It has 1500 venues: 50 bars, 60 dining spots, 3 offices, 4 retail stores, "
        "5 hotels or lodging, and 6 arts and entertainment venues. It is known as an active nightlife scene. "
        "Over the last year it saw 1,200 taxi pickups (1,200 late-night), with an average fare of $10.0, "
        "average tip of unknown%, and average trip distance of 2.25 miles."
    )


def test_incremental_update_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    unchanged = [
        trip("2025-09-05 10:00"),
        trip("2026-01-05 10:00"),
        trip("2026-03-02 10:00"),
        trip("2026-09-05 10:00"),
    ]
    deleted = [trip("2026-03-01 10:00")]
    inserted = [trip("2026-03-02 11:00")]
    mart = Table(spark, str(tmp_path / "mart"))
    new_window = reporting_window(date(2026, 10, 3))
    mart.replace(summarize_days(make_staged_trips(spark, unchanged + deleted)))
    raw_table = RawTripTable(spark, str(tmp_path / "raw"))
    raw_table.store({"2026-09": make_df(spark, "yellow_trips", unchanged + inserted)})
    changed_df = make_df(spark, "yellow_trips", deleted + inserted)
    for expected in (
        ["deleted", "unchanged", "deleted", "updated", "inserted"],
        ["unchanged"] * 3,
    ):
        assert [
            row[-1]
            for row in collect_sorted_tuples(
                update_daily_mart(
                    mart, raw_table.read(), changed_df, WINDOW, new_window
                )
            )
        ] == expected
        assert collect_sorted_tuples(mart.read()) == collect_sorted_tuples(
            summarize_days(clean_trips(raw_table.read(), new_window))
        )


def test_built_models_can_be_queried_by_name(spark, tmp_path, sources):
    build_all(sources, str(tmp_path), REPORT_DATE).raise_on_error()
    join_sql = "stage_trips JOIN zone_venue_counts ON pickup_zone_id = zone_id"
    assert collect_sorted_tuples(
        spark.sql(
            f"SELECT zone_name, bar_venues, count(*) FROM {join_sql} GROUP BY 1, 2"
        )
    ) == [("Alder", 1, 2)]
    spine_stats_df = spark.sql(
        "SELECT min(date_day), max(date_day), count(*) FROM date_spine"
    )
    assert collect_sorted_tuples(spine_stats_df) == [
        (date(2024, 1, 1), date(2027, 12, 31), 1461)
    ]


def test_failed_model_preserves_table_and_skips_only_downstream_models(
    spark, tmp_path, sources
):
    build_gated(sources, str(tmp_path), REPORT_DATE)
    failing_df = sources.raw_venues.withColumn(
        "latitude", F.raise_error(F.lit("broken on purpose")).cast("double")
    )
    build = build_gated(
        replace(sources, raw_venues=failing_df), str(tmp_path), REPORT_DATE
    )
    assert (
        get_models_with_status(build, "failed"),
        get_models_with_status(build, "skipped"),
    ) == ({"zone_venue_counts"}, {"zone_profiles"})
    for name in ("zone_venue_counts", "zone_profiles"):
        assert Table(spark, str(tmp_path / name)).read().count() == 1
    with pytest.raises(BuildError, match="zone_venue_counts"):
        build.raise_on_error()


def test_failed_raw_test_skips_downstream_models_until_data_is_fixed(
    spark, tmp_path, sources
):
    invalid_sources = replace(
        sources, raw_trips=make_df(spark, "yellow_trips", [trip(total_amount=None)])
    )
    downstream = {
        "stage_trips",
        "daily_trip_metrics",
        "zone_trip_stats",
        "zone_profiles",
    }
    assert (
        get_models_with_status(
            build_gated(invalid_sources, str(tmp_path), REPORT_DATE), "skipped"
        )
        == downstream
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "zone_venue_counts",
        "date_spine",
    }

    rebuild = build_gated(sources, str(tmp_path), REPORT_DATE)
    assert (
        len(get_models_with_status(rebuild, "built")),
        len(rebuild.test_results),
    ) == (8, 9)
    build_gated(invalid_sources, str(tmp_path), REPORT_DATE)
    assert Table(spark, str(tmp_path / "daily_trip_metrics")).read().count() == 2


def test_refresh_records_outcome_of_each_run(spark, tmp_path, sources):
    landing_dir = tmp_path / "inbox"
    models_dir = tmp_path / "models"
    raw_table = RawTripTable(spark, str(tmp_path / "raw"))

    def run_refresh():
        return collect_sorted_tuples(
            refresh(
                str(landing_dir),
                raw_table,
                sources.raw_venues,
                sources.raw_zones,
                str(models_dir),
                REPORT_DATE,
            ).summary()
        )

    with pytest.raises(FileNotFoundError):
        run_refresh()
    assert [path.name for path in models_dir.iterdir()] == ["runs"]
    write_file(landing_dir / "2026-03.parquet", "yellow_trips", [trip()])
    assert run_refresh() == [(date(2026, 3, 10), 1, 2.0, 10.0, 13.0, 1, 0)]
    write_file(landing_dir / "2026-04.parquet", "yellow_trips", [trip(None), trip()])
    assert run_refresh() == [(date(2026, 3, 10), 2, 2.0, 10.0, 26.0, 3, 2)]

    runs = spark.read.parquet(str(models_dir / "runs")).orderBy("ended_at").collect()
    assert [(run.outcome, run.last_stage) for run in runs] == [
        ("failed", "load"),
        ("succeeded", "test"),
        ("failed", "test"),
    ]
    assert runs[-1].problems == ["raw.pickup_not_null", "raw.dropoff_not_null"]


def test_refresh_counts_and_tests_raw_trips_in_one_pass(spark, tmp_path, sources):
    landing_dir = tmp_path / "inbox"
    raw_table = RawTripTable(spark, str(tmp_path / "raw"))
    trip_count = 5000
    write_file(landing_dir / "2026-03.parquet", "yellow_trips", [trip()] * trip_count)

    def run_refresh():
        result = refresh(
            str(landing_dir),
            raw_table,
            sources.raw_venues,
            sources.raw_zones,
            f"{tmp_path}/models",
            REPORT_DATE,
        )
        assert (result.load.table_rows, len(result.test_results)) == (trip_count, 9)

    # Expect four scans: one for the load, one for each of the two trip marts, and one for the data tests.
    assert count_input_rows(spark, run_refresh) // trip_count == 4


def test_refresh_without_source_files_reports_zero_rows(spark, tmp_path, sources):
    raw_table = RawTripTable(spark, str(tmp_path / "raw"))
    refresh_result = refresh(
        str(tmp_path),
        raw_table,
        sources.raw_venues,
        sources.raw_zones,
        f"{tmp_path}/models",
        REPORT_DATE,
    )
    assert (
        refresh_result.load.table_rows,
        collect_sorted_tuples(refresh_result.summary()),
    ) == (0, [])
    assert [result.status for result in refresh_result.test_results] == ["pass"] * 9


def test_catalogue_describes_every_column_with_tests_and_null_counts(spark, tmp_path):
    trips = [trip(), trip(tip_amount=None)]
    input_dir = write_datasets(
        tmp_path, yellow_trips=trips, places=[place("a")], taxi_zones=[zone(1)]
    )
    entries = {
        (row["model"], row["column_name"]): row
        for row in collect_records(model_catalogue(spark, input_dir))
    }
    assert len(entries) == 11 + 9 + 4 + 5 + 6 + 10 + 1
    assert all(
        row["model_description"] and row["column_description"]
        for row in entries.values()
    )
    assert {key: row["tests"] for key, row in entries.items() if row["tests"]} == {
        ("stage_trips", "pickup_at"): ["not_null"],
        ("stage_trips", "fare_amount"): ["accepted_range"],
        ("stage_trips", "trip_distance"): ["accepted_range"],
        ("daily_trip_metrics", "trip_date"): ["not_null", "unique"],
    }
    tip_entry = entries["stage_trips", "tip_amount"]
    bar_entry = entries["zone_venue_counts", "bar_venues"]
    assert (
        tip_entry["materialized"],
        tip_entry["upstream_models"],
        tip_entry["row_count"],
        tip_entry["null_rows"],
    ) == ("view", [], 2, 1)
    assert (bar_entry["materialized"], bar_entry["upstream_models"]) == (
        "table",
        ["stage_venues", "stage_zones"],
    )
    assert all(row.comment for row in spark.sql("DESCRIBE zone_venue_counts").collect())


def test_venue_refresh_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    write_file(
        tmp_path / "release" / "0.parquet",
        "places",
        [place("a"), place("b", lon=-73.85)],
    )
    zones_df = make_df(
        spark, "taxi_zones", [zone(1), zone(2, "Birch", box=(-73.9, 40.7, -73.8, 40.8))]
    )
    stats_df = summarize_pickup_zones(
        clean_trips(make_df(spark, "yellow_trips", [trip()]), WINDOW)
    )
    store = DocumentStore(Table(spark, f"{tmp_path}/store"), "zone_id")
    venue_table = Table(spark, f"{tmp_path}/venues")
    changes = [
        update(1, "2026-08-09", "b", is_deleted=True),
        update(2, "2026-08-09", "c", labels=[BAR]),
    ]
    changes = make_df(spark, "place_updates", changes)

    def run_refresh(store, updates=None):
        release_dir, extract_dir, models_dir = (
            f"{tmp_path}/{name}" for name in ("release", "city", "models")
        )
        result = refresh_venues(
            release_dir,
            extract_dir,
            venue_table,
            zones_df,
            stats_df,
            models_dir,
            store,
            updates,
        )
        return result.profiles, collect_sorted_tuples(result.zones.drop("document"))

    assert run_refresh(store) == (2, [(1, "inserted", 1, 0), (2, "inserted", 1, 0)])
    initial_documents = collect_sorted_tuples(store.searchable())
    with pytest.raises(Exception, match="stopped on purpose"):
        run_refresh(
            replace(
                store,
                encode=lambda _: F.raise_error("stopped on purpose").cast(
                    "array<float>"
                ),
            ),
            changes,
        )
    assert collect_sorted_tuples(store.searchable()) == initial_documents
    assert run_refresh(store, changes) == (
        1,
        [(1, "changed", 2, 1), (2, "stale", 0, 0)],
    )
    assert run_refresh(store, changes) == (
        1,
        [(1, "unchanged", 2, 1), (2, "stale", 0, 0)],
    )
    assert collect_sorted_tuples(store.searchable())[1] == initial_documents[1]
    assert (
        Table(spark, f"{tmp_path}/models/zone_venue_counts")
        .read()
        .schema["bar_venues"]
        .metadata["comment"]
    )


@pytest.fixture
def monthly_run(spark, tmp_path):
    zones_df = make_df(
        spark, "taxi_zones", [zone(1, box=(-73.951, 40.749, -73.949, 40.751))]
    )
    stats_df = summarize_pickup_zones(
        clean_trips(make_df(spark, "yellow_trips", [trip()]), WINDOW)
    )
    store = DocumentStore(Table(spark, f"{tmp_path}/store"), "zone_id")
    venue_table = Table(spark, f"{tmp_path}/venues")
    release_dir, extract_dir, models_dir = (
        f"{tmp_path}/{name}" for name in ("release", "city", "models")
    )
    return lambda updates=None: refresh_venues(
        release_dir,
        extract_dir,
        venue_table,
        zones_df,
        stats_df,
        models_dir,
        store,
        updates,
    )


def test_venue_refresh_scans_once_per_output_table_and_counts_venues_once(
    spark, tmp_path, monthly_run
):
    places = [place("a"), place("b"), place("nameless", name=None), place(None)] * 250
    write_file(tmp_path / "release" / "0.parquet", "places", places)
    changes_df = make_df(
        spark, "place_updates", [update(1, "2026-08-09", "b", is_deleted=True)] * 2
    )
    runs = []
    # The first run writes the slices, the extract, the venue table and the mart; the second writes only the last two.
    assert count_input_rows(spark, lambda: runs.append(monthly_run())) < 5.1 * len(
        places
    )
    assert count_input_rows(
        spark, lambda: runs.append(monthly_run(changes_df))
    ) < 3 * len(places)
    assert [(run.venue_rows, run.profiles) for run in runs] == [(1000, 1), (750, 1)]


def test_venue_refresh_without_city_places_reports_no_venues_or_profiles(
    tmp_path, monthly_run
):
    write_file(tmp_path / "release" / "0.parquet", "places", [place("far", 0.0, 0.0)])
    result = monthly_run()
    assert (
        result.venue_rows,
        result.profiles,
        collect_sorted_tuples(result.zones),
    ) == (0, 0, [])
