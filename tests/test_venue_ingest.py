import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_df,
    make_arrow_table,
    at,
    place,
    make_wkt_ring,
    count_input_rows,
    collect_sorted_tuples,
    update,
    write_file,
)
from zonelytics.ingest.history import build_venue_versions
from zonelytics.ingest.venues import extract_venues, load_venues, merge_updates
from zonelytics.ingest.zones import load_zones, read_zone_file
from zonelytics.sources.schemas import MissingColumnsError
from zonelytics.sources.tables import Table


def ids(venues):
    return [
        place_id for (place_id,) in collect_sorted_tuples(venues.select("fsq_place_id"))
    ]


def test_extract_keeps_open_places_in_bounding_box_and_preserves_labels(
    spark, tmp_path
):
    included_places = [
        place("a", -74.27, 40.49, None),
        place("b", -73.68, 40.92, []),
        place("c", labels=["x", None, "x"], name=None),
    ]
    excluded_places = [
        place("d", lat=40.9200001),
        place("e", lon=None),
        place("f", date_closed=""),
        place("g", 40.75, -73.95),
    ]
    release_dir = tmp_path / "the release"
    write_file(
        release_dir / "part one.parquet",
        "places",
        included_places[:2] + excluded_places[:1],
    )
    write_file(release_dir / "two" / "nested.parquet", "places", included_places[2:])
    write_file(release_dir / "three.parquet", "places", excluded_places[1:])
    extract_df = extract_venues(spark, f"{release_dir}/", str(tmp_path / "out"))
    assert collect_sorted_tuples(
        extract_df.select("fsq_place_id", "fsq_category_labels")
    ) == [
        ("a", None),
        ("b", []),
        ("c", ["x", None, "x"]),
    ]
    assert len(list((tmp_path / "out" / "slices").glob("slice=*"))) == 2


def test_extract_resumes_without_rereading_files_or_duplicating_rows(spark, tmp_path):
    release_dir = tmp_path / "release"
    output_dir = tmp_path / "out"
    write_file(release_dir / "0.parquet", "places", [place("a")])
    write_file(release_dir / "1.parquet", "places", [place("far", 0.0, 0.0)])
    # Use corrupt files first to fail the run, then to verify that processed files are not read again.
    (release_dir / "2.parquet").write_text("not a Parquet file at all")
    with pytest.raises(Exception, match="2.parquet"):
        extract_venues(spark, str(release_dir), str(output_dir), files_per_job=2)
    for processed_file in ("0.parquet", "1.parquet"):
        (release_dir / processed_file).write_text("not a Parquet file at all")
    write_file(
        output_dir / "slices" / "slice=2.parquet" / "half-written.parquet",
        "places",
        [place("b")],
    )
    write_file(release_dir / "2.parquet", "places", [place("b"), place("c")])
    for _ in range(2):
        assert ids(
            extract_venues(spark, str(release_dir), str(output_dir), files_per_job=2)
        ) == ["a", "b", "c"]


def test_completed_extract_is_not_rebuilt(spark, tmp_path):
    release_dir = tmp_path / "release"
    output_dir = tmp_path / "out"
    write_file(
        release_dir / "0.parquet",
        "places",
        [place("a"), place("b", name=None), place(None)] * 100,
    )
    initial_df = extract_venues(spark, str(release_dir), str(output_dir))
    assert (
        count_input_rows(
            spark, lambda: extract_venues(spark, str(release_dir), str(output_dir))
        )
        < 100
    )
    rerun_df = extract_venues(spark, str(release_dir), str(output_dir))
    assert Table(spark, str(output_dir / "extract")).version() == 0
    assert rerun_df.schema == initial_df.schema
    assert ids(rerun_df) == [None] * 100 + ["a"] * 100 + ["b"] * 100


def test_extract_recovers_from_failure_between_writing_and_combining_slices(
    spark, tmp_path, monkeypatch
):
    def fail_replace(*_):
        raise RuntimeError("stopped on purpose")

    release_dir = tmp_path / "release"
    output_dir = tmp_path / "out"
    for new_id, expected_ids in (("a", ["a"]), ("b", ["a", "b"])):
        write_file(release_dir / f"{new_id}.parquet", "places", [place(new_id)])
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped on purpose"
        ):
            patch.setattr(Table, "replace", fail_replace)
            extract_venues(spark, str(release_dir), str(output_dir))
        assert (
            ids(extract_venues(spark, str(release_dir), str(output_dir)))
            == expected_ids
        )


def test_extract_raises_without_files_and_is_empty_without_city_places(spark, tmp_path):
    release_dir = tmp_path / "release"
    release_dir.mkdir()
    with pytest.raises(FileNotFoundError):
        extract_venues(spark, str(release_dir), str(tmp_path / "out"))
    write_file(release_dir / "0.parquet", "places", [place("far", 0.0, 0.0)])
    assert ids(extract_venues(spark, str(release_dir), str(tmp_path / "out"))) == []


def test_snapshot_replacement_is_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path / "venues"))
    table.replace(make_df(spark, "places", [place("outdated")]))
    write_file(tmp_path / "extract" / "a.parquet", "places", [place("a"), place("b")])
    assert [load_venues(str(tmp_path / "extract"), table) for _ in range(2)] == [2, 2]
    # Write a corrupt file to fail the load.
    (tmp_path / "extract" / "b.parquet").write_text("not a Parquet file at all")
    with pytest.raises(Exception, match="b.parquet"):
        load_venues(str(tmp_path / "extract"), table)
    assert ids(table.read()) == ["a", "b"]


def test_merge_applies_latest_update_regardless_of_arrival_order(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(
        make_df(
            spark,
            "places",
            map(place, ["untouched", "revived", "tied", "moved", "renamed"]),
        )
    )
    updates = [
        update(1, "2026-08-09", "revived"),
        update(2, "2026-08-08", "revived", is_deleted=True),
        update(3, "2026-08-08", "tied"),
        update(4, "2026-08-08", "tied", is_deleted=True),
        update(5, "2026-08-08", "moved", lat=None),
        update(6, "2026-08-08", "renamed", name=None),
        update(7, "2026-08-08", "new"),
        update(8, "2026-08-08", "never seen", is_deleted=True),
    ]
    for change_log in (updates, updates[::-1] * 2):
        merged_df = merge_updates(table, make_df(spark, "place_updates", change_log))
        assert collect_sorted_tuples(
            merged_df.select("fsq_place_id", "name", "origin")
        ) == [
            ("new", "Place new", "update"),
            ("renamed", None, "update"),
            ("revived", "Place revived", "update"),
            ("untouched", "Place untouched", "release"),
        ]


def test_zones_load_from_csv(spark, tmp_path):
    path = tmp_path / "zones.csv"
    polygon_wkt = f"POLYGON({make_wkt_ring(0, 0, 4, 3)}, {make_wkt_ring(1, 1, 2, 2)})"
    path.write_text(
        f'zone_geom,ZONE_ID,zone_name,borough\n"{polygon_wkt}",7,"The ""Yard"", East",North\n,8,Unmapped,\n'
    )
    table = Table(spark, str(tmp_path / "zones"))
    assert collect_sorted_tuples(
        load_zones(read_zone_file(spark, str(path)), table)
    ) == [
        (7, 1, 0, 1, 1, 10, 0, 4, 0, 3),
        (8, 1, 1, 0, 0, 0, None, None, None, None),
    ]
    assert collect_sorted_tuples(table.read().drop("zone_geom")) == [
        (7, 'The "Yard", East', "North"),
        (8, "Unmapped", None),
    ]


def test_extract_raises_on_missing_required_column(spark, tmp_path):
    write_file(tmp_path / "release" / "0.parquet", "places", [place("a")])
    pq.write_table(
        make_arrow_table("places", [place("b")]).drop_columns(["date_closed"]),
        tmp_path / "release" / "1.parquet",
    )
    with pytest.raises(MissingColumnsError, match="date_closed"):
        extract_venues(spark, str(tmp_path / "release"), str(tmp_path / "out"))


def test_history_records_validity_interval_and_end_reason_per_version(spark):
    change_log = [
        update(1, "2026-08-05", "a", address="New Street 1"),
        update(3, "2026-08-06", "a", name="Renamed"),
        update(2, "2026-08-06", "a", is_deleted=True),
        update(4, "2026-08-07", "a", date_closed=""),
        update(5, "2026-08-08", "a", is_deleted=True),
        update(6, "2026-08-09", "a", name="Renamed"),
        update(7, "2026-08-10", "a", lon=None),
        update(8, "2026-08-11", "new"),
    ]
    versions = build_venue_versions(
        make_df(spark, "places", [place("a")]),
        make_df(spark, "place_updates", change_log[::-1] * 2),
    )
    assert collect_sorted_tuples(
        versions.drop("latitude", "longitude", "fsq_category_labels")
    ) == [
        ("a", 1, "Place a", None, at("2026-08-06"), "changed"),
        ("a", 2, "Renamed", at("2026-08-06"), at("2026-08-07"), "closed"),
        ("a", 3, "Renamed", at("2026-08-09"), at("2026-08-10"), "left_city"),
        ("new", 1, "Place new", at("2026-08-11"), None, None),
    ]
