"""Test helpers for comparing results and building small synthetic inputs."""

import math
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from zonelytics.sources.schemas import DATASETS, to_ddl

BAR = "Dining and Drinking > Bar"
LODGING = "Travel and Transportation > Lodging"


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet datasets in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect the rows as tuples, sorted with nulls first."""
    return _sorted_tuples(df.toArrow())


def _sorted_tuples(table):
    def sort_key(value):
        if isinstance(value, (list, dict)):
            return True, repr(value)
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(
        (tuple(row.values()) for row in table.to_pylist()),
        key=lambda row: tuple(map(sort_key, row)),
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` matches the SQL result's schema and rows, including duplicates, within a float tolerance."""

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
        return a == b

    expected = run_sql(data_dir, sql)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    actual_rows = collect_sorted_tuples(df)
    expected_rows = _sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df):
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_stage_metrics(spark, action):
    """Run an action and return Spark's metrics for each executed stage."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Jobs also list skipped stages, which are evicted from the status store first in a long-running session.
    executed_ids = [
        stage_id
        for stage_id in stage_ids
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks
    ]
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in executed_ids
    ]


def count_input_rows(spark, action):
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def at(text):
    return datetime.fromisoformat(text) if text else None


def trip(pickup="2026-03-10 12:00", minutes=10, **columns):
    """Build a valid trip record with `source_month` set to its pickup month. `columns` overrides the defaults."""
    pickup_time = at(pickup)
    return {
        "source_month": pickup and pickup[:7],
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time
        and pickup_time + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 13.0,
        **columns,
    }


def place(place_id, lon=-73.95, lat=40.75, labels=("Retail",), **columns):
    """Build a record for an open, named place within the city. `columns` overrides the defaults."""
    return {
        "fsq_place_id": place_id,
        "name": f"Place {place_id}",
        "longitude": lon,
        "latitude": lat,
        "fsq_category_labels": labels,
        "source_file": 0,
        **columns,
    }


def update(update_id, changed_at, place_id, is_deleted=False, **columns):
    return place(
        place_id,
        update_id=update_id,
        changed_at=at(changed_at),
        is_deleted=is_deleted,
        **columns,
    )


def make_wkt_ring(west, south, east, north):
    return f"({west} {south}, {east} {south}, {east} {north}, {west} {north}, {west} {south})"


def zone(zone_id, name="Alder", borough="North", box=(-74.0, 40.7, -73.9, 40.8)):
    """Build a rectangular zone record. The default bounding box contains the default `place` coordinates."""
    return {
        "zone_id": zone_id,
        "zone_name": name,
        "borough": borough,
        "zone_geom": box and f"POLYGON({make_wkt_ring(*box)})",
    }


def make_arrow_table(dataset, rows):
    """Build an Arrow table with the dataset's declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(DATASETS[dataset])))
    )


def make_df(spark, dataset, rows):
    return spark.createDataFrame(
        make_arrow_table(dataset, rows), to_ddl(DATASETS[dataset])
    )


def write_file(path, dataset, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(dataset, rows), path)


def write_datasets(data_dir, **datasets):
    """Write every dataset to `data_dir` and return the directory path. Omitted datasets are written empty."""
    for name in DATASETS:
        write_file(data_dir / f"{name}.parquet", name, datasets.get(name, []))
    return str(data_dir)
