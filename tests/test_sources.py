from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from zonelytics.sources.files import ForeignFolderError
from zonelytics.sources.schemas import MissingColumnsError, conform_to_schema
from zonelytics.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)
from zonelytics.sources.tables import MissingTableError, PartitionedTable, Table


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 90, "broken on purpose").isNull()
    )


def test_table_can_be_overwritten_from_itself_without_accumulating_directories(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "with space"))
    table.replace(spark.range(2))
    for _ in range(3):
        table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_tuples(table.read()) == [(30,), (31,)]
    assert sorted(
        path.name for path in (tmp_path / "with space").iterdir() if path.is_dir()
    ) == ["blue", "green"]


def test_failed_overwrite_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for row_count in (1, 2):
        table.replace(spark.range(row_count))
        with pytest.raises(Exception, match="broken on purpose"):
            table.replace(make_failing_df(spark))
        assert table.read().count() == row_count


def test_read_fails_for_missing_table_but_not_empty_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(spark.range(3))
    table.replace(spark.range(0))
    assert (table.read().columns, table.read().count()) == (["id"], 0)


def test_table_versions_are_strictly_increasing(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1), version=9)
    table.replace(spark.range(2))
    assert (table.version(), table.read().count()) == (10, 2)
    with pytest.raises(ValueError, match="already at version 10"):
        table.replace(spark.range(3), version=10)


def test_read_ignores_uncommitted_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "part", "id bigint, part string")
    table.replace("a", spark.range(1))
    table.replace("b", spark.range(2))
    writer_without_marker = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(tmp_path / "part=c"))
    assert collect_sorted_tuples(table.read()) == [(0, "a"), (0, "b"), (1, "b")]
    assert collect_sorted_tuples(table.read(["a", "c", "d"])) == [(0, "a")]


def test_multiple_partitions_are_written_in_one_pass(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), "part", "id bigint, part string"
    )
    table.replace_many(
        ["a", "b", "c"],
        spark.sql("VALUES (1L, 'a'), (2L, 'b'), (3L, 'c') AS t(id, part)"),
    )
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace_many(["a"], make_failing_df(spark).withColumn("part", F.lit("a")))
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b"), (3, "c")]

    table.replace_many(
        ["a", "b", "d", "e"],
        spark.sql("VALUES (4L, 'a'), (5L, 'c'), (6L, 'd') AS t(id, part)"),
    )
    assert collect_sorted_tuples(table.read()) == [(3, "c"), (4, "a"), (6, "d")]
    assert table.values() == ["a", "b", "c", "d", "e"]


def test_unmanaged_files_are_never_overwritten(spark, tmp_path):
    unmanaged_files = [
        tmp_path / dir_name / "keep.txt" for dir_name in ("blue", "part=a")
    ]
    for path in unmanaged_files:
        path.parent.mkdir()
        path.touch()
    df = spark.sql("SELECT 1L AS id, 'a' AS part")
    partitioned_table = PartitionedTable(
        spark, str(tmp_path), "part", "id bigint, part string"
    )
    writes = [
        lambda: Table(spark, str(tmp_path)).replace(df),
        lambda: partitioned_table.replace("a", df),
        lambda: partitioned_table.replace_many(["a"], df),
    ]
    for write in writes:
        with pytest.raises(ForeignFolderError):
            write()
    assert all(path.exists() for path in unmanaged_files)


def test_conform_matches_by_name_and_rejects_missing_columns(spark):
    drifted_df = spark.sql("SELECT 'x' AS extra, 2.0D AS passengers, 1 AS VendorID")
    conformed_df = conform_to_schema(
        drifted_df, {"vendorid": "bigint", "passengers": "bigint"}
    )
    assert (conformed_df.dtypes, collect_sorted_tuples(conformed_df)) == (
        [("vendorid", "bigint"), ("passengers", "bigint")],
        [(1, 2)],
    )
    with pytest.raises(MissingColumnsError, match="fare"):
        conform_to_schema(drifted_df, {"fare": "double"})


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_materialize_uses_reliable_checkpoint_instead_of_executor_storage(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    files_before = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    cached_rdds_before = len(spark._jsc.getPersistentRDDs())
    df = materialize(
        spark.range(10, numPartitions=3).selectExpr(
            "reflect('java.util.UUID', 'randomUUID')"
        )
    )
    assert len(set(checkpoint_dir.glob("*/rdd-*/part-*")) - files_before) == 3
    assert len(spark._jsc.getPersistentRDDs()) <= cached_rdds_before
    assert collect_sorted_tuples(df) == collect_sorted_tuples(df.select("*"))


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(7):
        df = materialize(df.join(df.select("id"), "id"))
    assert len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 20


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(session)
