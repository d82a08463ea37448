"""Helpers for listing paths and writing marker files on Spark's configured file system.

These helpers never delete or move a path: stored data is only modified through Spark's own writers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial

from pyspark.sql import SparkSession

_OWNERSHIP_MARKER = "_ZONELYTICS"
_MAX_CONCURRENT_FOOTER_READS = 8


class ForeignFolderError(FileExistsError):
    """Raised when an output directory contains files that this library didn't write."""


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, excluding those Spark treats as hidden. The directory must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted glob matches relative to `folder`, or an empty list if the directory is missing."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def read_parquet_schemas(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Read each Parquet file's schema from its footer as a string, without running a Spark job."""
    get_java_class = partial(getattr, spark._jvm)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    to_hadoop_path = get_java_class("org.apache.hadoop.fs.Path")
    to_input_file = get_java_class(
        "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath
    open_reader = get_java_class("org.apache.parquet.hadoop.ParquetFileReader").open
    options = (
        get_java_class("org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )

    def read_schema(path: str) -> str:
        with closing(
            open_reader(to_input_file(to_hadoop_path(path), hadoop_conf), options)
        ) as reader:
            return reader.getFileMetaData().getSchema().toString()

    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        return list(pool.map(read_schema, paths))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def claim_output_folder(spark: SparkSession, folder: str) -> None:
    """Mark a directory as owned by this library. It must be new, empty, or already marked.

    This prevents a mistyped output path, such as the source data directory, from being overwritten.
    """
    if glob_paths(spark, folder, _OWNERSHIP_MARKER):
        return
    if glob_paths(spark, folder, "*"):
        raise ForeignFolderError(
            f"{folder} holds files that zonelytics didn't write; choose a new or empty folder"
        )
    touch(spark, f"{folder}/{_OWNERSHIP_MARKER}")
