"""Input dataset readers. Each dataset is a `<name>.parquet` file or directory under the data directory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from zonelytics.sources import files
from zonelytics.sources.schemas import DATASETS, ColumnTypes, conform_to_schema, to_ddl


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named dataset with its declared schema."""
    return spark.read.schema(to_ddl(DATASETS[name])).parquet(
        dataset_path(data_dir, name)
    )


def read_conformed(
    spark: SparkSession, paths: Sequence[str], schema: ColumnTypes
) -> DataFrame:
    """Read Parquet files or directories, conform them to `schema` and add each row's `file_path`.

    Setting the schema on the reader would fail on type drift and silently fill missing columns with nulls.
    Instead, files are grouped by physical schema, and each group is cast or raises `MissingColumnsError`.
    """
    input_files = sorted(
        map(unquote, spark.read.schema(to_ddl(schema)).parquet(*paths).inputFiles())
    )
    paths_by_schema: dict[str, list[str]] = {}
    for path, file_schema in zip(
        input_files, files.read_parquet_schemas(spark, input_files)
    ):
        paths_by_schema.setdefault(file_schema, []).append(path)
    output_schema = {**schema, "file_path": "string"}
    scans = (
        spark.read.parquet(*group).select("*", "_metadata.file_path")
        for group in paths_by_schema.values()
    )
    dfs = [conform_to_schema(scan, output_schema) for scan in scans]
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else create_local_dataframe(spark, [], to_ddl(output_schema))
    )


def entry_name(spark: SparkSession, folder: str) -> Column:
    """Extract the first path component below `folder` from each row's `file_path`."""
    return F.split("file_path", "/+")[
        len(re.split("/+", files.qualify_path(spark, folder)))
    ]


def stream_files(
    spark: SparkSession,
    path: str,
    schema: ColumnTypes,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    return _load_file_stream(
        spark.readStream.format("parquet").schema(to_ddl(schema)), path, files_per_batch
    )


def stream_paths(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each file that lands in a directory, without opening the files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _load_file_stream(
        spark.readStream.format("binaryFile").schema(schema), path, files_per_batch
    ).select("path")


def _load_file_stream(
    reader: DataStreamReader, path: str, files_per_batch: int | None
) -> DataFrame:
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal file path but accepts a glob pattern that matches it.
    return reader.load(re.sub(r"([^/]+)/*$", r"{\1}", path))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named dataset as a file stream."""
    return stream_files(spark, dataset_path(data_dir, name), DATASETS[name])


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, as a local relation that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
