"""Row-level trip streams: raw table ingestion and deduplication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.amounts import exact_sum
from zonelytics.functions.clock import month_start
from zonelytics.ingest.raw_trips import RawTripTable, is_retained
from zonelytics.models.staging import is_clean_trip
from zonelytics.periods import REPORT_DATE, reporting_window, retention_cutoff
from zonelytics.sources.datasets import (
    dataset_path,
    read_conformed,
    stream_dataset,
    stream_paths,
)
from zonelytics.sources.schemas import (
    TRIP_COLUMNS_WITH_SOURCE_MONTH,
    TRIP_COLUMNS,
    to_ddl,
)
from zonelytics.sources.scratch import new_scratch_path
from zonelytics.streaming.sinks import StreamJob, start


def start_trip_ingest(
    table: RawTripTable,
    input_dir: str,
    output_dir: str,
    run_date: date,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Append trips within the retention period from new files to the raw table.

    The stream contains file paths so that each file can be conformed to the declared schema as in a batch
    load, regardless of schema drift. The table tracks batches by name, which makes replays idempotent.
    """

    def append_batch(paths_df: DataFrame, batch_id: int) -> None:
        trips = read_conformed(
            table.spark,
            [row.path for row in paths_df.collect()],
            TRIP_COLUMNS_WITH_SOURCE_MONTH,
        )
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        table.append(
            trips.filter(is_retained(retention_cutoff(run_date))),
            f"{query_id}-{batch_id}",
        )

    writer = stream_paths(
        table.spark, input_dir, files_per_batch
    ).writeStream.foreachBatch(append_batch)
    return StreamJob(start(writer, output_dir, interval), table.read)


def start_trip_dedup(
    raw: DataFrame, output_dir: str, run_date: date, interval: str | None = None
) -> StreamJob:
    """Append the first occurrence of each clean trip, dropping duplicates however late they arrive.

    Trips in the reporting window are kept in the state store, so each batch only looks up its own rows.
    """
    table_path = f"{output_dir}/table"
    writer = (
        raw.filter(is_clean_trip(reporting_window(run_date)))
        .select(*TRIP_COLUMNS)
        .dropDuplicates()
        .withColumn("pickup_month", month_start("tpep_pickup_datetime"))
        .writeStream.format("parquet")
        .partitionBy("pickup_month")
        .option("path", table_path)
    )
    reader = raw.sparkSession.read.schema(to_ddl(TRIP_COLUMNS))
    return StreamJob(
        start(writer, output_dir, interval),
        lambda: reader.parquet(table_path).select(*TRIP_COLUMNS),
    )


def stream_trip_ingest(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Stream trips into a raw table and return row counts and revenue by source month and pickup day."""
    output_dir = new_scratch_path(spark, "trip_ingest")
    table = RawTripTable(spark, f"{output_dir}/table")
    ingested_trips = start_trip_ingest(
        table, dataset_path(data_dir, "yellow_trips"), output_dir, run_date
    ).finish()
    return ingested_trips.groupBy("source_month", "pickup_day").agg(
        F.count("*").alias("raw_rows"), exact_sum("total_amount").alias("total_amount")
    )


def stream_trip_dedup(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Run the deduplication stream and return the distinct clean trips."""
    raw = stream_dataset(spark, data_dir, "yellow_trips")
    return start_trip_dedup(
        raw, new_scratch_path(spark, "trip_dedup"), run_date
    ).finish()
