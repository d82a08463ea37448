"""Streaming sinks that maintain a table with exactly-once semantics.

Each job stores its `checkpoint` and `table` under one output directory. No job uses a watermark, because
trips can arrive months late and must still be counted. State size is limited by the choice of keys instead.

With an `interval` such as `"5 minutes"`, a job keeps running on that trigger. Without one, it processes
the available data and stops; a restart resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonelytics.operators.merge import upsert
from zonelytics.sources.datasets import create_local_dataframe
from zonelytics.sources.tables import Table


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `output_dir`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_upsert_sink(
    aggregated_df: DataFrame,
    key_cols: Sequence[str],
    output_dir: str,
    interval: str | None,
) -> StreamJob:
    """Upsert the updated rows of a streaming aggregation into a table.

    The rows contain totals rather than deltas, so replaying a batch is idempotent.
    """
    spark = aggregated_df.sparkSession
    table = Table(spark, f"{output_dir}/table")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if not table.exists():
            table.replace(batch_df)
            return
        # Persist the batch: it is used twice, and recomputing it would reload the state store.
        batch_df.persist()
        try:
            table.replace(upsert(table.read(), batch_df, key_cols))
        finally:
            batch_df.unpersist()

    def read_table() -> DataFrame:
        return (
            table.read()
            if table.exists()
            else create_local_dataframe(spark, [], aggregated_df.schema.toDDL())
        )

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(start(writer, output_dir, interval), read_table)


def start_fold_sink(
    stream_df: DataFrame,
    initial_df: DataFrame,
    fold_fn: Callable[[DataFrame, DataFrame], DataFrame],
    output_dir: str,
    interval: str | None,
) -> StreamJob:
    """Overwrite a table with `fold_fn(current_df, batch_df)` on each batch, starting from `initial_df`.

    The table version is the ID of the last applied batch, so a batch replayed after a restart is
    detected and not applied twice.
    """
    table = Table(stream_df.sparkSession, f"{output_dir}/table")

    def read_table() -> DataFrame:
        return table.read() if table.exists() else initial_df

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            table.replace(fold_fn(read_table(), batch_df), version=batch_id)
        else:
            # Stateful operators only commit their state if the batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()

    return StreamJob(
        start(stream_df.writeStream.foreachBatch(apply_batch), output_dir, interval),
        read_table,
    )
