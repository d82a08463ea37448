"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="zonelytics-")
            )
        return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no explicit output path."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. In iterative jobs the digit count
    grows exponentially until planning takes longer than execution, so estimates that overflow a long are discarded.
    """
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    checkpointed = rows.checkpoint()
    query_execution = checkpointed._jdf.queryExecution()
    if int(str(query_execution.analyzed().stats().sizeInBytes())) < 2**63:
        return checkpointed
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), checkpointed._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def checkpoint_with_metrics(
    rows: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, list]:
    """Checkpoint a DataFrame and compute numeric or boolean SQL aggregates over it in the same pass.

    Metrics are observed in the job's final stage, where Spark counts each task once regardless of retries. They are
    read from the completed query rather than awaited from the listener bus, which drops events under load.
    """
    observed = rows.observe("totals", *map(F.expr, metric_exprs))
    checkpointed = materialize(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().apply("totals")
    return checkpointed, [metrics.get(i) for i in range(len(metric_exprs))]


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, then clean up its upstream shuffle files without waiting for garbage collection.

    A job with several large shuffles then needs disk space for only one at a time.
    """
    checkpointed = materialize(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed
