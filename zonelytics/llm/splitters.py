"""Splitter (bucket boundary) selection for sample sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.operators.ranking import number_rows
from zonelytics.sources.scratch import materialize

SAMPLES_PER_BUCKET = 64

# Caps the number of splitters sent to every task. Beyond this limit, buckets grow in size rather than number.
MAX_BUCKETS = 1 << 19


def choose_splitters(sample: DataFrame) -> list:
    """Return sorted, evenly spaced splitters from a single-column sample of short keys.

    The sample should have `SAMPLES_PER_BUCKET` keys per bucket, and is sorted and downsampled in Spark.
    Small inputs use smaller buckets so that every core gets one.
    """
    keys = materialize(sample.toDF("key"))
    sample_size = keys.count()
    num_cores = sample.sparkSession.sparkContext.defaultParallelism
    step = max(
        2,
        min(SAMPLES_PER_BUCKET, sample_size // num_cores),
        -(-sample_size // MAX_BUCKETS),
    )
    ranked = number_rows(
        keys.withColumn("sample", F.lit(0)), "sample", [F.col("key")], "place"
    )
    return sorted(
        {
            key
            for (key,) in ranked.filter(F.col("place") % step == 0)
            .select("key")
            .collect()
        }
    )
