"""Stratified sampling with exact sample sizes, using the ScaSRS algorithm (Meng, 2013)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.operators.joins import join_lookup, measure
from zonelytics.sources.scratch import materialize

# Half-width of the waitlist around the expected sample cutoff, in standard deviations.
WAITLIST_SIGMAS = 10

_COPIES_PER_STEP = 1 << 16


def with_content_ids(df: DataFrame, output_column: str) -> DataFrame:
    """Add a deterministic id from each row's values and duplicate index, independent of row order and file layout."""
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = counts.selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {_COPIES_PER_STEP})) AS _first"
    )
    chunk_end = f"least(_first + {_COPIES_PER_STEP}, _copies) - 1"
    exploded = chunks.selectExpr(
        "*", f"explode(sequence(_first, {chunk_end})) AS _copy"
    )
    return exploded.select(
        *df.columns, F.struct(*df.columns, "_copy").alias(output_column)
    )


def stratified_sample(
    df: DataFrame,
    stratum_column: str,
    id_column: str,
    sample_size_fn: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Sample `sample_size_fn(n)` rows uniformly without replacement from each stratum of n rows, adding `weight`.

    Each row is scored by hashing the seed and `id_column`, and the lowest scores are selected, so the sample
    is independent of partitioning and task retries. Full strata are never sorted or shuffled: a score
    approximates the row's rank, so nearly all rows are accepted or rejected by threshold. Only a waitlist,
    which grows with the square root of the sample size, is ranked.
    """
    # Wrap the join key in a struct, which is never null, so that the null stratum also matches.
    keyed = df.withColumn("_stratum", F.struct(stratum_column))
    population = F.col("_population")
    sample_size = F.col("_size")
    counts = keyed.groupBy("_stratum").agg(F.count("*").alias("_population"))
    sizes = measure(
        counts.withColumn("_size", F.least(sample_size_fn(population), population))
    )

    expected_rank = (F.xxhash64(F.lit(seed), id_column) / 2.0**64 + 0.5) * population
    margin = WAITLIST_SIGMAS * (F.sqrt(sample_size) + WAITLIST_SIGMAS)
    candidates = materialize(
        join_lookup(keyed, sizes, ["_stratum"])
        .withColumn("_ticket", expected_rank)
        .filter(F.col("_ticket") <= sample_size + margin)
        .withColumn("_is_sure", F.col("_ticket") < sample_size - margin)
    )

    accepted = F.count_if("_is_sure")
    target = F.max(sample_size)
    cutoff_error = F.raise_error(
        F.lit(f"the waiting list missed the cut; is {id_column} really unique?")
    )
    remaining = F.when(
        target.between(accepted, F.count("_is_sure")), target - accepted
    ).otherwise(cutoff_error)
    # Union with the sizes so that strata with no candidates are validated too.
    all_strata = candidates.unionByName(sizes.frame, allowMissingColumns=True)
    waitlist_quotas = all_strata.groupBy("_stratum").agg(
        remaining.alias("_places_left")
    )
    waitlist_sample = (
        join_lookup(candidates.filter("NOT _is_sure"), waitlist_quotas, ["_stratum"])
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy("_stratum").orderBy("_ticket", id_column)
            ),
        )
        .filter("_place <= _places_left")
    )
    sample = candidates.filter("_is_sure").unionByName(
        waitlist_sample.select(*candidates.columns)
    )
    return sample.select(*df.columns, (population / sample_size).alias("weight"))
