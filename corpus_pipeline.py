"""Convert raw documents to token ids: language filtering, exact and near deduplication, decontamination, encoding.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its result is written
to Parquet and read back, so losing an executor recomputes at most part of one stage. All stages except the last
preserve their input columns. The first stage drops null and empty texts, and the second drops duplicate rows.
When run standalone on such rows, the later stages treat null text as empty, as documented by their operators.
Rows are never dropped for a null id or language, long texts are not truncated, and every stage accepts empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from zonelytics.llm.decontamination import drop_contaminated
from zonelytics.llm.exact_dedup import drop_exact_duplicates
from zonelytics.llm.queries import (
    train_language_identifier,
    read_table,
    tokenize_with_digests,
)
from zonelytics.llm.simhash import drop_near_duplicates
from zonelytics.session import get_spark_session
from zonelytics.sources.scratch import new_scratch_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose most likely language has a probability below 0.5."""
    return train_language_identifier(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash connected component."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids, with digests of the ids and of the decoded text."""
    return tokenize_with_digests(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the output of the final stage.

    Each stage writes a new subdirectory of `output_dir`, which defaults to a new path in the shared checkpoint directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one table for each stage"
    )
    args = parser.parse_args()
    print(
        f"{run(get_spark_session(), args.data, args.output).count()} documents in {args.output}/{STAGES[-1][0]}"
    )
