"""Daily counts of the assistant's retrieval hits per zone, updated as questions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.operators.vector_search import ExactIndex, explode_ranked_hits
from zonelytics.sources.datasets import (
    create_local_dataframe,
    read_dataset,
    stream_dataset,
)
from zonelytics.sources.scratch import new_scratch_path
from zonelytics.streaming.sinks import StreamJob, start_fold_sink

HITS_PER_QUESTION = 3


def start_question_hits(
    questions: DataFrame,
    documents: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Run a vector search over the zone documents for each new question and update the daily hit counts."""
    index = ExactIndex(documents.select("zone_id", "embedding"), "zone_id")

    def update_hit_counts(counts: DataFrame, batch_df: DataFrame) -> DataFrame:
        hits = explode_ranked_hits(
            index.search(batch_df, "question_id", HITS_PER_QUESTION)
        )
        deltas = hits.selectExpr(
            "asked_day",
            "zone_id",
            "1L AS hits",
            "if(hit_rank = 1, 1L, 0L) AS first_hits",
        )
        agg_exprs = (
            F.sum(col_name).alias(col_name) for col_name in ("hits", "first_hits")
        )
        return (
            counts.unionByName(deltas).groupBy("asked_day", "zone_id").agg(*agg_exprs)
        )

    question_embeddings = questions.select(
        "question_id", F.to_date("asked_at").alias("asked_day"), "embedding"
    )
    empty_counts = create_local_dataframe(
        question_embeddings.sparkSession,
        [],
        "asked_day date, zone_id bigint, hits bigint, first_hits bigint",
    )
    return start_fold_sink(
        question_embeddings, empty_counts, update_hit_counts, output_dir, interval
    )


def stream_question_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the questions and return the final daily hit counts per zone."""
    questions = stream_dataset(spark, data_dir, "zone_questions")
    documents = read_dataset(spark, data_dir, "zone_documents")
    return start_question_hits(
        questions, documents, new_scratch_path(spark, "question_hits")
    ).finish()
