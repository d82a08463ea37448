"""The batch assistant. Numbers come only from governed metrics, descriptions only from zone documents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.metrics.layer import MetricLayer
from zonelytics.operators.joins import join_lookup
from zonelytics.periods import REPORT_DATE, Period, reporting_window
from zonelytics.retrieval.encoder import SEARCH_DIMENSIONS, TextEncoder
from zonelytics.retrieval.grounding import (
    ModelFactory,
    grounded_answers,
    clean_questions,
)
from zonelytics.retrieval.metric_calls import (
    CALL_COLUMNS,
    answer_with_metrics,
    plan_tool_calls,
)
from zonelytics.retrieval.search import DEFAULT_RESULTS
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.scratch import materialize

NO_RESULTS_REQUESTED_MESSAGE = (
    "The question asks for no documents, so there is nothing to describe from."
)


def answer_questions(
    questions_df: DataFrame,
    documents_df: DataFrame,
    metric_layer: MetricLayer,
    zones_df: DataFrame,
    window: Period,
    model: ModelFactory | None = None,
) -> DataFrame:
    """Answer each question with the zone search, the metric tool or both.

    Each row contains the metric tool call, whether the documents were `searched`, the `answer` with its cited
    `zone_ids`, and an `error` for any part that couldn't be answered. A single failure never aborts the batch.
    """
    cleaned_df = clean_questions(questions_df).select(
        "question_id", "question", "n_results", "embedding"
    )
    tool_calls_df = materialize(plan_tool_calls(cleaned_df, zones_df, window))
    document_answers_df = materialize(
        _answer_from_documents(tool_calls_df.filter("searched"), documents_df, model)
    )

    citations_df = document_answers_df.select(
        "question_id", F.explode("zone_ids").alias("zone_id")
    )
    zone_names_df = join_lookup(
        citations_df, documents_df.select("zone_id", "zone_name"), ["zone_id"]
    )
    cited_zones_df = zone_names_df.groupBy("question_id").agg(
        F.collect_set("zone_name").alias("found_zones")
    )
    metric_questions_df = tool_calls_df.filter(
        "metrics IS NOT NULL OR intent.problem IS NOT NULL"
    ).join(cited_zones_df, "question_id", "left")
    zone_dim_df = materialize(metric_layer.load_zones())
    metric_answers_df = answer_with_metrics(
        metric_questions_df,
        MetricLayer(metric_layer.trips, lambda: zone_dim_df),
        zones_df,
    )

    def concat_lines(*parts: Column | str) -> Column:
        return F.nullif(F.concat_ws("\n", *parts), F.lit(""))

    n_results_error = F.when(
        F.col("searched") & (F.col("n_results") < 1), NO_RESULTS_REQUESTED_MESSAGE
    )
    return (
        tool_calls_df.join(document_answers_df, "question_id", "left")
        .join(
            metric_answers_df.toDF("question_id", "figures", "metric_error"),
            "question_id",
            "left",
        )
        .select(
            "question_id",
            "question",
            *CALL_COLUMNS,
            "searched",
            concat_lines("answer", "figures").alias("answer"),
            "zone_ids",
            concat_lines("error", n_results_error, "metric_error").alias("error"),
        )
    )


def _answer_from_documents(
    questions_df: DataFrame, documents_df: DataFrame, model: ModelFactory | None
) -> DataFrame:
    """Answer each question from its `n_results` nearest documents, encoding the text if it has no embedding."""
    top_k = F.coalesce("n_results", F.lit(DEFAULT_RESULTS))
    answers_df = grounded_answers(questions_df, documents_df, top_k, model)
    if not (text_only_df := questions_df.filter("embedding IS NULL")).isEmpty():
        encoder = TextEncoder.fit(documents_df, "document", SEARCH_DIMENSIONS)
        encoder_inputs = (text_only_df, "question"), (documents_df, "document")
        encoded_dfs = (
            df.withColumn("embedding", encoder(F.col(text_col)))
            for df, text_col in encoder_inputs
        )
        answers_df = answers_df.unionByName(
            grounded_answers(*encoded_dfs, top_k, model)
        )
    return answers_df.drop("question")


def answer_questions_with_tools(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    model: ModelFactory | None = None,
) -> DataFrame:
    """Answer every question in `data_dir` with the metric layer and the zone search."""
    return answer_questions(
        read_dataset(spark, data_dir, "zone_questions"),
        read_dataset(spark, data_dir, "zone_documents"),
        MetricLayer.over(spark, data_dir, run_date),
        read_dataset(spark, data_dir, "taxi_zones"),
        reporting_window(run_date),
        model,
    )
