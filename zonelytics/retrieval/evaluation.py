"""Evaluation of the assistant's tool calls against the ground truth calls recorded with reviewed questions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.metrics.batch import answer_requests
from zonelytics.metrics.definitions import DIMENSIONS, METRICS
from zonelytics.metrics.layer import MetricLayer
from zonelytics.metrics.requests import check_requests
from zonelytics.operators.joins import join_lookup, measure
from zonelytics.periods import REPORT_DATE, Period, reporting_window
from zonelytics.retrieval.grounding import clean_questions
from zonelytics.retrieval.metric_calls import CALL_COLUMNS, plan_tool_calls
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.scratch import materialize, new_scratch_path
from zonelytics.sources.tables import Table

RELATIVE_TOLERANCE = 1e-6


def evaluate(
    reviewed_df: DataFrame,
    metric_layer: MetricLayer,
    zones_df: DataFrame,
    window: Period,
    output_dir: str,
) -> DataFrame:
    """Run the assistant on reviewed questions, and return each question's tool calls and whether it `passed`.

    The ground truth is the result of the recorded call, if that call is valid. A question passes if the assistant's
    result contains every expected value and it used exactly the recorded tools. The assistant receives only the
    question text. Writes the tables `tool_log`, `ground_truth`, `verdicts` and `accuracy` to `output_dir`.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return Table(reviewed_df.sparkSession, f"{output_dir}/{name}").replace(df)

    questions_df = clean_questions(reviewed_df)
    tool_calls_df = plan_tool_calls(
        questions_df.select("question_id", "question"), zones_df, window
    )
    tool_log_df = write_table(
        "tool_log", tool_calls_df.select("question_id", *CALL_COLUMNS, "searched")
    )
    labels_df = _with_normalized_call(questions_df, "truth").select(
        "question_id", "needs_search", "truth"
    )
    cases_df = materialize(
        _with_normalized_call(tool_log_df, "call").join(labels_df, "question_id")
    )

    requests_df = (
        cases_df.selectExpr("inline(array(truth, call))")
        .filter("request_id IS NOT NULL")
        .distinct()
    )
    results_df = materialize(answer_requests(metric_layer, requests_df).results)
    expected_calls_df = cases_df.select("truth.*").distinct()
    ground_truth_df = write_table(
        "ground_truth", join_lookup(results_df, expected_calls_df, ["request_id"])
    )
    scored_df = materialize(
        _compare_call_results(
            cases_df, ground_truth_df.select(*results_df.columns), results_df
        )
    )

    agg_exprs = F.count("*").alias("questions"), F.avg(
        F.col("passed").cast("int")
    ).alias("kind_accuracy")
    accuracy_df = write_table("accuracy", scored_df.groupBy("kind").agg(*agg_exprs))
    return write_table(
        "verdicts",
        join_lookup(scored_df, accuracy_df, ["kind"]).select(
            *scored_df.columns, "kind_accuracy"
        ),
    )


def _with_normalized_call(df: DataFrame, output_col: str) -> DataFrame:
    """Add each row's call as a normalized struct, so equivalent calls compare equal. Rejected calls become null."""
    call_sql = """struct(array_join(sort_array(metric_names), ',') AS metrics,
                     array_join(sort_array(dimension_names), ',') AS group_by,
                     if(row_limit > 0, nullif(trim(order_by), ''), NULL) AS order_by,
                     nullifzero(row_limit) AS row_limit)"""
    normalized_call = F.expr(call_sql).withField(
        "request_id", F.md5(F.to_json(F.expr(call_sql)))
    )
    return check_requests(df).select(
        *df.columns, F.when(F.col("status") == "ok", normalized_call).alias(output_col)
    )


def _compare_call_results(
    cases_df: DataFrame, ground_truth_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Compare results once per distinct (expected, actual) call pair, and join the counts back to each question."""
    paired_cases_df = cases_df.withColumn("pair", F.struct("truth", "call"))
    distinct_pairs_df = paired_cases_df.select("pair", "truth.request_id").distinct()

    def pack_results(df: DataFrame, id_col: str, metrics_col: str) -> DataFrame:
        return df.select("request_id", F.struct(*DIMENSIONS), F.struct(*METRICS)).toDF(
            id_col, "group", metrics_col
        )

    def build_match_sql(metric: str) -> str:
        expected = f"wanted.{metric}"
        actual = f"given.{metric}"
        in_both_calls = " AND ".join(
            f"find_in_set('{metric}', pair.{side}.metrics) > 0"
            for side in ("truth", "call")
        )
        return f"""int(({in_both_calls}
            AND pair.truth.group_by = pair.call.group_by AND given IS NOT NULL
            AND ({expected} <=> {actual} OR abs({actual} - {expected}) <= {RELATIVE_TOLERANCE} * abs({expected}))) IS TRUE)"""

    match_counts_df = (
        join_lookup(
            pack_results(ground_truth_df, "request_id", "wanted"),
            distinct_pairs_df,
            ["request_id"],
        )
        .withColumn("call_id", F.col("pair.call.request_id"))
        .join(
            pack_results(results_df, "call_id", "given"), ["call_id", "group"], "left"
        )
        .groupBy("pair")
        .agg(
            F.expr("sum(size(split(pair.truth.metrics, ','))) AS true_values"),
            F.expr(
                f"sum({' + '.join(map(build_match_sql, METRICS))}) AS matched_values"
            ),
        )
    )
    cases_with_counts_df = join_lookup(
        paired_cases_df, measure(match_counts_df), ["pair"], "left"
    ).fillna(0, ["true_values", "matched_values"])
    return cases_with_counts_df.selectExpr(
        "question_id",
        "if(truth IS NULL, if(needs_search, 'search', 'neither'), if(needs_search, 'hybrid', 'metrics')) AS kind",
        *CALL_COLUMNS,
        "searched",
        "true_values",
        "matched_values",
        "matched_values = true_values AND (metrics IS NULL) = (truth IS NULL) AND searched = needs_search AS passed",
    )


def evaluate_assistant(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Evaluate the assistant on the reviewed questions in `data_dir`, including accuracy per question kind."""
    return evaluate(
        read_dataset(spark, data_dir, "reviewed_questions"),
        MetricLayer.over(spark, data_dir, run_date),
        read_dataset(spark, data_dir, "taxi_zones"),
        reporting_window(run_date),
        new_scratch_path(spark, "evaluation"),
    )
