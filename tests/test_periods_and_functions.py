from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import at, collect_sorted_tuples
from zonelytics.functions.amounts import exact_mean, exact_sum, rounded_quotient
from zonelytics.functions.categories import nightlife_tier
from zonelytics.functions.clock import seconds_between
from zonelytics.functions.text import csv_field, plain_decimal
from zonelytics.periods import Period, candidate_months, reporting_window
from zonelytics.sources.datasets import create_local_dataframe


def evaluate_expression(spark, data_type, values, build_expr):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(build_expr(F.col("value"))).collect()]


@pytest.mark.parametrize(
    "run_date, start, end",
    [
        (date(2026, 9, 12), date(2025, 9, 1), date(2026, 9, 1)),
        (date(2027, 1, 1), date(2026, 1, 1), date(2027, 1, 1)),
        (date(2026, 12, 31), date(2025, 12, 1), date(2026, 12, 1)),
        (date(2028, 2, 29), date(2027, 2, 1), date(2028, 2, 1)),
    ],
)
def test_reporting_window_covers_twelve_full_months(run_date, start, end):
    assert reporting_window(run_date) == Period(start, end)
    months = candidate_months(run_date)
    assert (months[0], months[-1], len(months)) == (
        f"{start:%Y-%m}",
        f"{end:%Y-%m}",
        13,
    )


def test_candidate_months_never_precede_history_start():
    assert candidate_months(date(2025, 3, 9)) == ["2025-01", "2025-02", "2025-03"]
    assert candidate_months(date(2024, 12, 9)) == []


def test_exact_mean_rounds_half_away_from_zero(spark):
    amounts_df = create_local_dataframe(
        spark,
        [(1, 1.0), (1, 1.01), (2, -1.0), (2, -1.01), (3, None)],
        "g int, x double",
    )
    assert collect_sorted_tuples(amounts_df.groupBy("g").agg(exact_mean("x"))) == [
        (1, 1.01),
        (2, -1.01),
        (3, None),
    ]


def test_exact_sum_is_independent_of_partitioning(spark):
    amounts_df = spark.range(1000).select(F.lit(0.1).alias("x"))
    assert {
        amounts_df.repartition(num_partitions).agg(exact_sum("x")).first()[0]
        for num_partitions in (1, 7)
    } == {100.0}


def test_division_by_zero_returns_null(spark):
    assert evaluate_expression(
        spark, "bigint", [0, 8], lambda value: rounded_quotient(F.lit(4), value, 0)
    ) == [None, 1]


def test_tier_thresholds(spark):
    assert evaluate_expression(
        spark, "bigint", [49, 50, 149, 150, None], nightlife_tier
    ) == [
        "low",
        "medium",
        "medium",
        "high",
        "low",
    ]


def test_durations_are_wall_clock_seconds_rounded_down(spark):
    start = F.lit("2026-03-08 01:59:59").cast("timestamp_ntz")
    end_times = [at("2026-03-08 03:00:00.999999")]
    assert evaluate_expression(
        spark, "timestamp_ntz", end_times, lambda end: seconds_between(start, end)
    ) == [3601]


def test_decimals_are_formatted_without_scientific_notation(spark):
    formatted = evaluate_expression(
        spark, "double", [12.0, 12.5, 12.34, -0.5, 0.0, 2e7, None], plain_decimal
    )
    assert formatted == ["12.0", "12.5", "12.34", "-0.5", "0.0", "20000000.0", None]


def test_csv_fields_are_quoted_only_where_needed(spark):
    fields = evaluate_expression(
        spark, "string", [None, "", " a ", "a,b", 'a"b', "a\nb", "#a"], csv_field
    )
    assert fields == ["", '""', " a ", '"a,b"', '"a""b"', '"a\nb"', "#a"]
