"""Peak concurrency of overlapping time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.clock import midnight, minute_of_day
from zonelytics.periods import Period

SLOT_MINUTES = 10


def daily_peaks(
    intervals: DataFrame, start: str, end: str, period: Period
) -> DataFrame:
    """For each `day` in `period`, return the `peak` concurrency, when it first occurs, and the count `at_midnight`.

    Intervals are half-open, [start, end), and must start within the period. A running sum over all start
    and end events would need a global sort in a single partition. Instead, each time segment is summarized
    by its net change and maximum prefix sum, so timestamps roll up into slots and slots into days, and
    only the daily rows go through a single-partition window.
    """
    events = intervals.filter(F.col(end) > F.col(start)).selectExpr(
        f"stack(2, {start}, 1L, {end}, -1L) AS (at, change)"
    )
    midnight_events = period.calendar(intervals.sparkSession, "day").select(
        midnight(F.col("day")), F.lit(0)
    )
    event_time = F.col("at")
    deltas = (
        events.filter(period.holds(event_time))
        .union(midnight_events)
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "day": F.to_date(event_time),
                "slot": F.floor(minute_of_day(event_time) / SLOT_MINUTES),
                "rise": F.col("change"),
                "at_midnight": F.when(
                    event_time == midnight(F.to_date(event_time)), F.col("change")
                ),
            }
        )
    )
    daily_segments = _merge_segments(_merge_segments(deltas, ["day", "slot"]), ["day"])
    opening_count = F.sum("change").over(Window.orderBy("day")) - F.col("change")
    return daily_segments.select(
        "day",
        (opening_count + F.col("rise")).alias("peak"),
        event_time.alias("peak_at"),
        (opening_count + F.col("at_midnight")).alias("at_midnight"),
    )


def _merge_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge segments by `keys` into their net `change`, maximum prefix sum (`rise`) and its earliest time (`at`)."""
    window = Window.partitionBy(*keys)
    running_sum = F.sum("change").over(
        window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        segments.withColumn("rise", running_sum - F.col("change") + F.col("rise"))
        .withColumn("highest", F.max("rise").over(window))
        .groupBy(*keys)
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            F.min(F.when(F.col("rise") == F.col("highest"), F.col("at"))).alias("at"),
            F.sum("at_midnight").alias("at_midnight"),
        )
    )
