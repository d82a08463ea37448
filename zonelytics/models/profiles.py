"""Zone profiles: text summaries of the mart statistics, for semantic search."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.categories import HIGH_NIGHTLIFE_BARS, MEDIUM_NIGHTLIFE_BARS
from zonelytics.functions.text import format_template, plain_decimal
from zonelytics.models.staging import stage_trips
from zonelytics.models.trip_marts import summarize_pickup_zones
from zonelytics.models.venue_marts import ZONE_ATTRIBUTES, venue_mart_rows
from zonelytics.periods import REPORT_DATE

# Maps each venue count column to {minimum count: tag}. The first threshold that is met determines the tag.
TAGS = {
    "bar_venues": {
        HIGH_NIGHTLIFE_BARS: "one of the city's busiest nightlife and bar districts",
        MEDIUM_NIGHTLIFE_BARS: "an active nightlife scene",
    },
    "office_venues": {400: "a major office and business district"},
    "lodging_venues": {40: "a tourist and hotel hub"},
    "entertainment_venues": {150: "rich in arts and entertainment"},
    "dining_venues": {800: "a dining destination"},
}

# Sentence templates for the profile text.
PLACE_SENTENCE = "{zone_name} is a taxi zone in {borough}."
VENUES_SENTENCE = (
    "It has {total_venues} venues: {bar_venues} bars, {dining_venues} dining spots, {office_venues} offices, "
    "{retail_venues} retail stores, {lodging_venues} hotels or lodging, "
    "and {entertainment_venues} arts and entertainment venues."
)
TAGS_SENTENCE = "It is known as {tags}."
TRIPS_SENTENCE = (
    "Over the last year it saw {total_trips} taxi pickups ({late_night_trips} late-night), "
    "with an average fare of ${avg_fare}, average tip of {avg_tip_pct}%, "
    "and average trip distance of {avg_distance} miles."
)
NO_TRIPS_SENTENCE = "It saw no meaningful taxi pickup activity in the last year."
MISSING_VALUE = "unknown"


def build_profile_facts(venue_counts: DataFrame, trip_stats: DataFrame) -> DataFrame:
    """Left join the venue mart to the zone trip statistics and add a `tags` column."""
    tag_cols = (
        F.coalesce(
            *(
                F.when(F.col(count_col) >= min_count, tag)
                for min_count, tag in thresholds.items()
            )
        )
        for count_col, thresholds in TAGS.items()
    )
    return venue_counts.join(trip_stats, "zone_id", "left").withColumn(
        "tags", F.concat_ws(", ", *tag_cols)
    )


def _format_fact(column: str) -> Column:
    if column.endswith("_trips"):
        text = F.format_number(column, 0)
    elif column.startswith("avg_"):
        text = plain_decimal(F.col(column))
    else:
        text = F.col(column).cast("string")
    return F.coalesce(text, F.lit(MISSING_VALUE))


def compose_profiles(venue_counts: DataFrame, trip_stats: DataFrame) -> DataFrame:
    """Render one profile per venue mart row into the `document` column."""
    facts = build_profile_facts(venue_counts, trip_stats)
    values = {column: _format_fact(column) for column in facts.columns}
    document = F.concat_ws(
        " ",
        format_template(PLACE_SENTENCE, values),
        format_template(VENUES_SENTENCE, values),
        F.when(F.col("tags") != "", format_template(TAGS_SENTENCE, values)),
        F.when(
            F.col("total_trips") > 0, format_template(TRIPS_SENTENCE, values)
        ).otherwise(NO_TRIPS_SENTENCE),
    )
    return facts.select(*ZONE_ATTRIBUTES, document.alias("document"))


def zone_profile_facts(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return each zone's venue counts, trip statistics and descriptive tags."""
    trip_stats = summarize_pickup_zones(stage_trips(spark, data_dir, run_date))
    return build_profile_facts(venue_mart_rows(spark, data_dir), trip_stats)


def zone_profile_text(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the profile text for each zone."""
    trip_stats = summarize_pickup_zones(stage_trips(spark, data_dir, run_date))
    return compose_profiles(venue_mart_rows(spark, data_dir), trip_stats)
