"""Venue category distribution, citywide and per zone, and its correlation with trip demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.functions.categories import PATH_SEPARATOR
from zonelytics.models.staging import stage_trips, stage_venues, stage_zones
from zonelytics.models.trip_marts import summarize_pickup_zones
from zonelytics.models.venue_marts import (
    VENUE_COUNT_COLUMNS,
    counts_by_zone_id,
    index_zones,
    venue_mart_rows,
)
from zonelytics.periods import REPORT_DATE
from zonelytics.sources.scratch import materialize

TOP_CATEGORIES = 3
TRIP_MEASURES = ("total_trips", "late_night_trips", "avg_tip_pct")


def venue_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the venues under each node of the category hierarchy, by any label and by primary label."""

    def get_path_prefixes(label: Column) -> Column:
        segments = F.split(label, PATH_SEPARATOR)
        return F.coalesce(
            F.transform(segments, lambda _, i: F.slice(segments, 1, i + 1)), F.array()
        )

    node, depth = F.col("node"), F.size("node")
    # Label arrays have low cardinality, so pre-aggregate before exploding them.
    return (
        stage_venues(spark, data_dir)
        .groupBy("category_labels")
        .count()
        .select(
            "count", F.transform("category_labels", get_path_prefixes).alias("nodes")
        )
        .withColumn("node", F.explode(F.array_distinct(F.flatten("nodes"))))
        .groupBy(node)
        .agg(
            F.sum("count").alias("venues"),
            F.sum(
                F.when(
                    F.array_contains(F.get("nodes", 0), node), F.col("count")
                ).otherwise(0)
            ).alias("main_venues"),
        )
        .select(
            F.array_join(node, PATH_SEPARATOR).alias("path"),
            depth.alias("depth"),
            F.when(
                depth > 1, F.array_join(F.slice(node, 1, depth - 1), PATH_SEPARATOR)
            ).alias("parent_path"),
            "venues",
            "main_venues",
        )
    )


def zone_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's top three primary categories, with their share and lift over the citywide share."""
    venues = (
        stage_venues(spark, data_dir)
        .select("longitude", "latitude", "primary_category")
        .dropna()
    )
    matches = index_zones(stage_zones(spark, data_dir)).join(venues)
    counts = materialize(
        matches.groupBy("zone_id", "primary_category").agg(F.count("*").alias("venues"))
    )
    zone_window = Window.partitionBy("zone_id")
    category_window = Window.partitionBy("primary_category")
    total_venues = counts.agg(F.sum("venues")).scalar()
    return (
        counts.withColumn("in_city", F.sum("venues").over(category_window))
        .withColumns(
            {
                "category_rank": F.row_number().over(
                    zone_window.orderBy(F.desc("venues"), "primary_category")
                ),
                "zone_share": F.col("venues") / F.sum("venues").over(zone_window),
            }
        )
        .filter(F.col("category_rank") <= TOP_CATEGORIES)
        .withColumn("lift", F.col("zone_share") / (F.col("in_city") / total_venues))
        .select(
            "zone_id",
            "category_rank",
            "primary_category",
            "venues",
            "zone_share",
            "lift",
        )
    )


def venue_demand_correlation(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the Pearson correlation across zones of each venue count with trips, late-night trips and tip rate."""
    trip_stats = summarize_pickup_zones(stage_trips(spark, data_dir, run_date))
    zones = (
        counts_by_zone_id(venue_mart_rows(spark, data_dir))
        .join(trip_stats, "zone_id", "left")
        .fillna(0, ["total_trips", "late_night_trips"])
    )
    # Add an all-null row so every measure pair is reported even for empty input. It doesn't count as an observation.
    pairs = (
        zones.unionByName(
            spark.range(1, numPartitions=1).select(), allowMissingColumns=True
        )
        .unpivot(list(TRIP_MEASURES), list(VENUE_COUNT_COLUMNS), "venue_measure", "x")
        .unpivot(["venue_measure", "x"], list(TRIP_MEASURES), "trip_measure", "y")
    )
    # `corr` raises an error in ANSI mode if a measure is constant.
    correlation = F.try_divide(
        F.regr_sxy("y", "x"), F.sqrt(F.regr_sxx("y", "x") * F.regr_syy("y", "x"))
    )
    return pairs.groupBy("venue_measure", "trip_measure").agg(
        F.count("y").alias("zones"), correlation.alias("correlation")
    )
