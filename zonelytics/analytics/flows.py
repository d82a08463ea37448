"""Origin-destination matrix and graph analytics for trips between zones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.functions.clock import seconds_between
from zonelytics.models.staging import stage_trips, stage_zones
from zonelytics.models.venue_marts import zone_labels
from zonelytics.operators.communities import modularity_communities
from zonelytics.operators.graphs import pagerank, shortest_paths
from zonelytics.operators.quantiles import MEDIAN, exact_quantiles
from zonelytics.periods import REPORT_DATE
from zonelytics.sources.scratch import materialize

ROUTE_KEYS = ("pickup_zone_id", "dropoff_zone_id")

# Minimum number of trips for a route's median duration to be considered reliable.
MIN_LEG_TRIPS = 3


def filter_routed_trips(trips: DataFrame) -> DataFrame:
    """Keep staged trips with non-null pickup and dropoff zones and add their duration in whole `seconds`."""
    routed_trips = trips.filter(
        "pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL"
    )
    return routed_trips.withColumn(
        "seconds", seconds_between(F.col("pickup_at"), F.col("dropoff_at"))
    )


def _build_flow_edges(trips: DataFrame) -> DataFrame:
    return materialize(
        filter_routed_trips(trips)
        .groupBy(*ROUTE_KEYS)
        .count()
        .toDF("src", "dst", "weight")
    )


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, trips_out, trips_in)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("trips_out").alias("trips_out"), F.sum("trips_in").alias("trips_in")
    )


def zone_flow_matrix(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return each route's trip count, share and rank within its origin, median duration and reverse trip count."""
    trips = filter_routed_trips(stage_trips(spark, data_dir, run_date))
    routes = exact_quantiles(
        trips, ROUTE_KEYS, "seconds", {"median_seconds": MEDIAN}, count="total_trips"
    )
    origin_window = Window.partitionBy("pickup_zone_id")
    trip_count = F.col("total_trips")
    bidirectional_count = F.sum(trip_count).over(
        Window.partitionBy(F.least(*ROUTE_KEYS), F.greatest(*ROUTE_KEYS))
    )
    is_self_loop = F.col("pickup_zone_id") == F.col("dropoff_zone_id")
    return routes.select(
        *ROUTE_KEYS,
        trip_count,
        (trip_count / F.sum(trip_count).over(origin_window)).alias("origin_share"),
        F.row_number()
        .over(origin_window.orderBy(trip_count.desc(), "dropoff_zone_id"))
        .alias("destination_rank"),
        "median_seconds",
        F.when(is_self_loop, trip_count)
        .otherwise(bidirectional_count - trip_count)
        .alias("return_trips"),
    )


def zone_flow_rank(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute each zone's PageRank on the flow graph, with edges weighted by trip count."""
    edges = _build_flow_edges(stage_trips(spark, data_dir, run_date))
    return (
        _compute_weighted_degrees(edges)
        .join(pagerank(edges), "node")
        .withColumnRenamed("node", "zone_id")
    )


def fastest_zone_paths(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute shortest paths between zones using median durations of routes with at least `MIN_LEG_TRIPS` trips."""
    trips = filter_routed_trips(stage_trips(spark, data_dir, run_date)).filter(
        "seconds > 0"
    )
    routes = exact_quantiles(
        trips, ROUTE_KEYS, "seconds", {"median": MEDIAN}, count="trips"
    )
    edges = (
        routes.filter(F.col("trips") >= MIN_LEG_TRIPS)
        .drop("trips")
        .toDF("src", "dst", "weight")
    )
    return shortest_paths(edges).toDF("from_zone_id", "to_zone_id", "seconds", "legs")


def zone_flow_communities(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Group zones into service areas using modularity-based community detection, and include each zone's borough."""
    edges = _build_flow_edges(stage_trips(spark, data_dir, run_date)).filter(
        "src != dst"
    )
    return (
        _compute_weighted_degrees(edges)
        .join(modularity_communities(edges), "node")
        .withColumnRenamed("node", "zone_id")
        .join(zone_labels(stage_zones(spark, data_dir)), "zone_id", "left")
        .selectExpr(
            "zone_id",
            "borough",
            "trips_out + trips_in AS trips",
            "group AS community_id",
        )
    )
