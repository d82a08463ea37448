"""Entity resolution for venues listed under multiple IDs, which the venue mart counts more than once."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.ingest.venues import CITY_BOUNDS
from zonelytics.models.staging import city_venues
from zonelytics.operators.joins import join_lookup, measure
from zonelytics.operators.linkage import linked_groups
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.scratch import materialize

MATCH_RADIUS_M = 50


def resolve_listings(venues: DataFrame, radius_m: float = MATCH_RADIUS_M) -> DataFrame:
    """Map each staged venue to its canonical listing (`main_id`) and cluster size (`listings`).

    Clusters are connected components of listings linked by matching names within `radius_m` of each other.
    Name matching ignores leading/trailing spaces and ASCII case, and blank names never match. The canonical
    listing has the latest `date_refreshed` (a required input column), with ties broken by smallest ID.
    """
    normalized_name = F.translate(
        F.trim("venue_name"), string.ascii_uppercase, string.ascii_lowercase
    ).alias("kind")
    points = venues.select(
        "venue_id", "date_refreshed", normalized_name, "venue_point.*"
    )
    clustered_venues = materialize(
        linked_groups(points.filter("kind != ''"), radius_m, CITY_BOUNDS).drop(
            "kind", "lon", "lat"
        )
    )
    candidates_by_date = clustered_venues.groupBy("group", "date_refreshed").agg(
        F.min("venue_id").alias("id"), F.count("*").alias("rows")
    )
    clusters = candidates_by_date.groupBy("group").agg(
        F.max(F.struct("date_refreshed", "id"))["id"].alias("main_id"),
        F.sum("rows").alias("listings"),
    )
    resolved_venues = join_lookup(
        clustered_venues, measure(clusters.filter("listings > 1")), ["group"], "left"
    )
    return resolved_venues.unionByName(
        points.filter("kind = ''"), allowMissingColumns=True
    ).selectExpr(
        "venue_id",
        "coalesce(main_id, venue_id) AS main_id",
        "coalesce(listings, 1) AS listings",
    )


def resolve_venue_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each venue in the city to its canonical listing."""
    return resolve_listings(
        city_venues(read_dataset(spark, data_dir, "places"), "date_refreshed")
    )
