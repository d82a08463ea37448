"""Venue marts: venue-to-zone matches and venue counts per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.categories import KIND_PREFIXES, is_kind, nightlife_tier
from zonelytics.ingest.venues import CITY_BOUNDS
from zonelytics.models.staging import stage_venues, stage_zones
from zonelytics.operators.containment import Grid, ShapeIndex, index_shapes
from zonelytics.sources.tables import create_scratch_table

ZONE_ATTRIBUTES = ("zone_id", "zone_name", "borough")
VENUE_COUNT_COLUMNS = ("total_venues", *(f"{kind}_venues" for kind in KIND_PREFIXES))


def index_zones(zones: DataFrame) -> ShapeIndex:
    """Build a spatial index of staged zones. Each row is indexed as a separate shape, including duplicates."""
    return index_shapes(
        zones.select(*ZONE_ATTRIBUTES, "zone_geom"), "zone_geom", Grid(CITY_BOUNDS)
    )


def count_zone_venues(venues: DataFrame, zone_index: ShapeIndex) -> DataFrame:
    """Count venues per zone id, name and borough, in total and by kind. Zones without venues are omitted."""
    flagged = venues.select(
        "longitude", "latitude", *(is_kind(kind).alias(kind) for kind in KIND_PREFIXES)
    )
    kind_counts = (F.count_if(kind).alias(f"{kind}_venues") for kind in KIND_PREFIXES)
    matches = zone_index.join(flagged)
    return matches.groupBy(*ZONE_ATTRIBUTES).agg(
        F.count("*").alias("total_venues"), *kind_counts
    )


def counts_by_zone_id(venue_counts: DataFrame) -> DataFrame:
    """Sum venue counts by `zone_id`, combining zones that appear under multiple names."""
    return venue_counts.groupBy("zone_id").agg(
        *(F.sum(name).alias(name) for name in VENUE_COUNT_COLUMNS)
    )


def zone_labels(zones: DataFrame) -> DataFrame:
    """Return the minimum non-null name and the minimum non-null borough for each zone id."""
    label_exprs = (F.min(name).alias(name) for name in ("zone_name", "borough"))
    return zones.groupBy("zone_id").agg(*label_exprs)


def build_zone_dimension(venue_counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the zone dimension. `zone_id` is unique, so joins from trips can't fan out."""
    counts = counts_by_zone_id(venue_counts)
    tier = nightlife_tier(F.col("bar_venues")).alias("nightlife_tier")
    labelled = counts.join(zone_labels(zones), "zone_id", "left")
    return labelled.select(*ZONE_ATTRIBUTES, "total_venues", "bar_venues", tier)


def venue_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the venue mart without writing it."""
    return count_zone_venues(
        stage_venues(spark, data_dir), index_zones(stage_zones(spark, data_dir))
    )


def match_venues_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each venue to every zone row whose geometry strictly contains it."""
    points = stage_venues(spark, data_dir).select("venue_id", "longitude", "latitude")
    return (
        index_zones(stage_zones(spark, data_dir))
        .join(points)
        .select("venue_id", *ZONE_ATTRIBUTES)
    )


def zone_venue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the venue mart and return it."""
    return create_scratch_table(spark, "zone_venue_counts").replace(
        venue_mart_rows(spark, data_dir)
    )


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per zone that has venues, with its name, borough and nightlife tier."""
    return build_zone_dimension(
        venue_mart_rows(spark, data_dir), stage_zones(spark, data_dir)
    )
