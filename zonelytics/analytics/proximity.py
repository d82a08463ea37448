"""Proximity analytics: nearest zones for unmatched venues, nearest bars to lodging, and bar clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelytics.functions.categories import is_kind
from zonelytics.functions.geometry import distance_to_segment, edges_by_polygon
from zonelytics.ingest.venues import CITY_BOUNDS
from zonelytics.models.staging import stage_venues, stage_zones
from zonelytics.models.venue_marts import index_zones
from zonelytics.operators.components import connected_components
from zonelytics.operators.containment import Grid
from zonelytics.operators.joins import join_lookup
from zonelytics.operators.nearest_point import nearest_site
from zonelytics.sources.scratch import materialize

# Metres per degree in a local planar approximation of the city.
METRES_PER_LON, METRES_PER_LAT = 84_400, 111_000

ZONE_SEARCH_RADIUS_M = 500
BAR_SEARCH_RADIUS_M = 1000

DISTRICT_CELLS_PER_DEGREE = 512
DISTRICT_MIN_CELL_BARS = 2


def find_nearest_zones(
    venues: DataFrame, zones: DataFrame, radius_m: float = ZONE_SEARCH_RADIUS_M
) -> DataFrame:
    """Return each venue's nearest zone and the distance to its boundary, or nulls if none is within `radius_m`.

    Boundary edges are indexed by grid cell, so each venue is compared only with the edges in cells
    within its search radius.
    """
    grid = Grid(CITY_BOUNDS, columns=100, rows=100)

    def explode_to_cells(
        df: DataFrame, west: str, east: str, south: str, north: str
    ) -> DataFrame:
        return (
            df.selectExpr("*", f"{grid.each_column(west, east)} AS grid_column")
            .selectExpr("*", f"{grid.each_row(south, north)} AS grid_row")
            .selectExpr(*df.columns, f"{grid.cell('grid_column', 'grid_row')} AS cell")
        )

    edges = zones.selectExpr(
        "zone_id", f"inline(flatten({edges_by_polygon('zone_geom')}))"
    )
    edge_cells = explode_to_cells(
        edges, "least(x1, x2)", "greatest(x1, x2)", "y1", "y2"
    )
    dlon = (radius_m + 1) / METRES_PER_LON
    dlat = (radius_m + 1) / METRES_PER_LAT
    search_cells = explode_to_cells(
        venues,
        f"longitude - {dlon}",
        f"longitude + {dlon}",
        f"latitude - {dlat}",
        f"latitude + {dlat}",
    )
    nearest = (
        join_lookup(search_cells, edge_cells, ["cell"], "left")
        .selectExpr(
            "*",
            f"(longitude - x1) * {METRES_PER_LON} AS east",
            f"(latitude - y1) * {METRES_PER_LAT} AS north",
            f"(x2 - x1) * {METRES_PER_LON} AS run",
            f"(y2 - y1) * {METRES_PER_LAT} AS rise",
        )
        .groupBy("venue_id", "zone_id")
        .agg(
            F.expr(
                f"round(min({distance_to_segment('east', 'north', 'run', 'rise')}), 2) AS distance_m"
            )
        )
        .groupBy("venue_id")
        .agg(
            F.min(
                F.when(
                    F.col("distance_m") <= radius_m, F.struct("distance_m", "zone_id")
                )
            ).alias("nearest")
        )
    )
    return nearest.select("venue_id", "nearest.zone_id", "nearest.distance_m")


def nearest_zone_for_unmatched_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest zone within 500 m of each unmatched venue (on a pier, in water or on a boundary)."""
    zones = materialize(stage_zones(spark, data_dir))
    located = index_zones(zones).locate(
        stage_venues(spark, data_dir).select("venue_id", "longitude", "latitude")
    )
    return find_nearest_zones(
        located.filter(F.size("matches") == 0).drop("matches"), zones
    )


def nearest_bar_to_lodging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest bar within 1 km of each lodging venue, excluding self-matches."""

    def get_venue_points(kind: str) -> DataFrame:
        venues = stage_venues(spark, data_dir).filter(is_kind(kind))
        return venues.selectExpr(
            "venue_id AS id", "longitude AS lon", "latitude AS lat"
        )

    nearest = nearest_site(
        get_venue_points("lodging"),
        get_venue_points("bar"),
        BAR_SEARCH_RADIUS_M,
        CITY_BOUNDS,
    )
    return nearest.toDF("lodging_id", "bar_id", "distance_m")


def nightlife_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high bar density into districts using connected components.

    After the first aggregation there is at most one row per cell of the city, about 67,000.
    """
    cells = materialize(
        stage_venues(spark, data_dir)
        .filter(is_kind("bar"))
        .groupBy(
            F.floor(F.col("longitude") * DISTRICT_CELLS_PER_DEGREE).alias("cell_x"),
            F.floor(F.col("latitude") * DISTRICT_CELLS_PER_DEGREE).alias("cell_y"),
        )
        .agg(F.count("*").alias("bars"))
    )
    # Node IDs preserve (cell_x, cell_y) order, so the minimum node ID gives the cell that identifies a district.
    stride = 360 * DISTRICT_CELLS_PER_DEGREE
    min_bars = F.greatest(
        F.lit(DISTRICT_MIN_CELL_BARS), cells.agg(F.avg("bars")).scalar()
    )
    dense_cells = cells.filter(F.col("bars") >= min_bars).withColumn(
        "node", F.col("cell_x") * stride + F.col("cell_y")
    )

    forward_neighbours = F.array(
        *(F.col("node") + offset for offset in (0, 1, stride - 1, stride, stride + 1))
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("src"), F.explode(forward_neighbours).alias("dst")
    )
    districts = connected_components(
        candidate_edges.join(dense_cells.selectExpr("node AS dst"), "dst", "left_semi")
    )

    district_window = Window.partitionBy("group")
    return dense_cells.join(districts, "node").select(
        "cell_x",
        "cell_y",
        "bars",
        F.min_by("cell_x", "node").over(district_window).alias("district_x"),
        F.min_by("cell_y", "node").over(district_window).alias("district_y"),
        F.count("*").over(district_window).alias("district_cells"),
        F.sum("bars").over(district_window).alias("district_bars"),
    )
