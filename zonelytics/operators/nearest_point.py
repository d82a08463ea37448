"""Exact nearest-neighbour join for points on the sphere.

Joining every origin to all sites within the radius is quadratic in point density. Instead, sites are
aggregated into a hierarchical grid, and at each level the cells that cannot contain an origin's nearest
site are pruned. Refinement stops at the first level with no dense cells, so each origin is compared
with only a few cells' worth of sites regardless of density.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelytics.functions.geometry import EARTH_RADIUS_M, BoundingBox, haversine_m
from zonelytics.operators.joins import join_lookup
from zonelytics.sources.scratch import materialize

# Each level splits a cell into 4 x 4 children. At the finest level, the cell width is 1/65536 of the radius.
MAX_LEVEL = 8
SITES_PER_CELL = 128

# Distances are compared in whole centimetres, so a site this much farther than the nearest may still tie.
_TIE_MARGIN_M = 0.011
_CELL_COLUMNS = ["cell_x", "cell_y"]


def nearest_site(
    origins: DataFrame,
    sites: DataFrame,
    radius_m: float,
    bbox: BoundingBox,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Find the nearest site within `radius_m` of each origin, excluding self-matches.

    Both inputs must have the columns `id`, `lon` and `lat` and lie within `bbox`; equal ids denote the same place.
    Returns `id`, `site_id` and `distance_m` (rounded to two decimals). The last two are null if there is no match.
    Ties are broken by the smallest site id.
    """
    lat_step = math.degrees((1.01 * radius_m + _TIE_MARGIN_M) / EARTH_RADIUS_M)
    lon_step = lat_step / math.cos(math.radians(max(abs(bbox.south), abs(bbox.north))))
    grid_xy = {
        "x": F.floor(F.col("lon") / lon_step * 4**MAX_LEVEL),
        "y": F.floor(F.col("lat") / lat_step * 4**MAX_LEVEL),
    }
    # Keep the two smallest ids per location: the smallest breaks the tie, unless it is the origin itself.
    location_rank = F.row_number().over(Window.partitionBy("lon", "lat").orderBy("id"))
    sites = materialize(
        sites.withColumn("place", location_rank)
        .filter("place <= 2")
        .withColumns(grid_xy)
    )

    frontier = origins
    for name, root_coord in zip(_CELL_COLUMNS, _cell_at(0, grid_xy["x"], grid_xy["y"])):
        frontier = frontier.withColumn(
            name, F.explode(F.array(root_coord - 1, root_coord, root_coord + 1))
        )
    depth = _choose_grid_level(sites, sites_per_cell)
    for level in range(1, depth + 1):
        frontier = _refine_frontier(frontier, sites, level, radius_m)

    lookup = sites.select(*_cell_at(depth), "id", "lon", "lat").toDF(
        *_CELL_COLUMNS, "site_id", "site_lon", "site_lat"
    )
    distance = F.round(
        F.expr(haversine_m("site_lon - lon", "site_lat - lat", "lat", "site_lat")), 2
    )
    nearest = (
        join_lookup(frontier, lookup, _CELL_COLUMNS)
        .filter("site_id != id")
        .groupBy("id")
        .agg(F.min(F.struct(distance.alias("distance_m"), "site_id")).alias("nearest"))
        .filter(F.col("nearest.distance_m") <= radius_m)
    )
    return (
        origins.select("id")
        .join(nearest, "id", "left")
        .select("id", "nearest.site_id", "nearest.distance_m")
    )


def _cell_at(level: int, x: Column | str = "x", y: Column | str = "y") -> list[Column]:
    return [F.shiftright(axis, 2 * (MAX_LEVEL - level)) for axis in (x, y)]


def _choose_grid_level(sites: DataFrame, sites_per_cell: int) -> int:
    cells = F.array(*(F.array(*_cell_at(level)) for level in range(MAX_LEVEL)))
    counts = (
        sites.select(F.posexplode(cells).alias("level", "cell"))
        .groupBy("level", "cell")
        .count()
    )
    (max_dense_level,) = (
        counts.filter(F.col("count") > sites_per_cell).agg(F.max("level")).first()
    )
    return 0 if max_dense_level is None else max_dense_level + 1


def _refine_frontier(
    frontier: DataFrame, sites: DataFrame, level: int, radius_m: float
) -> DataFrame:
    """Replace each origin's candidate cells with the child cells that may contain its nearest site."""
    names = [*_CELL_COLUMNS, "child_x", "child_y"]
    cells = (
        cell.alias(name)
        for cell, name in zip(_cell_at(level - 1) + _cell_at(level), names)
    )
    children = sites.groupBy(*cells).agg(
        F.count("*").alias("sites"),
        F.min("lon").alias("west"),
        F.max("lon").alias("east"),
        F.min("lat").alias("south"),
        F.max("lat").alias("north"),
    )
    min_deltas = (
        "greatest(west - lon, lon - east, 0)",
        "greatest(south - lat, lat - north, 0)",
    )
    max_deltas = (
        "greatest(lon - west, east - lon)",
        "greatest(lat - south, north - lat)",
    )
    # A degree of longitude is shortest on the cell's poleward side and longest nearest the equator.
    min_distance = haversine_m(*min_deltas, "lat", "greatest(north, -south)")
    max_distance = haversine_m(*max_deltas, "lat", "greatest(south, -north, 0)")
    # A single site at the origin's coordinates may be a self-match, so it can't tighten the upper bound.
    upper_bound = f"min(if(sites > 1 OR at_least > 0, {max_distance}, {radius_m})) OVER (PARTITION BY id)"
    return (
        join_lookup(frontier, children, _CELL_COLUMNS)
        .selectExpr("*", f"{min_distance} AS at_least")
        .filter(f"at_least <= {radius_m} + {_TIE_MARGIN_M}")
        .selectExpr("*", f"{upper_bound} AS assured")
        .filter(f"at_least <= assured + {_TIE_MARGIN_M}")
        .selectExpr("id", "lon", "lat", "child_x AS cell_x", "child_y AS cell_y")
    )
