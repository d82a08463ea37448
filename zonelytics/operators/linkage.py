"""Single-linkage clustering of points on the sphere, computed per `kind` with a fixed distance threshold.

Points are bucketed into grid cells small enough that all points in a cell are linked, so it only remains to check
whether neighbouring cells contain a pair within the radius. Sparse cells are compared pairwise. Dense cells are
linked by their representative points or pruned by their bounding boxes, and are split into quadrants only when
both checks are inconclusive.

Both sides of every cell join scale with the number of points, and Catalyst badly underestimates their size because
it starts from compressed file sizes and ignores `explode`. These joins use sort-merge hints to prevent broadcasts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.functions.geometry import EARTH_RADIUS_M, BoundingBox, haversine_m
from zonelytics.operators.components import connected_components
from zonelytics.operators.joins import measure, relabel
from zonelytics.sources.scratch import materialize

PAIRS_PER_CELL_PAIR = 1024

# Maximum subdivision depth, at which cells are centimetres wide.
_LEVELS = 10
_CELL_COLUMNS = ["kind", "x", "y"]

# The neighbour search joins on blocks of 16 x 16 cells.
_BLOCK_BITS = 4


def linked_groups(
    points: DataFrame,
    radius_m: float,
    box: BoundingBox,
    pairs_per_cell_pair: int = PAIRS_PER_CELL_PAIR,
) -> DataFrame:
    """Add a string cluster label, `group`, to points with the columns `kind`, `lon` and `lat`.

    All points must lie within `box`, which should be roughly city-sized. Two points are linked if they have
    the same `kind` and their distance, rounded to two decimals, is at most `radius_m`.
    """
    # A cell size of 0.6 * radius keeps the diagonal within the radius and linked points at most two cells apart.
    lat_step = math.degrees(0.6 * radius_m / EARTH_RADIUS_M)
    lon_step = lat_step / math.cos(math.radians((box.south + box.north) / 2))
    grid_xy = {
        "x": F.floor(F.col("lon") / lon_step * 2**_LEVELS),
        "y": F.floor(F.col("lat") / lat_step * 2**_LEVELS),
    }
    group = F.concat_ws(
        " ", *(F.shiftright(axis, _LEVELS) for axis in grid_xy.values()), "kind"
    )
    locations = materialize(
        points.select("kind", "lon", "lat")
        .distinct()
        .withColumns({**grid_xy, "group": group})
    )

    pairs = _neighbour_cell_pairs(
        _assign_cells(locations, 0).select(*_CELL_COLUMNS).distinct()
    )
    edges = []
    for level in range(_LEVELS + 1):
        cell_points = _assign_cells(locations, level)
        candidates = materialize(_evaluate_cell_pairs(pairs, cell_points, radius_m))
        is_sparse = (F.col("pairs") <= pairs_per_cell_pair) | (level == _LEVELS)
        cell_values = cell_points.select(
            *_CELL_COLUMNS, F.struct("lon", "lat").alias("value")
        )
        point_pairs = _join_cell_values(
            candidates.filter(is_sparse & ~F.col("is_linked")), cell_values
        )
        matches = point_pairs.filter(
            _within_radius_sql("in_a", "in_b", radius_m)
        ).select(*candidates.columns)
        edges.append(
            candidates.filter("is_linked")
            .unionByName(matches)
            .select("src", "dst")
            .distinct()
        )
        dense_pairs = candidates.filter(~is_sparse & ~F.col("is_linked"))
        if dense_pairs.isEmpty():
            break
        pairs = dense_pairs.join(
            edges[-1].hint("merge"), ["src", "dst"], "left_anti"
        ).select("kind", "a", "b")
        for side in "ab":
            children = (
                f"struct(2 * {side}.x + {dx} AS x, 2 * {side}.y + {dy} AS y)"
                for dx in (0, 1)
                for dy in (0, 1)
            )
            pairs = pairs.withColumn(
                side, F.expr(f"explode(array({', '.join(children)}))")
            )
    components = measure(connected_components(reduce(DataFrame.unionByName, edges)))
    return relabel(points.withColumn("group", group), "group", components)


def _assign_cells(points: DataFrame, level: int) -> DataFrame:
    return points.withColumns(
        {axis: F.shiftright(axis, _LEVELS - level) for axis in "xy"}
    )


def _neighbour_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return the unique pairs `a`, `b` of non-empty cells with the same `kind`, at most two apart on both axes.

    Only cells near a block boundary are replicated. Block size is bounded, so a frequent `kind` can't skew the join.
    """
    right = cells.select(
        "kind",
        F.struct("x", "y").alias("b"),
        *(F.shiftright(c, _BLOCK_BITS).alias(c) for c in "xy"),
    )
    left = cells.withColumn("a", F.struct("x", "y"))
    for axis, lookback in (("x", 0), ("y", 2)):
        first_block, last_block = (
            F.shiftright(F.col(axis) + offset, _BLOCK_BITS) for offset in (-lookback, 2)
        )
        left = left.withColumn(axis, F.explode(F.sequence(first_block, last_block)))
    joined = left.join(right.hint("merge"), _CELL_COLUMNS)
    return joined.filter("a < b AND b.x - a.x <= 2 AND abs(b.y - a.y) <= 2").select(
        "kind", "a", "b"
    )


def _within_radius_sql(a: str, b: str, radius_m: float) -> str:
    return f"round({haversine_m(f'{a}.lon - {b}.lon', f'{a}.lat - {b}.lat', f'{a}.lat', f'{b}.lat')}, 2) <= {radius_m}"


def _join_cell_values(pairs: DataFrame, cell_values: DataFrame) -> DataFrame:
    """Join the `value` of cells `a` and `b` to each pair as `in_a` and `in_b`."""
    for side in "ba":
        side_values = cell_values.selectExpr(
            "kind", f"struct(x, y) AS {side}", f"value AS in_{side}"
        )
        pairs = pairs.join(side_values.hint("merge"), ["kind", side])
    return pairs


def _evaluate_cell_pairs(
    pairs: DataFrame, cell_points: DataFrame, radius_m: float
) -> DataFrame:
    """Prune cell pairs by bounding-box distance and set `is_linked` if their first points are within the radius."""
    cell_stats = F.expr(
        """struct(min(group) AS group, count(*) AS points, min(struct(lon, lat)) AS first,
                  min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north) AS value"""
    )
    max_abs_lat = "greatest(in_a.north, in_b.north, -in_a.south, -in_b.south)"
    min_distance = haversine_m(
        "greatest(in_a.west - in_b.east, in_b.west - in_a.east, 0)",
        "greatest(in_a.south - in_b.north, in_b.south - in_a.north, 0)",
        max_abs_lat,
        max_abs_lat,
    )
    return (
        _join_cell_values(pairs, cell_points.groupBy(*_CELL_COLUMNS).agg(cell_stats))
        .filter(f"{min_distance} <= {radius_m} + 0.01")
        .selectExpr(
            "* EXCEPT (in_a, in_b)",
            "in_a.group AS src",
            "in_b.group AS dst",
            "in_a.points * in_b.points AS pairs",
            f"{_within_radius_sql('in_a.first', 'in_b.first', radius_m)} AS is_linked",
        )
    )
