"""Point-in-polygon spatial join.

Shapes are split into a grid index with one row per cell. Each point is equi-joined to its cell and
tested against the few edges stored there; the test is skipped if the cell lies entirely inside the
shape. Points are never paired with whole shapes and, as long as the index can be broadcast, are never
shuffled, regardless of spatial skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.functions.geometry import BoundingBox, edges_by_polygon, strictly_inside
from zonelytics.operators.joins import SizedDataFrame, join_lookup, measure

# Shapes usually come in one small file, but indexing them is expensive enough to parallelize.
INDEXING_TASKS = 8


@dataclass(frozen=True)
class Grid:
    """SQL builder for a grid over a bounding box. Border cells are unbounded, so the box only affects performance."""

    box: BoundingBox
    columns: int = 64
    rows: int = 256

    def column_of(self, lon: str) -> str:
        return _cell_index_sql(lon, self.box.west, self.box.east, self.columns)

    def row_of(self, lat: str) -> str:
        return _cell_index_sql(lat, self.box.south, self.box.north, self.rows)

    def each_column(self, west: str, east: str) -> str:
        """Return SQL that explodes a longitude range into grid column indices."""
        return f"explode(sequence({self.column_of(west)}, {self.column_of(east)}))"

    def each_row(self, south: str, north: str) -> str:
        """Return SQL that explodes a latitude range into grid row indices."""
        return f"explode(sequence({self.row_of(south)}, {self.row_of(north)}))"

    def cell(self, column: str, row: str) -> str:
        return f"{row} * {self.columns} + {column}"

    def centre(self, column: str, row: str) -> tuple[str, str]:
        """Return SQL expressions for the longitude and latitude of a cell's centre."""
        box = self.box
        width = (box.east - box.west) / self.columns
        height = (box.north - box.south) / self.rows
        return (
            f"({box.west}D + ({column} + 0.5D) * {width}D)",
            f"({box.south}D + ({row} + 0.5D) * {height}D)",
        )


def _cell_index_sql(value: str, low: float, high: float, num_cells: int) -> str:
    return f"int(least(greatest(({value} - ({low}D)) * {num_cells / (high - low)}D, 0), {num_cells - 1}))"


@dataclass(frozen=True)
class ShapeIndex:
    """Spatial index for point-in-polygon lookups. Build it once with `index_shapes` and reuse it."""

    grid: Grid
    cells: SizedDataFrame

    def locate(
        self, points: DataFrame, lon: str = "longitude", lat: str = "latitude"
    ) -> DataFrame:
        """Add `matches`, a possibly empty array of the attributes of every shape that strictly contains the point."""
        cell_sql = self.grid.cell(self.grid.column_of(lon), self.grid.row_of(lat))
        filter_sql = f"filter(_candidates, shape -> shape.edges IS NULL OR {strictly_inside(lon, lat, 'shape.edges')})"
        joined = join_lookup(
            points.selectExpr("*", f"{cell_sql} AS _cell"),
            self.cells,
            ["_cell"],
            "left",
        )
        matches_sql = f"coalesce({filter_sql}.attributes, array()) AS matches"
        return joined.selectExpr("* EXCEPT (_cell, _candidates)", matches_sql)

    def join(
        self, points: DataFrame, lon: str = "longitude", lat: str = "latitude"
    ) -> DataFrame:
        """Inner join each point to the attributes of every shape that strictly contains it."""
        # With a plain explode, Catalyst infers a filter that would run the containment test twice.
        pairs = self.locate(points, lon, lat).selectExpr(
            "* EXCEPT (matches)", "explode_outer(matches) AS _match"
        )
        return pairs.filter("_match IS NOT NULL").selectExpr(
            "* EXCEPT (_match)", "_match.*"
        )


def index_shapes(shapes: DataFrame, geometry_column: str, grid: Grid) -> ShapeIndex:
    """Build a grid index on `geometry_column`. All other columns become the attributes returned with each match."""

    def filter_edges(condition: str) -> str:
        return (
            f"transform(edges, polygon -> filter(polygon, e -> {condition})) AS edges"
        )

    attributes = ", ".join(name for name in shapes.columns if name != geometry_column)
    lons = "concat(flatten(edges).x1, flatten(edges).x2)"
    grid_rows = grid.each_row(
        "array_min(flatten(edges).y1)", "array_max(flatten(edges).y2)"
    )
    grid_columns = grid.each_column(f"array_min({lons})", f"array_max({lons})")
    row_edges = filter_edges(
        f"{grid.row_of('e.y1')} <= grid_row AND {grid.row_of('e.y2')} >= grid_row"
    )
    candidate_edges = filter_edges(
        f"{grid.column_of('greatest(e.x1, e.x2)')} >= grid_column"
    )
    is_boundary_cell = f"exists(flatten(edges), e -> {grid.column_of('least(e.x1, e.x2)')} <= grid_column)"
    contains_centre = strictly_inside(*grid.centre("grid_column", "grid_row"), "edges")
    candidate = f"""CASE WHEN {is_boundary_cell} THEN struct(attributes, edges)
                         WHEN {contains_centre} THEN struct(attributes, NULL AS edges) END"""
    cells = (
        shapes.repartition(INDEXING_TASKS)
        .selectExpr(
            f"struct({attributes}) AS attributes",
            f"{edges_by_polygon(geometry_column)} AS edges",
        )
        .selectExpr("*", f"{grid_rows} AS grid_row")
        .selectExpr("attributes", "grid_row", row_edges)
        .selectExpr("*", f"{grid_columns} AS grid_column")
        .selectExpr("* EXCEPT (edges)", candidate_edges)
        .groupBy(F.expr(grid.cell("grid_column", "grid_row")).alias("_cell"))
        .agg(F.expr(f"collect_list({candidate}) AS _candidates"))
    )
    return ShapeIndex(grid, measure(cells))
