"""Longitude/latitude geometry as Spark SQL strings, which make nested lambdas easier to read and faster to build.

A *shape* is an array of polygons, a polygon an array of closed rings (the exterior, then its holes) and
a ring an array of `struct<lon, lat>`. An *edge* is a `struct<x1, y1, x2, y2>` that starts at its
southern endpoint, so its value does not depend on the ring's winding order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

EARTH_RADIUS_M = 6_371_000

# Possessive quantifiers prevent the regex engine from recursing once per point of a long ring.
_NUMBER = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
_POINT = rf"{_NUMBER} {_NUMBER}"
_RING = rf"\({_POINT}(?:,{_POINT}){{3,}}+\)"
_POLYGON = rf"\({_RING}(?:,{_RING})*+\)"
_WKT = rf"(?i)\A(?:POLYGON{_POLYGON}|MULTIPOLYGON\({_POLYGON}(?:,{_POLYGON})*+\))\z"


@dataclass(frozen=True)
class BoundingBox:
    """A longitude/latitude bounding box with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def holds(self, lon: Column, lat: Column) -> Column:
        return lat.between(self.south, self.north) & lon.between(self.west, self.east)


def shape_from_wkt(wkt: str) -> str:
    """Build SQL that parses a WKT POLYGON or MULTIPOLYGON. Any other input, or an unclosed ring, yields null."""
    normalized_wkt = rf"trim(regexp_replace(regexp_replace({wkt}, r'\s+', ' '), ' ?([(),]) ?', '$1'))"
    shape = rf"""
        transform(split({normalized_wkt}, r'\)\),'), polygon ->
            transform(regexp_extract_all(polygon, r'\(([^()]+)'), ring ->
                transform(split(ring, ','), pair -> named_struct(
                    'lon', double(substring_index(pair, ' ', 1)),
                    'lat', double(substring_index(pair, ' ', -1))))))"""
    return f"""
        get(filter(
            array(if({normalized_wkt} RLIKE r'{_WKT}', {shape}, NULL)),
            shape -> forall(flatten(shape), ring -> ring[0] = element_at(ring, -1))), 0)"""


def edges_by_polygon(shape: str) -> str:
    """Build SQL that returns one array per polygon of a shape, containing the edges of all its rings."""
    return f"""
        transform({shape}, polygon -> flatten(transform(polygon, ring ->
            zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) -> if(
                a.lat <= b.lat,
                named_struct('x1', a.lon, 'y1', a.lat, 'x2', b.lon, 'y2', b.lat),
                named_struct('x1', b.lon, 'y1', b.lat, 'x2', a.lon, 'y2', a.lat))))))"""


def strictly_inside(lon: str, lat: str, polygon_edges: str) -> str:
    """Build a point-in-polygon SQL predicate that is true if the point is inside any polygon and on no boundary.

    Uses ray casting: an eastward ray from an interior point crosses an odd number of a polygon's edges,
    so only the edges that the ray can intersect are required. A point on an edge yields null, which
    propagates through all remaining edges and polygons.
    """
    cross_product = f"(e.x2 - e.x1) * ({lat} - e.y1) - (e.y2 - e.y1) * ({lon} - e.x1)"
    return f"""
        aggregate({polygon_edges}, 0, (containing, polygon) -> containing + aggregate(polygon, 0, (inside, e) -> CASE
            WHEN {lat} < e.y1 OR {lat} > e.y2 THEN inside
            WHEN {cross_product} > 0 THEN if({lat} < e.y2, 1 - inside, inside)
            WHEN {lon} <= greatest(e.x1, e.x2) AND {lon} >= least(e.x1, e.x2) AND {cross_product} = 0 THEN NULL
            ELSE inside END)) > 0"""


def distance_to_segment(px: str, py: str, dx: str, dy: str) -> str:
    """Build SQL for the distance from the point (px, py) to the segment from (0, 0) to (dx, dy)."""
    projection = f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"
    clamped_projection = f"least(greatest({projection}, 0), 1)"
    return f"sqrt(pow({px} - {clamped_projection} * {dx}, 2) + pow({py} - {clamped_projection} * {dy}, 2))"


def haversine_m(dlon: str, dlat: str, lat_a: str, lat_b: str) -> str:
    """Build SQL for the haversine distance in metres, given the coordinate deltas and both latitudes in degrees."""
    return f"""
        2 * {EARTH_RADIUS_M} * asin(sqrt(
            pow(sin(radians({dlat}) / 2), 2)
            + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({dlon}) / 2), 2)))"""
