import math
import random
from fractions import Fraction

import pytest

from tests.support import make_df, make_wkt_ring, collect_sorted_tuples, zone
from zonelytics.analytics.proximity import find_nearest_zones
from zonelytics.functions.geometry import BoundingBox, shape_from_wkt
from zonelytics.ingest.venues import CITY_BOUNDS
from zonelytics.ingest.zones import parse_zones
from zonelytics.operators.containment import Grid, index_shapes
from zonelytics.operators.nearest_point import nearest_site
from zonelytics.sources.datasets import create_local_dataframe


def make_shapes_df(spark, wkt_strings):
    wkt_df = create_local_dataframe(
        spark, enumerate(wkt_strings), "shape_id int, wkt string"
    )
    return wkt_df.selectExpr("shape_id", f"{shape_from_wkt('wkt')} AS shape")


def join_points_to_shapes(
    spark, wkt_strings, points, grid=Grid(BoundingBox(0, 12, 0, 12), 5, 7)
):
    points_df = create_local_dataframe(
        spark, points, "longitude double, latitude double"
    )
    return collect_sorted_tuples(
        index_shapes(make_shapes_df(spark, wkt_strings), "shape", grid).join(points_df)
    )


def test_wkt_parsing_ignores_case_and_whitespace(spark):
    wkt_strings = [
        "POLYGON((0 0,10 0,0 0.5,0 0))",
        "\n polygon  (\t( 0   0 , 1e1 0 ,0 .5, +0 0.0 ) ) \n",
        "MultiPolygon (((0 0, 10. 0, 0 5E-1, 0 0)))",
    ]
    vertices = [
        {"lon": lon, "lat": lat} for lon, lat in ((0, 0), (10, 0), (0, 0.5), (0, 0))
    ]
    assert [
        shape for _, shape in collect_sorted_tuples(make_shapes_df(spark, wkt_strings))
    ] == [[[vertices]]] * 3


def test_invalid_wkt_parses_to_null(spark):
    # These inputs are intentionally invalid.
    wkt_strings = [
        *(
            None,
            "",
            "POLYGON EMPTY",
            "POLYGON(())",
            "LINESTRING(0 0, 1 1)",
            "POLYGON((0 0, 1 0, 0 1, 0 0)",
        ),
        *(
            "POLYGON((0 0, 1 x, 0 1, 0 0))",
            "POLYGON((0 0, 1 0, 0 1, 1 1))",
            "POLYGON((0 0, 1 0, 0 0))",
        ),
        *(
            "MULTIPOLYGON((0 0, 1 0, 0 1, 0 0))",
            "POLYGON((0 0, 1 0, 0 1, 0 0)) and more",
        ),
    ]
    assert [
        shape for _, shape in collect_sorted_tuples(make_shapes_df(spark, wkt_strings))
    ] == [None] * len(wkt_strings)
    assert join_points_to_shapes(spark, wkt_strings, [(0.1, 0.1)]) == []


def test_containment_handles_rings_with_many_vertices(spark):
    angles = [2 * math.pi * step / 20_000 for step in [*range(20_000), 0]]
    circle = ", ".join(
        f"{6 + 5 * math.cos(angle)} {6 + 5 * math.sin(angle)}" for angle in angles
    )
    assert join_points_to_shapes(
        spark, [f"POLYGON(({circle}))"], [(6, 6), (10.9, 6), (10, 10)]
    ) == [(6, 6, 0), (10.9, 6, 0)]


def test_containment_handles_holes_islands_and_overlapping_polygons(spark):
    polygons = [
        f"({make_wkt_ring(0, 0, 8, 8)}, {make_wkt_ring(2, 2, 6, 6)})",
        f"({make_wkt_ring(3, 3, 5, 5)})",
        f"({make_wkt_ring(7, 7, 11, 11)})",
    ]
    inside = [(1, 1), (1, 2), (4, 4), (7.5, 7.5), (10, 10)]
    outside = [
        (2.5, 4),
        (0, 4),
        (8, 4),
        (4, 0),
        (4, 8),
        (0, 0),
        (2, 4),
        (4, 6),
        (3, 3),
        (9, 1),
        (None, 1),
        (1, None),
    ]
    wkt = f"MULTIPOLYGON({', '.join(polygons)})"
    assert join_points_to_shapes(spark, [wkt], inside + outside) == [
        (*point, 0) for point in inside
    ]


@pytest.mark.parametrize(
    "grid",
    [Grid(BoundingBox(0, 12, 0, 12), 12, 12), Grid(BoundingBox(4, 7, 5, 6), 3, 9)],
    ids=["aligned", "small"],
)
def test_containment_matches_exact_ray_casting_on_random_rings(
    spark, either_join, grid
):
    rng = random.Random(3)
    rings = [
        [(rng.randint(0, 12), rng.randint(0, 12)) for _ in range(rng.randint(3, 9))]
        for _ in range(12)
    ]
    rings += [vertices[::-1] for vertices in rings[:3]] + [
        vertices[2:] + vertices[:2] for vertices in rings[:3]
    ]
    points = [
        (Fraction(x, 2), Fraction(y, 2)) for x in range(-1, 26) for y in range(-1, 26)
    ]

    def is_inside(x, y, vertices):
        crossings = 0
        for (ax, ay), (bx, by) in zip(vertices, vertices[1:] + vertices[:1]):
            in_edge_bbox = min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(
                ay, by
            )
            if in_edge_bbox and (bx - ax) * (y - ay) == (by - ay) * (x - ax):
                return False
            crossings += (ax > x) != (bx > x) and y < ay + (x - ax) * (by - ay) / (
                bx - ax
            )
        return crossings % 2 == 1

    wkt_strings = [
        "POLYGON((" + ", ".join(f"{x} {y}" for x, y in vertices + vertices[:1]) + "))"
        for vertices in rings
    ]
    assert join_points_to_shapes(
        spark, wkt_strings, [(float(x), float(y)) for x, y in points], grid
    ) == [
        (x, y, shape_id)
        for x, y in points
        for shape_id, vertices in enumerate(rings)
        if is_inside(x, y, vertices)
    ]


@pytest.mark.parametrize("sites_per_cell", [1, 1000])
def test_nearest_site_matches_brute_force(spark, sites_per_cell):
    rng = random.Random(4)

    def generate_points(prefix, count):
        stddevs = [rng.choice([0, 1e-7, 1e-4, 0.03]) for _ in range(count)]
        return [
            (f"{prefix}{n}", rng.gauss(-73.95, stddev), rng.gauss(40.7, stddev))
            for n, stddev in enumerate(stddevs)
        ]

    def haversine_metres(a, b):
        lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a[1:], *b[1:]))
        haversine = math.sin((lat_b - lat_a) / 2) ** 2
        haversine += (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        return round(2 * 6_371_000 * math.asin(math.sqrt(haversine)), 2)

    sites = generate_points("s", 200) + [("lonely", -74.2, 40.5)]
    origins = generate_points("o", 120) + sites[::2]
    expected = []
    for origin in sorted(origins):
        distance, site_id = min(
            (haversine_metres(origin, site), site[0])
            for site in sites
            if site != origin
        )
        expected.append(
            (origin[0], site_id, distance)
            if distance <= 1000
            else (origin[0], None, None)
        )
    input_dfs = (
        create_local_dataframe(spark, rows, "id string, lon double, lat double")
        for rows in (origins, sites)
    )
    assert (
        collect_sorted_tuples(
            nearest_site(*input_dfs, 1000, CITY_BOUNDS, sites_per_cell)
        )
        == expected
    )


def test_nearest_zone_breaks_ties_by_id_and_respects_max_distance(spark, either_join):
    zones = [
        zone(9, box=(-74.0, 40.7, -73.9, 40.8)),
        zone(3, box=(-73.9, 40.7, -73.8, 40.8)),
    ]
    points = [
        ("border", -73.9, 40.75),
        ("far", -73.95, 40.8 + 500.01 / 111_000),
        ("near", -74 - 500 / 84_400, 40.75),
    ]
    venues_df = create_local_dataframe(
        spark, points, "venue_id string, longitude double, latitude double"
    )
    nearest_df = find_nearest_zones(
        venues_df, parse_zones(make_df(spark, "taxi_zones", zones))
    )
    assert collect_sorted_tuples(nearest_df) == [
        ("border", 3, 0.0),
        ("far", None, None),
        ("near", 9, 500.0),
    ]
