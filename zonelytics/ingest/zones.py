"""Load zone geometries from WKT."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from zonelytics.functions.geometry import shape_from_wkt
from zonelytics.sources.datasets import read_dataset
from zonelytics.sources.schemas import DATASETS, conform_to_schema
from zonelytics.sources.tables import Table, create_scratch_table


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read zones with WKT geometries from Parquet or, if the path ends in `.csv`, from CSV with a header."""
    if path.endswith(".csv"):
        return conform_to_schema(
            spark.read.csv(path, header=True, escape='"', multiLine=True),
            DATASETS["taxi_zones"],
        )
    return conform_to_schema(spark.read.parquet(path), DATASETS["taxi_zones"])


def parse_zones(zones: DataFrame) -> DataFrame:
    """Parse `zone_geom` from WKT into a geometry, unless it is already parsed. Invalid WKT becomes null."""
    is_wkt = isinstance(zones.schema["zone_geom"].dataType, StringType)
    geometry_expr = shape_from_wkt("zone_geom") if is_wkt else "zone_geom"
    return zones.selectExpr(
        "zone_id", "zone_name", "borough", f"{geometry_expr} AS zone_geom"
    )


def load_zones(zones: DataFrame, table: Table) -> DataFrame:
    """Overwrite the zone table with the parsed rows, and return geometry statistics per zone ID."""
    rings = F.flatten("zone_geom")
    geometries = table.replace(parse_zones(zones)).select(
        "zone_id",
        F.array_size("zone_geom").alias("polygon_count"),
        F.array_size(rings).alias("ring_count"),
        F.flatten(rings).alias("vertices"),
    )
    bounds = []
    for axis in ("lon", "lat"):
        bounds.append(F.min(F.array_min(f"vertices.{axis}")).alias(f"min_{axis}"))
        bounds.append(F.max(F.array_max(f"vertices.{axis}")).alias(f"max_{axis}"))
    return geometries.groupBy("zone_id").agg(
        F.count("*").alias("source_rows"),
        F.count_if(F.isnull("polygon_count")).alias("rows_without_shape"),
        F.zeroifnull(F.sum("polygon_count")).alias("polygons"),
        F.zeroifnull(F.sum(F.col("ring_count") - F.col("polygon_count"))).alias(
            "holes"
        ),
        F.zeroifnull(F.sum(F.array_size("vertices"))).alias("points"),
        *bounds,
    )


def load_zone_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone geometries and report each zone's polygon, hole and point counts and its bounding box."""
    return load_zones(
        read_dataset(spark, data_dir, "taxi_zones"),
        create_scratch_table(spark, "zones"),
    )
