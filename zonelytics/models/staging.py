"""Staging models that filter and rename raw data without aggregating it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.functions.categories import primary_category
from zonelytics.ingest.venues import is_open_in_city
from zonelytics.ingest.zones import parse_zones
from zonelytics.periods import REPORT_DATE, Period, reporting_window
from zonelytics.sources.datasets import read_dataset

# Maps each selected raw trip column to its staging name.
TRIP_COLUMN_MAPPING = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_at",
    "tpep_dropoff_datetime": "dropoff_at",
    "pulocationid": "pickup_zone_id",
    "dolocationid": "dropoff_zone_id",
    "payment_type": "payment_type",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "fare_amount": "fare_amount",
    "tip_amount": "tip_amount",
    "total_amount": "total_amount",
}


def is_clean_trip(window: Period) -> Column:
    """Return a predicate for raw trips that are valid for reporting. Rows with a null input never pass it."""
    pickup = F.col("tpep_pickup_datetime")
    return (
        (F.col("fare_amount") >= 0)
        & (F.col("trip_distance") >= 0)
        & window.holds(pickup)
        & (F.col("tpep_dropoff_datetime") >= pickup)
    )


def clean_trips(raw: DataFrame, window: Period, *extra: str) -> DataFrame:
    """Return valid trips picked up in `window`, with staging names and any `extra` raw columns or SQL expressions."""
    if "pickup_day" in raw.columns:
        # Filter explicitly for partition pruning: Catalyst can't infer pickup_day from the pickup timestamp.
        raw = raw.filter(window.holds_day(F.col("pickup_day")))
    rename_exprs = (
        f"{raw_name} AS {staged_name}"
        for raw_name, staged_name in TRIP_COLUMN_MAPPING.items()
    )
    return raw.filter(is_clean_trip(window)).selectExpr(*rename_exprs, *extra)


def flag_clean_trips(raw: DataFrame, window: Period) -> DataFrame:
    """Add the staging columns to all raw trips, plus an `is_clean` flag for the rows that `clean_trips` keeps."""
    staged_columns = {
        staged_name: F.col(raw_name)
        for raw_name, staged_name in TRIP_COLUMN_MAPPING.items()
    }
    return raw.withColumns({**staged_columns, "is_clean": is_clean_trip(window)})


def clean_venues(raw: DataFrame, *extra: str) -> DataFrame:
    """Return venues that have a name and coordinates, with the staging columns and any `extra` raw columns."""
    return raw.filter(
        "name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
    ).select(
        F.col("fsq_place_id").alias("venue_id"),
        F.col("name").alias("venue_name"),
        "latitude",
        "longitude",
        F.struct(F.col("longitude").alias("lon"), F.col("latitude").alias("lat")).alias(
            "venue_point"
        ),
        "postcode",
        "locality",
        F.col("fsq_category_labels").alias("category_labels"),
        primary_category("fsq_category_labels").alias("primary_category"),
        *extra,
    )


def city_venues(places: DataFrame, *extra: str) -> DataFrame:
    """Filter raw places to open venues in the city and convert them to the staging schema."""
    return clean_venues(places.filter(is_open_in_city()), *extra)


def stage_trips(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Load clean trips for the twelve full months before the month of `run_date`."""
    return clean_trips(
        read_dataset(spark, data_dir, "yellow_trips"), reporting_window(run_date)
    )


def stage_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city's open, named venues with their coordinates and primary category."""
    return city_venues(read_dataset(spark, data_dir, "places"))


def stage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all taxi zone rows and parse their geometry."""
    return parse_zones(read_dataset(spark, data_dir, "taxi_zones"))
