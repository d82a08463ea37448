"""Model and column descriptions, stored as metadata on the views and tables at build time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.functions.categories import KIND_PREFIXES

# Column metadata keys. Parquet files have no table-level comment, so the model comment is stored on every column.
COLUMN_COMMENT = "comment"
MODEL_COMMENT = "model_comment"


@dataclass(frozen=True)
class Description:
    """Descriptions of a model and each of its columns."""

    model: str
    columns: Mapping[str, str]

    def attach(self, df: DataFrame) -> DataFrame:
        """Return `df` with the descriptions as column metadata. Raises `KeyError` for an undocumented column."""
        comments = {
            name: {COLUMN_COMMENT: self.columns[name], MODEL_COMMENT: self.model}
            for name in df.columns
        }
        return df.select(
            *(
                F.col(name).alias(name, metadata=metadata)
                for name, metadata in comments.items()
            )
        )


_ZONE = {
    "zone_id": "The zone's number, which several rows can share.",
    "zone_name": "The zone's name.",
    "borough": "The borough that the zone lies in.",
}

STAGE_TRIPS = Description(
    "One row per clean trip of the last twelve whole months, repeats included.",
    {
        "vendor_id": "The provider of the meter.",
        "pickup_at": "The local time at which the trip began.",
        "dropoff_at": "The local time at which the trip ended, never before the pickup.",
        "pickup_zone_id": "The zone in which the trip began.",
        "dropoff_zone_id": "The zone in which the trip ended.",
        "payment_type": "How the trip was paid: 0 booked ahead, 1 card, 2 cash, 3 no charge, 4 dispute, 5 unknown.",
        "passenger_count": "The number of riders.",
        "trip_distance": "The metered miles, never negative.",
        "fare_amount": "The fare in dollars before extras and tips, never negative.",
        "tip_amount": "The tip in dollars; cash tips aren't recorded.",
        "total_amount": "Everything that the rider paid, in dollars.",
    },
)

STAGE_VENUES = Description(
    "One row per open, named place in the city.",
    {
        "venue_id": "The id of the listing.",
        "venue_name": "The name as it is listed.",
        "latitude": "Degrees north.",
        "longitude": "Degrees east.",
        "venue_point": "The position as one value, longitude first.",
        "postcode": "The postcode as it is listed.",
        "locality": "The town or district as it is listed.",
        "category_labels": "The paths of the venue's categories, the main one first.",
        "primary_category": "The top level of the main category.",
    },
)

STAGE_ZONES = Description(
    "One row per delivered zone shape.",
    {
        **_ZONE,
        "zone_geom": "The zone's polygons as rings of points; null if the shape is missing or unreadable.",
    },
)

DAILY_TRIP_METRICS = Description(
    "Trips and revenue for each day that has clean trips.",
    {
        "trip_date": "The date of the pickup.",
        "total_trips": "The number of clean trips.",
        "avg_distance": "The mean miles per trip, to two decimals.",
        "avg_fare": "The mean fare in dollars, to two decimals.",
        "total_revenue": "Everything that riders paid, in dollars.",
    },
)

ZONE_TRIP_STATS = Description(
    "Trip statistics for each pickup zone that has clean trips.",
    {
        **{
            name: DAILY_TRIP_METRICS.columns[name]
            for name in ("total_trips", "avg_fare", "avg_distance")
        },
        "zone_id": "The pickup zone; null for the trips without one.",
        "avg_tip_pct": "Tips as a percentage of fares, to one decimal.",
        "late_night_trips": "The trips picked up from 22:00 until before 05:00.",
    },
)

ZONE_VENUE_COUNTS = Description(
    "The venues inside each zone that has any, in total and by kind.",
    {
        **_ZONE,
        "total_venues": "The number of venues strictly inside the zone.",
        **{
            f"{kind}_venues": f"The venues with a label under '{path}'."
            for kind, path in KIND_PREFIXES.items()
        },
    },
)

DATE_SPINE = Description(
    "One row for every day that a time series may be asked about.",
    {"date_day": "The day."},
)

ZONE_PROFILES = Description(
    "Each row of the venue mart, with its zone's trip statistics, put into words for searching.",
    {**_ZONE, "document": "The profile."},
)
