"""Input dataset schemas, each declared as a mapping from column name to Spark type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

ColumnTypes = Mapping[str, str]

# The eleven trip columns retained in the raw layer.
TRIP_COLUMNS: ColumnTypes = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
}

# The twelve place columns retained in the raw layer.
VENUE_COLUMNS: ColumnTypes = {
    "fsq_place_id": "string",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
    "address": "string",
    "locality": "string",
    "region": "string",
    "postcode": "string",
    "date_refreshed": "string",
    "date_closed": "string",
    "fsq_category_ids": "array<string>",
    "fsq_category_labels": "array<string>",
}

TRIP_COLUMNS_WITH_SOURCE_MONTH: ColumnTypes = {"source_month": "string", **TRIP_COLUMNS}

DATASETS: Mapping[str, ColumnTypes] = {
    "yellow_trips": {
        **TRIP_COLUMNS_WITH_SOURCE_MONTH,
        "ratecodeid": "bigint",
        "congestion_surcharge": "double",
        "airport_fee": "double",
        "cbd_congestion_fee": "double",
    },
    "places": {**VENUE_COLUMNS, "source_file": "int"},
    "place_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **VENUE_COLUMNS,
    },
    "taxi_zones": {
        "zone_id": "bigint",
        "zone_name": "string",
        "borough": "string",
        "zone_geom": "string",
    },
    "zone_documents": {
        "zone_id": "bigint",
        "document": "string",
        "zone_name": "string",
        "borough": "string",
        "embedding": "array<float>",
    },
    "venue_documents": {
        "fsq_place_id": "string",
        "document": "string",
        "embedding": "array<float>",
    },
    "zone_questions": {
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        "question": "string",
        "n_results": "int",
        "embedding": "array<float>",
        "tool_label": "string",
    },
    "metric_requests": {
        "request_id": "bigint",
        "metrics": "string",
        "group_by": "string",
        "order_by": "string",
        "row_limit": "int",
    },
    "reviewed_questions": {
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        "question": "string",
        "n_results": "int",
        "embedding": "array<float>",
        "needs_search": "boolean",
        "metrics": "string",
        "group_by": "string",
        "order_by": "string",
        "row_limit": "int",
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its declared schema."""


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select the schema's columns by name, ignoring input case and order, and cast them to the declared types."""
    input_columns = {name.lower(): name for name in df.columns}
    missing = [name for name in schema if name not in input_columns]
    if missing:
        raise MissingColumnsError(f"the input lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"CAST(`{input_columns[name]}` AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )
