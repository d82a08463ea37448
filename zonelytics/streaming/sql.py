"""DuckDB batch reference queries that the tests compare against each stream's final output."""

from zonelytics.ingest.sql import PROJECTED_TRIP_COLUMNS
from zonelytics.models.sql import (
    DAILY_TRIP_METRICS_SQL,
    STAGE_TRIPS_SQL,
    UPDATED_ZONE_DIMENSION_SQL,
    ZONE_LABELS_SQL,
    is_clean,
    total,
)
from zonelytics.retrieval.sql import RANKED_ZONE_DOCUMENTS_SQL

STREAM_TRIP_INGEST_SQL = f"""
SELECT source_month, tpep_pickup_datetime::DATE AS pickup_day, count(*) AS raw_rows,
       {total("total_amount")} AS total_amount
FROM yellow_trips WHERE (tpep_pickup_datetime < DATE '2025-09-01') IS NOT TRUE GROUP BY 1, 2
"""

STREAM_TRIP_DEDUP_SQL = (
    f"SELECT DISTINCT {PROJECTED_TRIP_COLUMNS} FROM yellow_trips WHERE {is_clean()}"
)

STREAM_DAILY_METRICS_SQL = DAILY_TRIP_METRICS_SQL

STREAM_BOROUGH_DEMAND_WINDOWS_SQL = f"""
SELECT window_start, borough, count(*) AS trips, {total("fare_amount")} AS total_fares
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ({STAGE_TRIPS_SQL})
)
LEFT JOIN ({ZONE_LABELS_SQL}) ON pickup_zone_id = zone_id GROUP BY 1, 2
"""

STREAM_QUALITY_ALERTS_SQL = """
SELECT tpep_pickup_datetime::DATE AS pickup_day, vendorid, count(*) AS raw_rows,
       count(*) FILTER (
           tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR total_amount IS NULL
           OR fare_amount IS NULL OR trip_distance IS NULL OR fare_amount < 0 OR trip_distance < 0
           OR tpep_dropoff_datetime < tpep_pickup_datetime) AS bad_rows,
       bad_rows >= 5 AND bad_rows * 10 > raw_rows AS alert
FROM yellow_trips GROUP BY 1, 2
"""

STREAM_ZONE_ACTIVITY_SPELLS_SQL = f"""
WITH gaps AS (
    SELECT pickup_zone_id AS zone_id, pickup_at, fare_amount,
           pickup_at - lag(pickup_at) OVER (PARTITION BY pickup_zone_id ORDER BY pickup_at) AS gap
    FROM ({STAGE_TRIPS_SQL}) WHERE pickup_zone_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY zone_id ORDER BY pickup_at) AS spell
    FROM gaps
)
SELECT zone_id, min(pickup_at) AS first_pickup, max(pickup_at) AS last_pickup, count(*) AS trips,
       {total("fare_amount")} AS total_fares
FROM numbered GROUP BY zone_id, spell
"""

STREAM_ZONE_VENUE_COUNTS_SQL = f"""
SELECT zone_id, total_venues, bar_venues, nightlife_tier FROM ({UPDATED_ZONE_DIMENSION_SQL})
"""

STREAM_QUESTION_HITS_SQL = f"""
SELECT asked_at::DATE AS asked_day, zone_id, count(*) AS hits, count(*) FILTER (hit_rank = 1) AS first_hits
FROM ({RANKED_ZONE_DOCUMENTS_SQL}) WHERE hit_rank <= 3 GROUP BY 1, 2
"""
