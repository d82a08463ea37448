"""What the quality queries return, stated independently in DuckDB SQL. The tests compare the two."""

from zonelytics.ingest.sql import PROJECTED_TRIP_COLUMNS
from zonelytics.models.sql import (
    DAILY_TRIP_METRICS_SQL,
    MATCH_VENUES_TO_ZONES_SQL,
    STAGE_TRIPS_SQL,
    ZONE_TRIP_STATS_SQL,
    ZONE_VENUE_COUNTS_SQL,
    is_clean,
    total,
)


def _test_results_sql(*tests: tuple[str, str, str, str]) -> str:
    """One row per test, given as the relation that it reads, its name, severity and failure condition."""
    return " UNION ALL ".join(f"""
SELECT '{layer}' AS layer, '{name}' AS test_name, '{severity}' AS severity, count(*) AS rows_checked,
       count(*) FILTER (offends) AS failures,
       if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
FROM (SELECT {condition} AS offends FROM {layer})
""" for layer, name, severity, condition in tests)


RUN_DATA_TESTS_SQL = f"""
WITH raw AS (FROM yellow_trips), staging AS ({STAGE_TRIPS_SQL}), mart AS ({DAILY_TRIP_METRICS_SQL})
""" + _test_results_sql(
    ("raw", "pickup_not_null", "error", "tpep_pickup_datetime IS NULL"),
    ("raw", "dropoff_not_null", "error", "tpep_dropoff_datetime IS NULL"),
    ("raw", "total_not_null", "error", "total_amount IS NULL"),
    ("staging", "pickup_not_null", "error", "pickup_at IS NULL"),
    ("staging", "fare_min_0", "error", "fare_amount < 0"),
    ("staging", "distance_min_0", "error", "trip_distance < 0"),
    ("staging", "dropoff_after_pickup", "warn", "dropoff_at < pickup_at"),
    ("mart", "date_not_null", "error", "trip_date IS NULL"),
    ("mart", "date_unique", "error", "row_number() OVER (PARTITION BY trip_date) = 2"),
)

RUN_ZONE_MART_TESTS_SQL = f"""
WITH zone_venue_counts AS ({ZONE_VENUE_COUNTS_SQL}), zone_trip_stats AS ({ZONE_TRIP_STATS_SQL})
""" + _test_results_sql(
    ("zone_venue_counts", "zone_not_null", "error", "zone_id IS NULL"),
    (
        "zone_venue_counts",
        "zone_unique",
        "warn",
        "row_number() OVER (PARTITION BY zone_id) = 2",
    ),
    (
        "zone_venue_counts",
        "kinds_within_total",
        "error",
        "dining_venues NOT BETWEEN bar_venues AND total_venues",
    ),
    ("zone_trip_stats", "zone_not_null", "warn", "zone_id IS NULL"),
    (
        "zone_trip_stats",
        "zone_unique",
        "error",
        "row_number() OVER (PARTITION BY zone_id) = 2",
    ),
    (
        "zone_trip_stats",
        "tip_pct_0_to_100",
        "warn",
        "avg_tip_pct NOT BETWEEN 0 AND 100",
    ),
)

QUARANTINE_BAD_TRIPS_SQL = f"""
SELECT source_month, {PROJECTED_TRIP_COLUMNS}, list_filter([
    CASE WHEN fare_amount IS NULL THEN 'null_fare' WHEN fare_amount < 0 THEN 'negative_fare' END,
    CASE WHEN trip_distance IS NULL THEN 'null_distance' WHEN trip_distance < 0 THEN 'negative_distance' END,
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
         WHEN tpep_pickup_datetime::DATE NOT BETWEEN '2025-09-01' AND '2026-08-31' THEN 'outside_window' END,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff'
         WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM yellow_trips WHERE ({is_clean()}) IS NOT TRUE
"""

PUBLISH_CHECKED_MONTHS_SQL = f"""
SELECT source_month, count(*) AS raw_rows, raw_rows - count(tpep_pickup_datetime) AS null_pickups,
       raw_rows - count(tpep_dropoff_datetime) AS null_dropoffs, raw_rows - count(total_amount) AS null_totals,
       count(*) FILTER (tpep_dropoff_datetime < tpep_pickup_datetime) AS wrong_order,
       CASE WHEN greatest(null_pickups, null_dropoffs, null_totals) > 0 THEN 'held'
            WHEN wrong_order > 0 THEN 'warned' ELSE 'passed' END AS status,
       if(status = 'held', 0, count(*) FILTER ({is_clean()})) AS published_rows
FROM yellow_trips GROUP BY source_month
"""

STRAY_TRIP_AUDIT_SQL = """
WITH filed AS (
    SELECT source_month, tpep_pickup_datetime::DATE AS day, strftime(day, '%Y-%m') AS pickup_month FROM yellow_trips
)
SELECT source_month, pickup_month, count(*) AS raw_rows, count(DISTINCT day) AS pickup_days,
       date_diff('month', min(day), (source_month || '-01')::DATE)::INT AS months_late,
       if(pickup_month IS NULL, NULL, sum(count(*)) OVER (PARTITION BY pickup_month) >= 1000) AS month_looks_loaded,
       pickup_month IN (SELECT source_month FROM filed) AS month_has_file
FROM filed GROUP BY source_month, pickup_month
"""

DUPLICATE_TRIP_AUDIT_SQL = f"""
WITH numbered AS (
    SELECT source_month, total_amount, row_number() OVER copies AS copy, rank() OVER copies AS file_rank
    FROM yellow_trips WINDOW copies AS (PARTITION BY {PROJECTED_TRIP_COLUMNS} ORDER BY source_month)
)
SELECT source_month, count(*) AS raw_rows, count(*) FILTER (copy > 1) AS surplus_rows,
       count(*) FILTER (file_rank > 1) AS from_earlier_file,
       coalesce({total("if(copy > 1, total_amount, NULL)")}, 0) AS surplus_amount
FROM numbered GROUP BY source_month
"""

TRIP_COLUMN_PROFILE_SQL = """
WITH cells AS (
    FROM yellow_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
        congestion_surcharge, airport_fee, cbd_congestion_fee))
)
SELECT source_month, column_name, count(*) AS raw_rows, count(*) - count(value) AS null_rows,
       count(*) FILTER (value < 0) AS negative_rows, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value,
       CASE sign(count(value)) - lag(sign(count(value))) OVER (PARTITION BY column_name ORDER BY source_month)
            WHEN 1 THEN 'appeared' WHEN -1 THEN 'vanished' END AS drift
FROM cells GROUP BY source_month, column_name
"""

REVERSED_TRIP_REVENUE_SQL = f"""
WITH keyed AS (
    SELECT *, struct_pack(vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                          fare := abs(fare_amount)) AS trip
    FROM yellow_trips
),
trips AS (SELECT *, row_number() OVER (PARTITION BY trip) AS copy FROM keyed WHERE {is_clean()}),
refunds AS (SELECT trip, row_number() OVER (PARTITION BY trip) AS copy FROM keyed WHERE fare_amount < 0)
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS trip_month, count(*) AS total_trips,
       count(refunds.copy) AS cancelled_trips, {total("fare_amount")} AS total_fares,
       {total("if(refunds.copy IS NULL, 0, fare_amount)")} AS cancelled_fares,
       {total("if(refunds.copy IS NULL, fare_amount, 0)")} AS net_fares
FROM trips LEFT JOIN refunds ON trips.trip IS NOT DISTINCT FROM refunds.trip AND trips.copy = refunds.copy
GROUP BY 1
"""

FARE_OUTLIERS_SQL = f"""
WITH trips AS (
    SELECT *, floor(trip_distance)::BIGINT AS mile_band, fare_amount::DECIMAL(18, 2) AS fare FROM ({STAGE_TRIPS_SQL})
),
bands AS (
    SELECT mile_band, list(fare ORDER BY fare)[ceil(count(*) / 4)::BIGINT] AS low,
           list(fare ORDER BY fare)[ceil(3 * count(*) / 4)::BIGINT] AS high, high + 3 * (high - low) AS bound
    FROM trips GROUP BY 1 HAVING count(*) >= 20
)
SELECT pickup_at, pickup_zone_id, trip_distance, fare_amount, mile_band,
       low::DOUBLE AS q1, high::DOUBLE AS q3, bound::DOUBLE AS fence
FROM trips JOIN bands USING (mile_band) WHERE fare > bound
"""

ZONE_KEY_CHECKS_SQL = f"""
WITH trips AS ({STAGE_TRIPS_SQL}), mart AS ({ZONE_VENUE_COUNTS_SQL}),
found AS (
    SELECT 'repeated_in_source' AS check_name, zone_id, count(*) AS n FROM taxi_zones GROUP BY 2 HAVING n > 1
    UNION ALL SELECT 'repeated_in_mart', zone_id, count(*) AS n FROM mart GROUP BY 2 HAVING n > 1
    UNION ALL SELECT 'unknown_pickup_zone', pickup_zone_id, count(*)
              FROM trips ANTI JOIN taxi_zones ON pickup_zone_id = zone_id GROUP BY 2
    UNION ALL SELECT 'unknown_dropoff_zone', dropoff_zone_id, count(*)
              FROM trips ANTI JOIN taxi_zones ON dropoff_zone_id = zone_id GROUP BY 2
    UNION ALL SELECT 'pickup_zone_without_venues', pickup_zone_id, count(*) FROM trips
              WHERE pickup_zone_id IN (SELECT zone_id FROM taxi_zones EXCEPT SELECT zone_id FROM mart) GROUP BY 2
)
SELECT * FROM found WHERE zone_id IS NOT NULL
"""

VENUE_LOSS_REPORT_SQL = f"""
SELECT source_file,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
            WHEN latitude < 40.49 OR latitude > 40.92 OR longitude < -74.27 OR longitude > -73.68 THEN 'outside_box'
            WHEN date_closed IS NOT NULL THEN 'closed' WHEN name IS NULL THEN 'no_name'
            WHEN zones > 1 THEN 'several_zones' WHEN zones = 1 THEN 'one_zone' ELSE 'no_zone' END AS outcome,
       count(*) AS places, count(*) FILTER (coalesce(list_count(fsq_category_labels), 0) = 0) AS unlabelled
FROM places
LEFT JOIN (SELECT venue_id, count(*) AS zones FROM ({MATCH_VENUES_TO_ZONES_SQL}) GROUP BY 1) ON venue_id = fsq_place_id
GROUP BY 1, 2
"""
