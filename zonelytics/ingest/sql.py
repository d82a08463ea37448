"""Independent DuckDB SQL reference implementations of the ingest queries. Tests compare the two results."""

from zonelytics.sources.schemas import TRIP_COLUMNS, VENUE_COLUMNS

PROJECTED_TRIP_COLUMNS = ", ".join(TRIP_COLUMNS)
PROJECTED_VENUE_COLUMNS = ", ".join(VENUE_COLUMNS)

OPEN_IN_CITY = "date_closed IS NULL AND latitude BETWEEN 40.49 AND 40.92 AND longitude BETWEEN -74.27 AND -73.68"

UNION_DRIFTED_TRIP_FILES_SQL = f"""
SELECT 'first' AS delivery, source_month, {PROJECTED_TRIP_COLUMNS} FROM yellow_trips
UNION ALL
SELECT 'late', source_month, {PROJECTED_TRIP_COLUMNS} FROM late_trip_files
"""

TRIPS_AFTER_REISSUE_SQL = f"""
SELECT source_month, {PROJECTED_TRIP_COLUMNS} FROM yellow_trips
WHERE source_month NOT IN (SELECT source_month FROM late_trip_files)
UNION ALL
SELECT source_month, {PROJECTED_TRIP_COLUMNS} FROM late_trip_files
"""

REPLACE_REISSUED_MONTHS_SQL = f"""
WITH earlier AS (SELECT source_month, {PROJECTED_TRIP_COLUMNS} FROM yellow_trips),
later AS ({TRIPS_AFTER_REISSUE_SQL}),
tagged AS (
    SELECT source_month, 'before' AS tag FROM earlier
    UNION ALL SELECT source_month, 'after' FROM later
    UNION ALL SELECT source_month, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT source_month, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
)
SELECT source_month,
       CASE WHEN source_month NOT IN (SELECT source_month FROM late_trip_files) THEN 'kept'
            WHEN source_month IN (SELECT source_month FROM yellow_trips) THEN 'replaced'
            ELSE 'added' END AS load_action,
       count(*) FILTER (tag = 'before') AS rows_before, count(*) FILTER (tag = 'after') AS rows_after,
       count(*) FILTER (tag = 'removed') AS rows_removed, count(*) FILTER (tag = 'added') AS rows_added
FROM tagged GROUP BY source_month
"""

APPLY_TRIP_RETENTION_SQL = " UNION ALL ".join(
    f"""
SELECT DATE '{run_date}' AS run_date, DATE '{cutoff}' AS cutoff,
       count(*) FILTER (expired) AS rows_deleted, count(DISTINCT pickup::DATE) FILTER (expired) AS days_deleted,
       count(*) FILTER (expired IS NOT TRUE) AS rows_left, count(*) FILTER (pickup IS NULL) AS null_pickups_left,
       min(pickup) FILTER (NOT expired) AS earliest_pickup
FROM (SELECT tpep_pickup_datetime AS pickup, pickup < DATE '{cutoff}' AS expired FROM yellow_trips)
WHERE pickup IS NULL OR pickup >= DATE '{previous_cutoff}'
"""
    for run_date, cutoff, previous_cutoff in (
        ("2026-09-12", "2025-09-01", "-infinity"),
        ("2026-12-05", "2025-12-01", "2025-09-01"),
        ("2027-01-02", "2026-01-01", "2025-12-01"),
    )
)

MERGE_PLACE_UPDATES_SQL = f"""
WITH winners AS (
    FROM place_updates
    QUALIFY row_number() OVER (PARTITION BY fsq_place_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT {PROJECTED_VENUE_COLUMNS}, 'release' AS origin FROM places
WHERE {OPEN_IN_CITY} AND fsq_place_id NOT IN (SELECT fsq_place_id FROM winners)
UNION ALL
SELECT {PROJECTED_VENUE_COLUMNS}, 'update' FROM winners WHERE {OPEN_IN_CITY} AND NOT is_deleted
"""

# Each zone row with its rings as lists of [lon, lat]. Assumes that polygon WKT is well formed.
ZONE_RINGS_SQL = r"""
SELECT row_number() OVER (ORDER BY zone_id, zone_name, borough, zone_geom) AS zone_row, *,
       CASE WHEN regexp_matches(zone_geom, '(?i)^\s*(MULTI)?POLYGON\s*\(') THEN list_transform(
           regexp_extract_all(zone_geom, '\(([^()]+)\)', 1),
           lambda ring: list_transform(string_split(ring, ','), lambda pair: regexp_extract_all(pair, '\S+')::DOUBLE[])
       ) END AS rings
FROM taxi_zones
"""

LOAD_ZONE_POLYGONS_SQL = rf"""
WITH shapes AS (
    SELECT zone_id, rings,
           CASE WHEN rings IS NOT NULL THEN len(regexp_extract_all(zone_geom, '\(\s*\(\s*[^(\s]')) END AS parts,
           list_transform(flatten(rings), lambda pair: pair[1]) AS lons,
           list_transform(flatten(rings), lambda pair: pair[2]) AS lats
    FROM ({ZONE_RINGS_SQL})
)
SELECT zone_id, count(*) AS source_rows, count(*) FILTER (rings IS NULL) AS rows_without_shape,
       coalesce(sum(parts), 0)::BIGINT AS polygons, coalesce(sum(len(rings) - parts), 0)::BIGINT AS holes,
       coalesce(sum(len(lons)), 0)::BIGINT AS points,
       min(list_min(lons)) AS min_lon, max(list_max(lons)) AS max_lon,
       min(list_min(lats)) AS min_lat, max(list_max(lats)) AS max_lat
FROM shapes GROUP BY zone_id
"""

VENUE_HISTORY_SQL = f"""
WITH states AS (
    SELECT *, (NOT is_deleted AND {OPEN_IN_CITY}) IS TRUE AS is_live,
           if(is_live, to_json(row(name, latitude, longitude, fsq_category_labels))::VARCHAR, NULL) AS tracked
    FROM (
        SELECT {PROJECTED_VENUE_COLUMNS}, NULL::TIMESTAMP AS changed_at, false AS is_deleted FROM places
        UNION ALL
        SELECT {PROJECTED_VENUE_COLUMNS}, changed_at, is_deleted FROM place_updates
        QUALIFY row_number() OVER (PARTITION BY fsq_place_id, changed_at ORDER BY update_id DESC) = 1
    )
), starts AS (
    FROM states
    QUALIFY is_live AND tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY fsq_place_id ORDER BY changed_at NULLS FIRST)
), versions AS (
    SELECT a.*, b.changed_at AS valid_to,
           CASE WHEN b.is_deleted THEN 'deleted' WHEN b.date_closed IS NOT NULL THEN 'closed'
                WHEN b.is_live THEN 'changed' WHEN NOT b.is_live THEN 'left_city' END AS ended_by
    FROM starts AS a LEFT JOIN states AS b ON a.fsq_place_id = b.fsq_place_id
        AND b.changed_at > coalesce(a.changed_at, '-infinity') AND b.tracked IS DISTINCT FROM a.tracked
    QUALIFY row_number() OVER (PARTITION BY a.fsq_place_id, a.changed_at ORDER BY b.changed_at) = 1
)
SELECT fsq_place_id, (row_number() OVER (PARTITION BY fsq_place_id ORDER BY changed_at NULLS FIRST))::INT AS version_no,
       name, latitude, longitude, fsq_category_labels, changed_at AS valid_from, valid_to, ended_by
FROM versions
"""
