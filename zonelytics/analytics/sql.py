"""What the exact analytics queries return, stated independently in DuckDB SQL. The tests compare the two."""

from zonelytics.models.sql import (
    IS_BAR,
    IS_LODGING,
    STAGE_TRIPS_SQL,
    STAGE_VENUES_SQL,
    VENUE_MATCHES_SQL,
    ZONE_EDGES_SQL,
    ZONE_LABELS_SQL,
    ZONE_TRIP_STATS_SQL,
    ZONE_VENUE_COUNTS_SQL,
    is_clean,
    total,
)

_WINDOW_DAYS = "range(DATE '2025-09-01', DATE '2026-09-01', INTERVAL 1 DAY)"

ROUTED_TRIPS_SQL = f"""
SELECT *, (epoch_us(dropoff_at) - epoch_us(pickup_at)) // 1000000 AS seconds
FROM ({STAGE_TRIPS_SQL}) WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
"""

READ_PICKUP_DAY_RANGE_SQL = f"""
SELECT tpep_pickup_datetime::DATE AS trip_date, pulocationid AS zone_id, count(*) AS total_trips,
       {total("fare_amount")} AS total_fares, count(*) FILTER (source_month > '2026-03') AS late_rows
FROM yellow_trips WHERE {is_clean("2026-03-09", "2026-03-16")} GROUP BY 1, 2
"""

ROLLING_ZONE_DEMAND_SQL = f"""
WITH clean AS ({STAGE_TRIPS_SQL}),
calendar AS (
    SELECT zone_id, unnest({_WINDOW_DAYS})::DATE AS trip_date
    FROM (SELECT DISTINCT pickup_zone_id AS zone_id FROM clean WHERE zone_id IS NOT NULL)
),
counted AS (
    SELECT zone_id, trip_date, count(pickup_at) AS trips
    FROM calendar LEFT JOIN clean ON zone_id = pickup_zone_id AND trip_date = pickup_at::DATE GROUP BY 1, 2
)
SELECT *, (sum(trips) OVER (days ROWS 6 PRECEDING))::BIGINT AS trips_7d,
       (sum(trips) OVER (days ROWS 27 PRECEDING))::BIGINT AS trips_28d, lag(trips, 7) OVER days AS trips_week_before
FROM counted WINDOW days AS (PARTITION BY zone_id ORDER BY trip_date)
"""

PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH trips AS ({STAGE_TRIPS_SQL}),
events AS (
    SELECT pickup_at AS instant, 1 AS step FROM trips UNION ALL SELECT dropoff_at, -1 FROM trips
    UNION ALL SELECT unnest({_WINDOW_DAYS}), 0
),
levels AS (SELECT instant, (sum(sum(step)) OVER (ORDER BY instant))::BIGINT AS under_way FROM events GROUP BY 1)
SELECT instant::DATE AS trip_date, max(under_way) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at, arg_min(under_way, instant) AS trips_at_midnight
FROM levels WHERE instant < DATE '2026-09-01' GROUP BY 1
"""

AIRPORT_TRIP_SHARE_SQL = f"""
WITH airports AS (SELECT zone_id FROM taxi_zones WHERE zone_name ILIKE '%airport%'),
trips AS (
    SELECT *, pickup_zone_id IN (FROM airports) AS leaves, dropoff_zone_id IN (FROM airports) AS arrives
    FROM ({STAGE_TRIPS_SQL})
)
SELECT date_trunc('month', pickup_at)::DATE AS trip_month, count(*) AS total_trips,
       count(*) FILTER (leaves) AS from_airport, count(*) FILTER (arrives) AS to_airport,
       count(*) FILTER (leaves OR arrives) AS airport_trips, airport_trips / total_trips AS trip_share,
       {total("if(leaves OR arrives, fare_amount, 0)")} / nullif({total("fare_amount")}, 0) AS fare_share
FROM trips GROUP BY 1
"""

CONGESTION_FEE_BY_MONTH_SQL = f"""
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS trip_month, borough, count(*) AS total_trips,
       count(cbd_congestion_fee) AS reported_trips, count(*) FILTER (cbd_congestion_fee > 0) AS charged_trips,
       {total("cbd_congestion_fee")} AS total_fee, charged_trips / nullif(reported_trips, 0) AS charged_share
FROM yellow_trips LEFT JOIN ({ZONE_LABELS_SQL}) ON pulocationid = zone_id WHERE {is_clean()} GROUP BY 1, 2
"""

ZONE_FLOW_MATRIX_SQL = f"""
WITH routes AS (
    SELECT pickup_zone_id AS a, dropoff_zone_id AS b, count(*) AS trips,
           list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS middle
    FROM ({ROUTED_TRIPS_SQL}) GROUP BY 1, 2
)
SELECT there.a AS pickup_zone_id, there.b AS dropoff_zone_id, there.trips AS total_trips,
       there.trips / sum(there.trips) OVER (PARTITION BY there.a) AS origin_share,
       (row_number() OVER (PARTITION BY there.a ORDER BY there.trips DESC, there.b))::INT AS destination_rank,
       there.middle AS median_seconds, coalesce(back.trips, 0) AS return_trips
FROM routes AS there LEFT JOIN routes AS back ON there.a = back.b AND there.b = back.a
"""

APPROX_BUSIEST_ROUTES_SQL = f"""
SELECT pickup_zone_id, dropoff_zone_id, count(*) AS estimated_trips
FROM ({ROUTED_TRIPS_SQL}) GROUP BY 1, 2 QUALIFY count(*) >= 0.002 * sum(count(*)) OVER ()
"""

VENUE_CATEGORY_TREE_SQL = f"""
WITH labels AS (
    SELECT venue_id, string_split(unnest(category_labels), ' > ') AS segments,
           generate_subscripts(category_labels, 1) AS place
    FROM ({STAGE_VENUES_SQL})
),
levels AS (SELECT *, generate_subscripts(segments, 1)::INT AS depth FROM labels)
SELECT array_to_string(segments[:depth], ' > ') AS path, depth,
       if(depth > 1, array_to_string(segments[:depth - 1], ' > '), NULL) AS parent_path,
       count(DISTINCT venue_id) AS venues, count(*) FILTER (place = 1) AS main_venues
FROM levels GROUP BY 1, 2, 3
"""

ZONE_TOP_CATEGORIES_SQL = f"""
SELECT zone_id,
       (row_number() OVER (PARTITION BY zone_id ORDER BY venues DESC, primary_category))::INT AS category_rank,
       primary_category, venues, venues / sum(venues) OVER (PARTITION BY zone_id) AS zone_share,
       zone_share / (sum(venues) OVER (PARTITION BY primary_category) / sum(venues) OVER ()) AS lift
FROM (
    SELECT zone_id, primary_category, count(*) AS venues FROM ({VENUE_MATCHES_SQL})
    WHERE primary_category IS NOT NULL GROUP BY 1, 2
)
QUALIFY category_rank <= 3
"""

VENUE_DEMAND_CORRELATION_SQL = f"""
WITH observed AS (
    SELECT counts.*, coalesce(total_trips, 0) AS total_trips, coalesce(late_night_trips, 0) AS late_night_trips,
           avg_tip_pct
    FROM (SELECT zone_id, sum(COLUMNS('_venues$')) FROM ({ZONE_VENUE_COUNTS_SQL}) GROUP BY 1) AS counts
    LEFT JOIN ({ZONE_TRIP_STATS_SQL}) USING (zone_id)
)
""" + " UNION ALL ".join(
    f"""
SELECT '{kind}_venues' AS venue_measure, '{measure}' AS trip_measure, count({measure}) AS zones,
       nullif(corr({kind}_venues, {measure}), 'NaN'::DOUBLE) AS correlation
FROM observed
"""
    for kind in (
        "total",
        "dining",
        "bar",
        "office",
        "retail",
        "lodging",
        "entertainment",
    )
    for measure in ("total_trips", "late_night_trips", "avg_tip_pct")
)

NEAREST_ZONE_FOR_UNMATCHED_VENUES_SQL = f"""
WITH unmatched AS (FROM ({STAGE_VENUES_SQL}) ANTI JOIN ({VENUE_MATCHES_SQL}) USING (venue_id)),
offsets AS (
    SELECT venue_id, zone_id, (longitude - x1) * 84400 AS px, (latitude - y1) * 111000 AS py,
           (x2 - x1) * 84400 AS dx, (y2 - y1) * 111000 AS dy,
           if(dx = 0 AND dy = 0, 0, greatest(0, least(1, (px * dx + py * dy) / (dx * dx + dy * dy)))) AS t,
           round(sqrt((px - t * dx) ** 2 + (py - t * dy) ** 2), 2) AS distance_m
    FROM unmatched JOIN ({ZONE_EDGES_SQL})
      ON latitude >= least(y1, y2) - 0.005 AND latitude <= greatest(y1, y2) + 0.005
)
SELECT venue_id, zone_id, distance_m
FROM unmatched LEFT JOIN (FROM offsets WHERE distance_m <= 500) USING (venue_id)
QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY distance_m, zone_id) = 1
"""

NEAREST_BAR_TO_LODGING_SQL = f"""
WITH lodgings AS (FROM ({STAGE_VENUES_SQL}) WHERE {IS_LODGING}), bars AS (FROM ({STAGE_VENUES_SQL}) WHERE {IS_BAR}),
pairs AS (
    SELECT a.venue_id, b.venue_id AS bar_id, round(2 * 6371000 * asin(sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude))
               * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)), 2) AS distance_m
    FROM lodgings AS a JOIN bars AS b ON b.latitude >= a.latitude - 0.01 AND b.latitude <= a.latitude + 0.01
    WHERE a.venue_id <> b.venue_id
)
SELECT venue_id AS lodging_id, bar_id, distance_m
FROM lodgings LEFT JOIN (FROM pairs WHERE distance_m <= 1000) USING (venue_id)
QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY distance_m, bar_id) = 1
"""

NIGHTLIFE_DISTRICTS_SQL = f"""
WITH RECURSIVE dense AS (
    SELECT floor(longitude * 512)::BIGINT AS cell_x, floor(latitude * 512)::BIGINT AS cell_y, count(*) AS bars
    FROM ({STAGE_VENUES_SQL}) WHERE {IS_BAR} GROUP BY 1, 2 QUALIFY bars >= greatest(2, avg(bars) OVER ())
),
reached(x, y, origin) AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] FROM dense
    UNION
    SELECT cell_x, cell_y, origin FROM reached JOIN dense ON abs(cell_x - x) <= 1 AND abs(cell_y - y) <= 1
)
SELECT cell_x, cell_y, bars, district[1] AS district_x, district[2] AS district_y,
       count(*) OVER (PARTITION BY district) AS district_cells,
       (sum(bars) OVER (PARTITION BY district))::BIGINT AS district_bars
FROM dense JOIN (SELECT x, y, min(origin) AS district FROM reached GROUP BY 1, 2) ON x = cell_x AND y = cell_y
"""

RESOLVE_VENUE_LISTINGS_SQL = f"""
WITH RECURSIVE venues AS (
    SELECT venue_id, date_refreshed, radians(venue_point.lat) AS lat, radians(venue_point.lon) AS lon,
           translate(trim(venue_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_name
    FROM ({STAGE_VENUES_SQL}) JOIN places ON venue_id = fsq_place_id
), links AS (
    SELECT a.venue_id AS one, b.venue_id AS other FROM venues AS a JOIN venues AS b USING (plain_name)
    WHERE plain_name <> '' AND round(2 * 6371000 * asin(sqrt(
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)), 2) <= 50
), reached(venue_id, member) AS (
    SELECT venue_id, venue_id FROM venues
    UNION
    SELECT venue_id, other FROM reached JOIN links ON one = member
)
SELECT reached.venue_id, first(member ORDER BY date_refreshed DESC NULLS LAST, member) AS main_id, count(*) AS listings
FROM reached JOIN venues ON venues.venue_id = member GROUP BY 1
"""
