"""What the staging and mart queries return, stated independently in DuckDB SQL. The tests compare the two."""

from zonelytics.ingest.sql import (
    MERGE_PLACE_UPDATES_SQL,
    OPEN_IN_CITY,
    TRIPS_AFTER_REISSUE_SQL,
    ZONE_RINGS_SQL,
)


def is_clean(start: str = "2025-09-01", end: str = "2026-09-01") -> str:
    return (
        "fare_amount >= 0 AND trip_distance >= 0 AND tpep_pickup_datetime <= tpep_dropoff_datetime"
        f" AND tpep_pickup_datetime >= DATE '{start}' AND tpep_pickup_datetime < DATE '{end}'"
    )


def total(column: str) -> str:
    """The exact sum of a two-decimal column, as a double."""
    return f"sum(({column})::DECIMAL(18, 2))::DOUBLE"


def sum_cents(column: str) -> str:
    return f"sum(({column}::DECIMAL(18, 2) * 100)::BIGINT)"


def rounded_quotient(numerator: str, denominator: str) -> str:
    """A quotient with a denominator of at least 0, halves away from zero, in integer arithmetic."""
    return f"(sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)))::DOUBLE"


def has_label(prefix: str) -> str:
    return f"len(list_filter(category_labels, lambda path: starts_with(path, '{prefix}'))) > 0"


IS_BAR = has_label("Dining and Drinking > Bar")
IS_LODGING = has_label("Travel and Transportation > Lodging")

STAGE_TRIPS_SQL = f"""
SELECT vendorid AS vendor_id, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
       pulocationid AS pickup_zone_id, dolocationid AS dropoff_zone_id, payment_type, passenger_count,
       trip_distance, fare_amount, tip_amount, total_amount
FROM yellow_trips WHERE {is_clean()}
"""


def venues_sql(places: str) -> str:
    return f"""
SELECT fsq_place_id AS venue_id, name AS venue_name, latitude, longitude,
       struct_pack(lon := longitude, lat := latitude) AS venue_point, postcode, locality,
       fsq_category_labels AS category_labels, string_split(fsq_category_labels[1], ' > ')[1] AS primary_category
FROM {places} WHERE {OPEN_IN_CITY} AND name IS NOT NULL
"""


STAGE_VENUES_SQL = venues_sql("places")


def daily_mart_sql(trips: str, condition: str) -> str:
    return f"""
SELECT tpep_pickup_datetime::DATE AS trip_date, count(*) AS total_trips,
       {rounded_quotient(sum_cents("trip_distance"), "count(*)")} / 100 AS avg_distance,
       {rounded_quotient(sum_cents("fare_amount"), "count(*)")} / 100 AS avg_fare,
       {total("total_amount")} AS total_revenue
FROM {trips} WHERE {condition} GROUP BY 1
"""


DAILY_TRIP_METRICS_SQL = daily_mart_sql("yellow_trips", is_clean())

ZONE_TRIP_STATS_SQL = f"""
SELECT pickup_zone_id AS zone_id, count(*) AS total_trips,
       {rounded_quotient(sum_cents("fare_amount"), "count(*)")} / 100 AS avg_fare,
       {rounded_quotient("1000 * " + sum_cents("tip_amount"), sum_cents("fare_amount"))} / 10 AS avg_tip_pct,
       {rounded_quotient(sum_cents("trip_distance"), "count(*)")} / 100 AS avg_distance,
       count(*) FILTER (hour(pickup_at) NOT BETWEEN 5 AND 21) AS late_night_trips
FROM ({STAGE_TRIPS_SQL}) GROUP BY 1
"""

DAILY_TRIPS_ON_SPINE_SQL = f"""
SELECT day::DATE AS date_day, day >= DATE '2025-09-01' AND day < DATE '2026-09-01' AS in_window,
       coalesce(mart.total_trips, 0) AS total_trips, coalesce(total_revenue, 0) AS total_revenue,
       (sum(coalesce(mart.total_trips, 0)) OVER (PARTITION BY year(day), month(day) ORDER BY day))::BIGINT
           AS trips_month_to_date
FROM range(DATE '2024-01-01', DATE '2028-01-01', INTERVAL 1 DAY) AS spine(day)
LEFT JOIN ({DAILY_TRIP_METRICS_SQL}) AS mart ON trip_date = day
"""

MERGE_DAILY_METRICS_SQL = f"""
WITH former AS ({DAILY_TRIP_METRICS_SQL}),
revised AS ({daily_mart_sql(f"({TRIPS_AFTER_REISSUE_SQL})", is_clean("2025-10-01", "2026-10-01"))})
SELECT trip_date, revised.total_trips, revised.avg_distance, revised.avg_fare, revised.total_revenue,
       CASE WHEN former.total_trips IS NULL THEN 'inserted' WHEN revised.total_trips IS NULL THEN 'deleted'
            WHEN former IS DISTINCT FROM revised THEN 'updated' ELSE 'unchanged' END AS outcome
FROM former FULL JOIN revised USING (trip_date)
"""

ZONE_EDGES_SQL = f"""
SELECT zone_row, zone_id, zone_name, borough, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT zone_row, zone_id, zone_name, borough, unnest(rings) AS ring FROM ({ZONE_RINGS_SQL}))
)
"""


def zone_matches_sql(venues: str) -> str:
    """Venue and zone rows by a ray going north, against every edge at the venue's longitude."""
    return f"""
WITH crossings AS (
    SELECT venue_id, zone_row, zone_id, zone_name, borough,
           (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side,
           (x1 > longitude) <> (x2 > longitude) AND (side < 0) = (x2 > x1) AS crosses,
           side = 0 AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2) AS touches
    FROM ({venues}) JOIN ({ZONE_EDGES_SQL}) ON longitude >= least(x1, x2) AND longitude <= greatest(x1, x2)
),
inside AS (
    SELECT venue_id, zone_id, zone_name, borough FROM crossings
    GROUP BY venue_id, zone_row, zone_id, zone_name, borough
    HAVING count(*) FILTER (crosses) % 2 = 1 AND NOT bool_or(touches)
)
SELECT inside.*, category_labels, primary_category FROM inside JOIN ({venues}) USING (venue_id)
"""


VENUE_MATCHES_SQL = zone_matches_sql(STAGE_VENUES_SQL)

MATCH_VENUES_TO_ZONES_SQL = (
    f"SELECT venue_id, zone_id, zone_name, borough FROM ({VENUE_MATCHES_SQL})"
)


def venue_counts_sql(matches: str) -> str:
    return f"""
SELECT zone_id, zone_name, borough, count(*) AS total_venues,
       count(*) FILTER ({has_label("Dining and Drinking")}) AS dining_venues,
       count(*) FILTER ({IS_BAR}) AS bar_venues,
       count(*) FILTER ({has_label("Business and Professional Services > Office")}) AS office_venues,
       count(*) FILTER ({has_label("Retail")}) AS retail_venues,
       count(*) FILTER ({IS_LODGING}) AS lodging_venues,
       count(*) FILTER ({has_label("Arts and Entertainment")}) AS entertainment_venues
FROM ({matches}) GROUP BY ALL
"""


ZONE_VENUE_COUNTS_SQL = venue_counts_sql(VENUE_MATCHES_SQL)

ZONE_LABELS_SQL = "SELECT zone_id, min(zone_name) AS zone_name, min(borough) AS borough FROM taxi_zones GROUP BY 1"


def dimension_sql(matches: str) -> str:
    return f"""
SELECT zone_id, labels.zone_name, labels.borough, count(*) AS total_venues,
       count(*) FILTER ({IS_BAR}) AS bar_venues,
       ['low', 'medium', 'high'][1 + (bar_venues >= 50)::INT + (bar_venues >= 150)::INT] AS nightlife_tier
FROM ({matches}) JOIN ({ZONE_LABELS_SQL}) AS labels USING (zone_id) GROUP BY 1, 2, 3
"""


ZONE_DIMENSION_SQL = dimension_sql(VENUE_MATCHES_SQL)

UPDATED_ZONE_DIMENSION_SQL = dimension_sql(
    zone_matches_sql(venues_sql(f"({MERGE_PLACE_UPDATES_SQL})"))
)

ZONE_TIER_CHANGES_SQL = f"""
SELECT zone_id, coalesce(a.total_venues, 0) AS venues_before, coalesce(b.total_venues, 0) AS venues_after,
       coalesce(a.bar_venues, 0) AS bars_before, coalesce(b.bar_venues, 0) AS bars_after,
       a.nightlife_tier AS tier_before, b.nightlife_tier AS tier_after,
       CASE WHEN tier_before IS DISTINCT FROM tier_after THEN coalesce(total_trips, 0) ELSE 0 END AS trips_moved
FROM ({ZONE_DIMENSION_SQL}) AS a FULL JOIN ({UPDATED_ZONE_DIMENSION_SQL}) AS b USING (zone_id)
LEFT JOIN ({ZONE_TRIP_STATS_SQL}) USING (zone_id)
"""


def profile_facts_sql(venue_counts: str) -> str:
    return f"""
SELECT *, concat_ws(', ',
    if(bar_venues >= 150, 'one of the city''s busiest nightlife and bar districts', NULL),
    if(bar_venues BETWEEN 50 AND 149, 'an active nightlife scene', NULL),
    if(office_venues >= 400, 'a major office and business district', NULL),
    if(lodging_venues >= 40, 'a tourist and hotel hub', NULL),
    if(entertainment_venues >= 150, 'rich in arts and entertainment', NULL),
    if(dining_venues >= 800, 'a dining destination', NULL)
) AS tags
FROM ({venue_counts}) LEFT JOIN ({ZONE_TRIP_STATS_SQL}) USING (zone_id)
"""


def profile_text_sql(facts: str) -> str:
    return f"""
SELECT zone_id, zone_name, borough,
    printf('%s is a taxi zone in %s. ', coalesce(zone_name, 'unknown'), coalesce(borough, 'unknown'))
    || printf('It has %d venues: %d bars, %d dining spots, %d offices, %d retail stores, %d hotels or lodging, '
              || 'and %d arts and entertainment venues. ', total_venues, bar_venues, dining_venues,
              office_venues, retail_venues, lodging_venues, entertainment_venues)
    || if(tags = '', '', printf('It is known as %s. ', tags))
    || coalesce(
        printf('Over the last year it saw %,d taxi pickups (%,d late-night), with an average fare of $%s, '
               || 'average tip of %s%%, and average trip distance of %s miles.', total_trips, late_night_trips,
               avg_fare::VARCHAR, coalesce((avg_tip_pct + 0)::VARCHAR, 'unknown'), avg_distance::VARCHAR),
        'It saw no meaningful taxi pickup activity in the last year.') AS document
FROM ({facts})
"""


ZONE_PROFILE_FACTS_SQL = profile_facts_sql(ZONE_VENUE_COUNTS_SQL)

ZONE_PROFILE_TEXT_SQL = profile_text_sql(ZONE_PROFILE_FACTS_SQL)
