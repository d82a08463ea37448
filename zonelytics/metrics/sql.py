"""What the metric queries return, stated independently in DuckDB SQL. The tests compare the two."""

from zonelytics.metrics.definitions import DIMENSIONS, METRICS
from zonelytics.models.sql import STAGE_TRIPS_SQL, ZONE_DIMENSION_SQL, total

_METRIC_AGGREGATES = f"""
count(pickup_at) AS total_trips, {total("total_amount")} AS total_revenue, {total("fare_amount")} AS total_fares,
{total("tip_amount")} AS total_tip_amount, total_fares / total_trips AS avg_fare,
total_tip_amount / nullif(total_fares, 0) AS avg_tip_pct
"""

_TRIPS = f"""
SELECT *, date_trunc('month', pickup_at)::DATE AS metric_time__month, pickup_at::DATE AS metric_time__day,
       payment_type AS trip__payment_type, hour(pickup_at)::INT AS trip__pickup_hour
FROM ({STAGE_TRIPS_SQL})
"""

_TRIPS_WITH_ZONES = f"""
SELECT *, zone_name AS pickup_zone__zone_name, borough AS pickup_zone__borough,
       nightlife_tier AS pickup_zone__nightlife_tier
FROM ({_TRIPS}) LEFT JOIN ({ZONE_DIMENSION_SQL}) ON pickup_zone_id = zone_id
"""

METRICS_OVERALL_SQL = f"SELECT {_METRIC_AGGREGATES} FROM ({_TRIPS})"

METRICS_BY_MONTH_SQL = f"""
WITH months AS (SELECT metric_time__month, {_METRIC_AGGREGATES} FROM ({_TRIPS}) GROUP BY 1)
SELECT months.*, months.total_trips - earlier.total_trips AS trips_change
FROM months LEFT JOIN months AS earlier ON months.metric_time__month = earlier.metric_time__month + INTERVAL 1 MONTH
"""

METRICS_BY_DAY_AND_PAYMENT_SQL = f"""
SELECT metric_time__day, trip__payment_type, {_METRIC_AGGREGATES} FROM ({_TRIPS}) GROUP BY 1, 2
"""

METRICS_BY_HOUR_SQL = (
    f"SELECT trip__pickup_hour, {_METRIC_AGGREGATES} FROM ({_TRIPS}) GROUP BY 1"
)

METRICS_BY_BOROUGH_SQL = f"SELECT pickup_zone__borough, {_METRIC_AGGREGATES} FROM ({_TRIPS_WITH_ZONES}) GROUP BY 1"

METRICS_BY_NIGHTLIFE_TIER_SQL = f"""
SELECT * EXCLUDE (total_revenue, avg_fare)
FROM (SELECT pickup_zone__nightlife_tier, {_METRIC_AGGREGATES} FROM ({_TRIPS_WITH_ZONES}) GROUP BY 1)
"""

TOP_ZONES_BY_TRIPS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_trips DESC, pickup_zone__zone_name NULLS FIRST))::INT AS row_no,
       pickup_zone__zone_name, total_trips, total_revenue, avg_fare
FROM (SELECT pickup_zone__zone_name, {_METRIC_AGGREGATES} FROM ({_TRIPS_WITH_ZONES}) GROUP BY 1) QUALIFY row_no <= 10
"""

METRICS_CUBE_SQL = f"""
SELECT concat_ws(',', if(grouping(trip_month) = 0, 'trip_month', NULL),
                 if(grouping(pickup_hour) = 0, 'pickup_hour', NULL), if(grouping(borough) = 0, 'borough', NULL),
                 if(grouping(nightlife_tier) = 0, 'nightlife_tier', NULL)) AS grouped_by,
       trip_month, pickup_hour, borough, nightlife_tier, {_METRIC_AGGREGATES}
FROM (SELECT *, metric_time__month AS trip_month, trip__pickup_hour AS pickup_hour FROM ({_TRIPS_WITH_ZONES}))
GROUP BY CUBE (trip_month, pickup_hour, borough, nightlife_tier) HAVING count(*) > 0
"""

WEEKDAY_WEEKEND_METRICS_SQL = f"""
WITH hours AS (
    SELECT if(isodow(pickup_at) > 5, 'weekend', 'weekday') AS day_type, trip__pickup_hour AS pickup_hour, {_METRIC_AGGREGATES}
    FROM ({_TRIPS}) GROUP BY 1, 2
),
calendar AS (
    SELECT if(isodow(day) > 5, 'weekend', 'weekday') AS day_type, count(*)::INT AS calendar_days
    FROM range(DATE '2025-09-01', DATE '2026-09-01', INTERVAL 1 DAY) AS days(day) GROUP BY 1
)
SELECT day_type, pickup_hour, total_trips, calendar_days, total_trips / calendar_days AS trips_per_day,
       avg_fare, avg_tip_pct
FROM hours JOIN calendar USING (day_type)
"""


def _parse_names(column: str) -> str:
    typed = f"list_transform(string_split(coalesce({column}, ''), ','), lambda name: trim(name, ' '))"
    return f"list_filter({typed}, lambda kept, place: kept <> '' AND list_position({typed}, kept) = place)"


_VALIDATED_REQUESTS = f"""
WITH parsed AS (
    SELECT *, {_parse_names("metrics")} AS metric_names, {_parse_names("group_by")} AS dimension_names,
           nullif(trim(order_by, ' '), '') AS ordering, starts_with(ordering, '-') AS descending,
           if(descending, ordering[2:], ordering) AS order_name
    FROM metric_requests
),
searched AS (
    SELECT *, list_filter(metric_names, lambda name: name NOT IN {tuple(METRICS)})[1] AS odd_metric,
           list_filter(dimension_names, lambda name: name NOT IN {tuple(DIMENSIONS)})[1] AS odd_dimension
    FROM parsed
)
SELECT *, CASE WHEN len(metric_names) = 0 THEN 'no_metric'
               WHEN odd_metric IS NOT NULL THEN 'unknown_metric'
               WHEN odd_dimension IS NOT NULL THEN 'unknown_dimension'
               WHEN NOT list_contains(metric_names || dimension_names, order_name) THEN 'bad_order'
               WHEN row_limit < 0 THEN 'bad_limit' ELSE 'ok' END AS status,
       CASE status WHEN 'unknown_metric' THEN odd_metric WHEN 'unknown_dimension' THEN odd_dimension END
           AS unknown_name
FROM searched
"""

VALIDATE_METRIC_REQUESTS_SQL = f"""
SELECT request_id, metric_names, dimension_names, status, unknown_name FROM ({_VALIDATED_REQUESTS})
"""


def _if_requested(names, requested: str) -> str:
    return ", ".join(
        f"if(list_contains({requested}, '{name}'), {name}, NULL) AS {name}"
        for name in names
    )


_SORT_KEYS = {
    **{name: f"round({name}, 6)" for name in METRICS},
    **{name: name for name in DIMENSIONS},
}
_REQUESTED_ORDER = ", ".join(
    f"if(ordering = '{name}', {key}, NULL) NULLS FIRST, if(ordering = '-{name}', {key}, NULL) DESC NULLS LAST"
    for name, key in _SORT_KEYS.items()
)
_TIE_BREAKERS = ", ".join(f"{name} NULLS FIRST" for name in DIMENSIONS)

ANSWER_METRIC_REQUESTS_SQL = f"""
WITH requests AS (FROM ({_VALIDATED_REQUESTS}) WHERE status = 'ok'),
seen AS (
    SELECT request_id, pickup_at, total_amount, fare_amount, tip_amount, {_if_requested(DIMENSIONS, "dimension_names")}
    FROM requests LEFT JOIN ({_TRIPS_WITH_ZONES}) ON true WHERE pickup_at IS NOT NULL OR len(dimension_names) = 0
),
grouped AS (
    SELECT request_id, {", ".join(DIMENSIONS)}, {_METRIC_AGGREGATES} FROM seen GROUP BY request_id, {", ".join(DIMENSIONS)}
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {_REQUESTED_ORDER}, {_TIE_BREAKERS}) AS row_no
    FROM grouped JOIN requests USING (request_id)
)
SELECT request_id, row_no, {", ".join(DIMENSIONS)}, {_if_requested(METRICS, "metric_names")}
FROM numbered WHERE coalesce(row_limit, 0) = 0 OR row_no <= row_limit
"""

METRIC_CATALOGUE_SQL = f"""
SELECT *, (SELECT count(*) FROM ({_VALIDATED_REQUESTS}) WHERE list_contains(metric_names, metric)) AS requests
FROM (VALUES
    ('total_trips', 'simple', 'Total trips', NULL, NULL),
    ('total_revenue', 'simple', 'Total revenue', NULL, NULL),
    ('total_fares', 'simple', 'Total fares', NULL, NULL),
    ('total_tip_amount', 'simple', 'Total tips', NULL, NULL),
    ('avg_fare', 'ratio', 'Average fare', 'total_fares', 'total_trips'),
    ('avg_tip_pct', 'ratio', 'Avg tip %', 'total_tip_amount', 'total_fares')
) AS governed(metric, kind, label, numerator, denominator)
JOIN (VALUES {", ".join(f"('{metric.name}', '{metric.description}')" for metric in METRICS.values())})
    AS wording(metric, description) USING (metric)
"""

EXPORT_METRIC_CSV_SQL = rf"""
WITH lines AS (
    SELECT pickup_zone__zone_name AS name, metric_time__month AS month, count(*) AS trips,
           concat(if(regexp_matches(name, '^$|[,"\r\n]'), '"' || replace(name, '"', '""') || '"', name),
                  ',', month, ',', trips, chr(10)) AS line
    FROM ({_TRIPS_WITH_ZONES}) GROUP BY 1, 2
)
SELECT result_rows, length(text) AS total_chars, left(text, 6000) AS csv_text
FROM (
    SELECT count(*) AS result_rows,
           concat('pickup_zone__zone_name,metric_time__month,total_trips', chr(10),
                  string_agg(line, '' ORDER BY trips DESC, name NULLS FIRST, month)) AS text
    FROM lines
)
"""
