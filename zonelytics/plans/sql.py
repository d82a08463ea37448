"""An independent DuckDB SQL implementation of the build report, used as a reference in tests."""

from zonelytics.models.sql import (
    DAILY_TRIP_METRICS_SQL,
    STAGE_TRIPS_SQL,
    STAGE_VENUES_SQL,
    ZONE_TRIP_STATS_SQL,
    ZONE_VENUE_COUNTS_SQL,
)

BUILD_MODELS_SQL = f"""
SELECT 'stage_trips' AS model, 'view' AS materialized, count(*) AS row_count FROM ({STAGE_TRIPS_SQL})
UNION ALL SELECT 'stage_venues', 'view', count(*) FROM ({STAGE_VENUES_SQL})
UNION ALL SELECT 'stage_zones', 'view', count(*) FROM taxi_zones
UNION ALL SELECT 'daily_trip_metrics', 'table', count(*) FROM ({DAILY_TRIP_METRICS_SQL})
UNION ALL SELECT 'zone_trip_stats', 'table', count(*) FROM ({ZONE_TRIP_STATS_SQL})
UNION ALL SELECT 'zone_venue_counts', 'table', count(*) FROM ({ZONE_VENUE_COUNTS_SQL})
UNION ALL SELECT 'date_spine', 'table', DATE '2027-12-31' - DATE '2024-01-01' + 1
"""
