"""Check every query that has an exact result against its independent DuckDB SQL reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from zonelytics.analytics import (
    demand,
    estimates,
    flows,
    listings,
    proximity,
    venue_mix,
)
from zonelytics.analytics import sql as analytics_sql
from zonelytics.ingest import history, reissues, trip_loads, venues, zones
from zonelytics.ingest import sql as ingest_sql
from zonelytics.metrics import batch, export, reports, requests
from zonelytics.metrics import sql as metrics_sql
from zonelytics.models import incremental, profiles, staging, trip_marts, venue_marts
from zonelytics.models import sql as models_sql
from zonelytics.plans import build
from zonelytics.plans import sql as plans_sql
from zonelytics.quality import publishing, suites, trip_audits, zone_audits
from zonelytics.quality import sql as quality_sql
from zonelytics.retrieval import grounding, search
from zonelytics.retrieval import sql as retrieval_sql
from zonelytics.streaming import (
    landing,
    question_hits,
    spells,
    trip_reports,
    venue_counts,
)
from zonelytics.streaming import sql as streaming_sql

REFERENCE_SQL_BY_QUERY = {
    reissues.union_drifted_trip_files: ingest_sql.UNION_DRIFTED_TRIP_FILES_SQL,
    reissues.replace_reissued_months: ingest_sql.REPLACE_REISSUED_MONTHS_SQL,
    trip_loads.apply_trip_retention: ingest_sql.APPLY_TRIP_RETENTION_SQL,
    venues.merge_place_updates: ingest_sql.MERGE_PLACE_UPDATES_SQL,
    history.venue_history: ingest_sql.VENUE_HISTORY_SQL,
    listings.resolve_venue_listings: analytics_sql.RESOLVE_VENUE_LISTINGS_SQL,
    zones.load_zone_polygons: ingest_sql.LOAD_ZONE_POLYGONS_SQL,
    incremental.merge_daily_metrics: models_sql.MERGE_DAILY_METRICS_SQL,
    incremental.zone_tier_changes: models_sql.ZONE_TIER_CHANGES_SQL,
    profiles.zone_profile_facts: models_sql.ZONE_PROFILE_FACTS_SQL,
    profiles.zone_profile_text: models_sql.ZONE_PROFILE_TEXT_SQL,
    staging.stage_trips: models_sql.STAGE_TRIPS_SQL,
    staging.stage_venues: models_sql.STAGE_VENUES_SQL,
    trip_marts.daily_trip_metrics: models_sql.DAILY_TRIP_METRICS_SQL,
    trip_marts.zone_trip_stats: models_sql.ZONE_TRIP_STATS_SQL,
    trip_marts.daily_trips_on_spine: models_sql.DAILY_TRIPS_ON_SPINE_SQL,
    venue_marts.match_venues_to_zones: models_sql.MATCH_VENUES_TO_ZONES_SQL,
    venue_marts.zone_venue_counts: models_sql.ZONE_VENUE_COUNTS_SQL,
    venue_marts.zone_dimension: models_sql.ZONE_DIMENSION_SQL,
    build.build_models: plans_sql.BUILD_MODELS_SQL,
    batch.answer_metric_requests: metrics_sql.ANSWER_METRIC_REQUESTS_SQL,
    export.export_metric_csv: metrics_sql.EXPORT_METRIC_CSV_SQL,
    reports.metrics_overall: metrics_sql.METRICS_OVERALL_SQL,
    reports.metrics_by_month: metrics_sql.METRICS_BY_MONTH_SQL,
    reports.metrics_by_day_and_payment: metrics_sql.METRICS_BY_DAY_AND_PAYMENT_SQL,
    reports.metrics_by_hour: metrics_sql.METRICS_BY_HOUR_SQL,
    reports.metrics_by_nightlife_tier: metrics_sql.METRICS_BY_NIGHTLIFE_TIER_SQL,
    reports.top_zones_by_trips: metrics_sql.TOP_ZONES_BY_TRIPS_SQL,
    reports.metrics_cube: metrics_sql.METRICS_CUBE_SQL,
    reports.weekday_weekend_metrics: metrics_sql.WEEKDAY_WEEKEND_METRICS_SQL,
    reports.metrics_by_borough: metrics_sql.METRICS_BY_BOROUGH_SQL,
    requests.validate_metric_requests: metrics_sql.VALIDATE_METRIC_REQUESTS_SQL,
    requests.metric_catalogue: metrics_sql.METRIC_CATALOGUE_SQL,
    publishing.quarantine_bad_trips: quality_sql.QUARANTINE_BAD_TRIPS_SQL,
    publishing.publish_checked_months: quality_sql.PUBLISH_CHECKED_MONTHS_SQL,
    suites.run_data_tests: quality_sql.RUN_DATA_TESTS_SQL,
    suites.run_zone_mart_tests: quality_sql.RUN_ZONE_MART_TESTS_SQL,
    trip_audits.stray_trip_audit: quality_sql.STRAY_TRIP_AUDIT_SQL,
    trip_audits.duplicate_trip_audit: quality_sql.DUPLICATE_TRIP_AUDIT_SQL,
    trip_audits.trip_column_profile: quality_sql.TRIP_COLUMN_PROFILE_SQL,
    trip_audits.reversed_trip_revenue: quality_sql.REVERSED_TRIP_REVENUE_SQL,
    trip_audits.fare_outliers: quality_sql.FARE_OUTLIERS_SQL,
    zone_audits.zone_key_checks: quality_sql.ZONE_KEY_CHECKS_SQL,
    zone_audits.venue_loss_report: quality_sql.VENUE_LOSS_REPORT_SQL,
    demand.read_pickup_day_range: analytics_sql.READ_PICKUP_DAY_RANGE_SQL,
    demand.airport_trip_share: analytics_sql.AIRPORT_TRIP_SHARE_SQL,
    demand.congestion_fee_by_month: analytics_sql.CONGESTION_FEE_BY_MONTH_SQL,
    demand.rolling_zone_demand: analytics_sql.ROLLING_ZONE_DEMAND_SQL,
    demand.peak_trips_in_progress: analytics_sql.PEAK_TRIPS_IN_PROGRESS_SQL,
    estimates.approx_busiest_routes: analytics_sql.APPROX_BUSIEST_ROUTES_SQL,
    flows.zone_flow_matrix: analytics_sql.ZONE_FLOW_MATRIX_SQL,
    proximity.nearest_zone_for_unmatched_venues: analytics_sql.NEAREST_ZONE_FOR_UNMATCHED_VENUES_SQL,
    proximity.nearest_bar_to_lodging: analytics_sql.NEAREST_BAR_TO_LODGING_SQL,
    proximity.nightlife_districts: analytics_sql.NIGHTLIFE_DISTRICTS_SQL,
    venue_mix.venue_demand_correlation: analytics_sql.VENUE_DEMAND_CORRELATION_SQL,
    venue_mix.venue_category_tree: analytics_sql.VENUE_CATEGORY_TREE_SQL,
    venue_mix.zone_top_categories: analytics_sql.ZONE_TOP_CATEGORIES_SQL,
    grounding.build_chat_prompts: retrieval_sql.BUILD_CHAT_PROMPTS_SQL,
    search.search_zone_documents: retrieval_sql.SEARCH_ZONE_DOCUMENTS_SQL,
    landing.stream_trip_ingest: streaming_sql.STREAM_TRIP_INGEST_SQL,
    landing.stream_trip_dedup: streaming_sql.STREAM_TRIP_DEDUP_SQL,
    question_hits.stream_question_hits: streaming_sql.STREAM_QUESTION_HITS_SQL,
    spells.stream_zone_activity_spells: streaming_sql.STREAM_ZONE_ACTIVITY_SPELLS_SQL,
    trip_reports.stream_daily_metrics: streaming_sql.STREAM_DAILY_METRICS_SQL,
    trip_reports.stream_borough_demand_windows: streaming_sql.STREAM_BOROUGH_DEMAND_WINDOWS_SQL,
    trip_reports.stream_quality_alerts: streaming_sql.STREAM_QUALITY_ALERTS_SQL,
    venue_counts.stream_zone_venue_counts: streaming_sql.STREAM_ZONE_VENUE_COUNTS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(spark, request, data_dir, odd_dir):
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""
    data_dirs = {"generated": data_dir, "odd": odd_dir}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(query, folder):
        assert_matches_sql(
            query(spark, data_dirs[folder]),
            data_dirs[folder],
            REFERENCE_SQL_BY_QUERY[query],
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["folder"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["generated", "odd"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query, folder):
    comparisons[query, folder].result()
