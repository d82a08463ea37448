"""Tests for the physical plan properties that queries need to scale on a cluster."""

import re

import pytest

from tests.support import make_df, get_physical_plan, trip
from zonelytics.analytics import estimates, listings, proximity, venue_mix
from zonelytics.ingest.raw_trips import RawTripTable
from zonelytics.metrics import batch, reports
from zonelytics.models import staging, venue_marts
from zonelytics.operators import linkage
from zonelytics.periods import REPORT_DATE, reporting_window
from zonelytics.quality import trip_audits, zone_audits
from zonelytics.retrieval import grounding, search


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    trips_plan = get_physical_plan(reports.metrics_overall(spark, data_dir))
    assert "GreaterThanOrEqual(fare_amount,0.0)" in trips_plan
    assert "vendorid" not in trips_plan
    venues_plan = get_physical_plan(venue_marts.match_venues_to_zones(spark, data_dir))
    assert "IsNull(date_closed)" in venues_plan
    assert "LessThanOrEqual(latitude,40.92)" in venues_plan
    assert "fsq_category_labels" not in venues_plan


def test_staging_prunes_raw_table_partitions(spark, tmp_path):
    table = RawTripTable(spark, str(tmp_path))
    table.store({"2026-03": make_df(spark, "yellow_trips", [trip()])})
    plan = get_physical_plan(
        staging.clean_trips(table.read(), reporting_window(REPORT_DATE))
    )
    assert re.search(r"PartitionFilters: .*pickup_day#\d+ >= 2025-09-01", plan)


@pytest.mark.parametrize(
    "query",
    [
        venue_marts.match_venues_to_zones,
        search.search_zone_documents,
        search.embed_and_search_text,
        grounding.build_chat_prompts,
        grounding.generate_grounded_answers,
        trip_audits.fare_outliers,
    ],
    ids=lambda query: query.__name__,
)
def test_large_side_of_join_is_not_shuffled(spark, odd_dir, query):
    assert "Exchange" not in get_plan_operators(query(spark, odd_dir))


@pytest.mark.parametrize(
    "query",
    [
        reports.metrics_cube,
        reports.metrics_by_month,
        estimates.approx_distinct_routes,
        trip_audits.reversed_trip_revenue,
        zone_audits.zone_key_checks,
    ],
    ids=lambda query: query.__name__,
)
def test_trips_are_scanned_once(spark, odd_dir, query):
    assert (
        len(
            re.findall(
                r"ReadSchema: .*tpep_pickup_datetime",
                get_physical_plan(query(spark, odd_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        venue_marts.zone_dimension,
        proximity.nearest_zone_for_unmatched_venues,
        proximity.nearest_bar_to_lodging,
        venue_mix.zone_top_categories,
        search.search_zone_documents,
        search.approx_venue_search,
    ],
    ids=lambda query: query.__name__,
)
def test_no_cartesian_product_when_broadcast_is_disabled(
    spark, odd_dir, no_broadcast, query
):
    assert not {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BroadcastExchange",
    } & set(get_plan_operators(query(spark, odd_dir)))


def test_request_batch_scans_trips_once(spark, odd_dir, monkeypatch):
    plans = []
    original_materialize = batch.materialize
    monkeypatch.setattr(
        batch,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    plans.append(get_physical_plan(batch.answer_metric_requests(spark, odd_dir)))
    assert len(re.findall(r"ReadSchema: .*tpep_pickup_datetime", "".join(plans))) == 1


def test_listing_grid_cells_are_not_auto_broadcast(spark, odd_dir, monkeypatch):
    operators = set()
    original_materialize = linkage.materialize
    monkeypatch.setattr(
        linkage,
        "materialize",
        lambda df: operators.update(get_plan_operators(df)) or original_materialize(df),
    )
    listings.resolve_venue_listings(spark, odd_dir)
    assert "BroadcastExchange" not in operators
    assert "SortMergeJoin" in operators


def test_expensive_expressions_are_evaluated_once(spark, odd_dir):
    assert (
        get_physical_plan(venue_marts.match_venues_to_zones(spark, odd_dir)).count(
            "filter(_candidates"
        )
        == 1
    )
    assert (
        get_plan_operators(search.embed_and_search_text(spark, odd_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_top_zones_query_avoids_global_sort(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_plan_operators(
        reports.top_zones_by_trips(spark, odd_dir)
    )
