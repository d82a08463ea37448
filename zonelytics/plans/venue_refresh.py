"""The monthly venue pipeline: ingest a places release and refresh the zone document store."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.ingest.venues import extract_venues, apply_venue_updates
from zonelytics.models.profiles import compose_profiles
from zonelytics.models.venue_marts import counts_by_zone_id
from zonelytics.plans.build import VENUE_MART, VENUE_STAGING, BuildRun
from zonelytics.retrieval.stores import DocumentStore, deduplicate_zone_profiles
from zonelytics.sources.scratch import checkpoint_with_metrics
from zonelytics.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VenueRefreshResult:
    """Metrics for a completed refresh. `zones` contains each stored zone's document, outcome and venue counts."""

    venue_rows: int
    profiles: int
    zones: DataFrame


def refresh_venues(
    release_dir: str,
    extract_dir: str,
    venues: Table,
    zones: DataFrame,
    trip_stats: DataFrame,
    models_dir: str,
    store: DocumentStore,
    updates: DataFrame | None = None,
) -> VenueRefreshResult:
    """Extract the city's places, overwrite the venue table, rebuild the venue mart, and refresh the zone profiles.

    `updates` is an optional change log since the release. Each stage runs only if the previous one succeeded and
    replaces its table atomically, so an interrupted run leaves all tables readable and is safe to retry.
    A zone's outcome is `inserted`, `changed`, `unchanged`, or `stale` if it no longer has a profile.
    """
    # Without updates the extract and the venue table contain the same rows, so skip the redundant count.
    extract = extract_venues(
        venues.spark, release_dir, extract_dir, count_rows=updates is not None
    )
    raw_venues = venues.replace(
        extract if updates is None else apply_venue_updates(extract, updates)
    )

    build = BuildRun(
        venues.spark, models_dir, {"raw_venues": raw_venues, "raw_zones": zones}
    )
    build.add_layer(VENUE_STAGING)
    build.add_layer([VENUE_MART])
    build.raise_on_error()
    mart = build.relations[VENUE_MART.name]

    store.refresh(deduplicate_zone_profiles(compose_profiles(mart, trip_stats)))
    stored_zones = store.table.read().join(counts_by_zone_id(mart), "zone_id", "left")
    report, (profile_count,) = checkpoint_with_metrics(
        stored_zones.select(
            "zone_id",
            "document",
            F.col("last_refresh").alias("outcome"),
            *(
                F.zeroifnull(name).alias(name)
                for name in ("total_venues", "bar_venues")
            ),
        ),
        "count_if(outcome != 'stale')",
    )
    run = VenueRefreshResult(raw_venues.count(), profile_count, report)
    log.info(
        "%d venues in %s; %d profiles written to %s",
        run.venue_rows,
        venues.path,
        run.profiles,
        store.table.path,
    )
    return run
