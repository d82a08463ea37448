import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, trip, collect_sorted_tuples, write_file
from zonelytics.analytics.estimates import sample_trips_by_zone
from zonelytics.ingest.venues import CITY_BOUNDS
from zonelytics.operators.intervals import daily_peaks
from zonelytics.operators.joins import BROADCAST_BYTES_KEY, join_lookup, measure
from zonelytics.operators.linkage import linked_groups
from zonelytics.operators.merge import (
    DuplicateKeyError,
    latest_per_key,
    require_unique,
    upsert,
)
from zonelytics.operators.quantiles import exact_quantiles
from zonelytics.operators.sampling import stratified_sample
from zonelytics.periods import Period
from zonelytics.session import setting
from zonelytics.sources.datasets import create_local_dataframe
from zonelytics.sources.scratch import checkpoint_with_metrics


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, either_join, how):
    facts_df = spark.range(90, numPartitions=6).selectExpr(
        "nullif(if(id % 3 = 0, 1, id % 7), 6) AS key", "id"
    )
    lookup_df = create_local_dataframe(
        spark,
        [(1, "a"), (1, "b"), (2, None), (None, "c"), (50, "d")],
        "key bigint, value string",
    )
    assert collect_sorted_tuples(
        join_lookup(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(facts_df.join(lookup_df, "key", how))


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    lookup = measure(
        spark.range(1).selectExpr(
            "explode(sequence(1L, 100L)) AS id", "array(repeat('x', 1000)) AS text"
        )
    )
    assert lookup.rows == 100
    assert 100_000 < lookup.size_bytes < 120_000
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(spark.range(5), lookup, ["id"])
    )
    with setting(spark, BROADCAST_BYTES_KEY, "100000"):
        plan = get_physical_plan(join_lookup(spark.range(5), lookup, ["id"]))
    assert "Broadcast" not in plan
    assert "_salt" in plan


def test_broadcast_size_check_includes_hash_table_overhead(spark):
    narrow = measure(spark.range(5000))
    wide = measure(spark.range(5).selectExpr("repeat('x', 7992) AS text"))
    assert narrow.size_bytes == wide.size_bytes
    with setting(spark, BROADCAST_BYTES_KEY, "100000"):
        assert wide.fits_broadcast and not narrow.fits_broadcast


@pytest.mark.parametrize(
    ("kept", "expected"),
    [("id >= 0", [10, 1000]), ("id < 0", [0, None]), ("false", [0, None])],
)
def test_checkpoint_metrics_count_each_row_once(spark, kept, expected):
    counts_df = (
        spark.range(1000, numPartitions=6)
        .filter(kept)
        .selectExpr("id % 10 AS digit")
        .groupBy("digit")
        .count()
    )
    # A global sort reads its input twice because range partitioning samples it first.
    checkpointed_df, metrics = checkpoint_with_metrics(
        counts_df.orderBy("digit"), "count(*)", "sum(count)"
    )
    assert metrics == expected
    assert collect_sorted_tuples(checkpointed_df) == collect_sorted_tuples(counts_df)


def test_upsert_matches_null_keys(spark):
    target_df = create_local_dataframe(
        spark, [(1, "old"), (None, "old"), (2, "old")], "key int, value string"
    )
    changes_df = create_local_dataframe(
        spark, [(1, None), (None, "new"), (3, "new")], "key int, value string"
    )
    assert collect_sorted_tuples(upsert(target_df, changes_df, ["key"])) == [
        (None, "new"),
        (1, None),
        (2, "old"),
        (3, "new"),
    ]


def test_latest_per_key_preserves_null_values(spark):
    df = create_local_dataframe(
        spark,
        [("a", 2, 1, "x"), ("a", 2, 2, None), ("a", 1, 9, "y")],
        "k string, t int, n int, v string",
    )
    assert collect_sorted_tuples(latest_per_key(df, "k", ["t", "n"])) == [
        ("a", 2, 2, None)
    ]
    assert require_unique(df, "n") == 3
    with pytest.raises(DuplicateKeyError, match="such as 2"):
        require_unique(df, "t")


def test_exact_quantiles_match_nearest_rank_reference(spark):
    rng = random.Random(1)
    groups = {
        key: [rng.randint(-3, 9) for _ in range(size)]
        for key, size in ((None, 7), (1, 1), (2, 2), (3, 4), (4, 300))
    }
    df = create_local_dataframe(
        spark,
        [(k, v) for k, values in groups.items() for v in [*values, None]],
        "k int, v int",
    )
    probabilities = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    assert collect_sorted_tuples(
        exact_quantiles(df, ["k"], "v", probabilities, count="n")
    ) == [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values)) - 1]
                for p in probabilities.values()
            ),
        )
        for key, values in groups.items()
    ]


def test_daily_peaks_match_brute_force_counts(spark):
    rng = random.Random(2)
    base_time = datetime(2026, 3, 7)
    start_times = [
        base_time + timedelta(minutes=5 * rng.randrange(3 * 288)) for _ in range(250)
    ] + [base_time + timedelta(days=1)]
    intervals = [
        (start, start + timedelta(minutes=rng.choice([0, 5, 10, 60, 1440, 2000])))
        for start in start_times
    ]

    def count_active_intervals(timestamp):
        return sum(start <= timestamp < end for start, end in intervals)

    period = Period(date(2026, 3, 6), date(2026, 3, 14))
    expected = []
    for day in period.dates():
        timestamps = [
            datetime.combine(day, datetime.min.time()) + timedelta(minutes=5 * step)
            for step in range(288)
        ]
        peak_time = max(timestamps, key=count_active_intervals)
        expected.append(
            (
                day,
                count_active_intervals(peak_time),
                peak_time,
                count_active_intervals(timestamps[0]),
            )
        )
    intervals_df = create_local_dataframe(
        spark, intervals, "opens timestamp_ntz, closes timestamp_ntz"
    )
    assert (
        collect_sorted_tuples(daily_peaks(intervals_df, "opens", "closes", period))
        == expected
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, either_join):
    population_df = spark.range(600).selectExpr(
        "nullif(least(id div 5, 2), 0) AS stratum", "id"
    )

    def collect_sample(df, seed):
        return collect_sorted_tuples(
            stratified_sample(df, "stratum", "id", lambda _: F.lit(20), seed)
        )

    sample = collect_sample(population_df, 1)
    assert Counter((stratum, weight) for stratum, _, weight in sample) == {
        (None, 1.0): 5,
        (1, 1.0): 5,
        (2, 29.5): 20,
    }
    assert sample == collect_sample(population_df.repartition(5), 1)
    assert sample != collect_sample(population_df, 2)


def test_sample_matches_full_sort_by_hash(spark):
    population_df = spark.range(30_000).selectExpr("1 AS stratum", "id")
    sample_df = stratified_sample(
        population_df, "stratum", "id", lambda size: size / 10, seed=0
    )
    assert collect_sorted_tuples(sample_df.drop("weight")) == collect_sorted_tuples(
        population_df.orderBy(F.xxhash64(F.lit(0), "id")).limit(3000)
    )


def test_sample_raises_when_duplicate_keys_prevent_exact_size(spark):
    population_df = spark.range(30_000).selectExpr("1 AS stratum", "7 AS id")
    with pytest.raises(Exception, match="really unique"):
        stratified_sample(
            population_df, "stratum", "id", lambda size: size / 10, seed=0
        ).collect()


def test_trip_sample_is_independent_of_file_layout_and_row_order(spark, tmp_path):
    trips = [trip(fare_amount=float(i % 70)) for i in range(200)]
    write_file(tmp_path / "whole" / "yellow_trips.parquet", "yellow_trips", trips)
    for name, part in (("x", trips[:50:-1]), ("y", trips[:51])):
        write_file(
            tmp_path / "split" / "yellow_trips.parquet" / f"{name}.parquet",
            "yellow_trips",
            part,
        )
    single_file_sample, multi_file_sample = (
        collect_sorted_tuples(sample_trips_by_zone(spark, str(tmp_path / name)))
        for name in ("whole", "split")
    )
    assert single_file_sample == multi_file_sample and len(single_file_sample) == 30


@pytest.mark.parametrize("pairs_per_cell_pair", [1024, 4])
def test_linked_groups_match_brute_force_clustering(spark, pairs_per_cell_pair):
    rng = random.Random(3)
    cluster_origins = [
        (rng.choice("ab"), -73.95 + rng.random() / 250, 40.75 + rng.random() / 300)
        for _ in range(40)
    ]
    points = [
        (kind, lon + rng.random() / 5000, lat + rng.random() / 6000)
        for kind, lon, lat in cluster_origins * 8
    ]

    def is_linked(a, b):
        lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a[1:], *b[1:]))
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
        )
        haversine = math.sin((lat_a - lat_b) / 2) ** 2 + lon_term
        return (
            a[0] == b[0]
            and round(2 * 6371000 * math.asin(math.sqrt(haversine)), 2) <= 50
        )

    expected = []
    for point in points:
        connected_groups = [
            group
            for group in expected
            if any(is_linked(point, other) for other in group)
        ]
        expected = [
            *(group for group in expected if group not in connected_groups),
            {point}.union(*connected_groups),
        ]
    points_df = create_local_dataframe(
        spark, points + points[:5], "kind string, lon double, lat double"
    )
    actual = {}
    for *point, group in collect_sorted_tuples(
        linked_groups(points_df, 50, CITY_BOUNDS, pairs_per_cell_pair)
    ):
        actual.setdefault(group, set()).add(tuple(point))
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_points_link_transitively_at_any_bearing_only_within_radius(spark):
    points = []
    for hop_m in (49, 51):
        for bearing in range(0, 180, 10):
            lat_step, lon_step = (
                math.degrees(hop_m * trig_fn(math.radians(bearing)) / 6371000)
                for trig_fn in (math.cos, math.sin)
            )
            lon_step /= math.cos(math.radians(40.75))
            points += [
                (
                    f"{hop_m} {bearing}",
                    hop_m,
                    -73.95 + n * lon_step,
                    40.75 + n * lat_step,
                )
                for n in range(25)
            ]
    points_df = create_local_dataframe(
        spark, points, "kind string, hop_m int, lon double, lat double"
    )
    group_counts_df = (
        linked_groups(points_df, 50, CITY_BOUNDS)
        .groupBy("hop_m")
        .agg(F.count_distinct("group"))
    )
    assert collect_sorted_tuples(group_counts_df) == [(49, 18), (51, 18 * 25)]
