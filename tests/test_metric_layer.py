import csv
import io

import pytest

from tests.support import (
    make_df,
    get_physical_plan,
    collect_records,
    trip,
    collect_sorted_tuples,
)
from zonelytics.metrics.batch import answer_requests
from zonelytics.metrics.definitions import DIMENSIONS
from zonelytics.metrics.export import PREVIEW_CHARS, export_request
from zonelytics.metrics.layer import MetricLayer, MetricQueryError
from zonelytics.models.staging import clean_trips
from zonelytics.periods import REPORT_DATE, reporting_window
from zonelytics.session import setting
from zonelytics.sources.datasets import create_local_dataframe

REQUEST_SCHEMA = (
    "request_id int, metrics string, group_by string, order_by string, row_limit int"
)
TRIPS = [
    trip(fare_amount=10.0, tip_amount=5.0),
    trip("2026-04-01 09:00", fare_amount=30.0, tip_amount=None, payment_type=None),
    trip(pulocationid=2, fare_amount=0.0, tip_amount=1.0),
    trip(pulocationid=99, fare_amount=8.0, tip_amount=0.0),
    trip(pulocationid=None, fare_amount=2.0, tip_amount=4.0),
]
ZONES = [(1, "Alder", "North", "high"), (2, "Birch", "North", "low")]


def make_metric_layer(spark, trips=TRIPS, zones=ZONES):
    return MetricLayer(
        clean_trips(
            make_df(spark, "yellow_trips", trips), reporting_window(REPORT_DATE)
        ),
        lambda: create_local_dataframe(
            spark,
            zones,
            "zone_id bigint, zone_name string, borough string, nightlife_tier string",
        ),
    )


def read_exported_text(output_dir):
    return b"".join(
        part.read_bytes()
        for part in sorted((output_dir / "metric_result").glob("part-*"))
    ).decode()


def test_ratio_metrics_divide_sums_and_unmatched_trips_have_null_tier(spark):
    result_df = make_metric_layer(spark).query(
        "avg_tip_pct, total_trips", "pickup_zone__nightlife_tier", "-avg_tip_pct"
    )
    assert result_df.columns == [
        "pickup_zone__nightlife_tier",
        "avg_tip_pct",
        "total_trips",
    ]
    assert list(map(tuple, result_df.collect())) == [
        (None, 0.4, 2),
        ("high", 0.125, 2),
        ("low", None, 1),
    ]
    assert result_df.schema["total_trips"].metadata["comment"]


@pytest.mark.parametrize("dimension", DIMENSIONS)
def test_group_totals_sum_to_grand_total(spark, dimension):
    rows = collect_records(
        make_metric_layer(spark).query("total_trips,total_fares", dimension)
    )
    assert (
        sum(row["total_trips"] for row in rows),
        sum(row["total_fares"] for row in rows),
    ) == (5, 50.0)


def test_zones_are_loaded_only_for_zone_dimensions(spark):
    layer = MetricLayer(
        make_metric_layer(spark).trips, lambda: pytest.fail("the zones were loaded")
    )
    assert collect_sorted_tuples(
        layer.query("total_trips", "trip__payment_type", limit=1)
    ) == [(None, 1)]


def test_duplicate_zone_key_raises_instead_of_double_counting_trips(spark):
    with pytest.raises(Exception, match="zone 1 has several rows"):
        make_metric_layer(spark, zones=ZONES + ZONES[:1]).query(
            "total_trips", "pickup_zone__borough"
        ).collect()


def test_global_aggregate_returns_one_row_for_empty_input(spark):
    layer = make_metric_layer(spark, trips=[])
    assert collect_sorted_tuples(layer.query("total_trips,total_fares,avg_fare")) == [
        (0, None, None)
    ]
    [row] = collect_records(
        answer_requests(
            layer,
            create_local_dataframe(
                spark, [(1, "total_trips", "", "", 0)], REQUEST_SCHEMA
            ),
        ).results
    )
    assert (row["row_no"], row["total_trips"]) == (1, 0)


@pytest.mark.parametrize(
    "arguments, message",
    [
        ((" ,",), "at least one metric"),
        (("total_trips,total_distance",), "no metric 'total_distance'"),
        (("total_trips", "borough"), "no dimension 'borough'"),
        (("total_trips", "", "-avg_fare"), "Cannot order by 'avg_fare'"),
        (("total_trips", "", "", -1), "cannot be negative"),
    ],
)
def test_invalid_requests_raise_descriptive_errors(spark, arguments, message):
    with pytest.raises(MetricQueryError, match=message):
        make_metric_layer(spark).query(*arguments)


def test_batch_matches_individual_queries_and_reports_rejections(spark, either_join):
    valid_requests = [
        (
            "avg_fare,total_trips",
            "pickup_zone__zone_name,metric_time__month",
            "-total_trips",
            3,
        ),
        ("avg_tip_pct", "pickup_zone__borough,trip__payment_type", "avg_tip_pct", 0),
        ("total_revenue", "trip__pickup_hour", "-trip__pickup_hour", 1),
        ("total_tip_amount", "", "", 0),
    ]
    layer = make_metric_layer(spark)
    request_rows = [
        (n, *request)
        for n, request in enumerate([*valid_requests, ("nope", "", "", 0)])
    ]
    response = answer_requests(
        layer, create_local_dataframe(spark, request_rows, REQUEST_SCHEMA)
    )
    rows = collect_records(response.results.orderBy("row_no"))
    for index, request in enumerate(valid_requests):
        expected_df = layer.query(*request)
        assert [
            {name: row[name] for name in expected_df.columns}
            for row in rows
            if row["request_id"] == index
        ] == collect_records(expected_df)
    [(request_id, status, error)] = collect_sorted_tuples(response.rejected)
    assert (request_id, status, "'nope'" in error) == (4, "unknown_metric", True)


def test_batch_applies_per_request_filters(spark):
    filter_specs = [
        {"pickup_zone__borough": ["North"], "metric_time__month": ["2026-03-01"]},
        {},
        {"trip__pickup_hour": ["3"]},
        {"weather": ["rain"]},
        {
            "trip__pickup_hour": ["9", "12", "12"],
            "metric_time__month": ["2026-03-01", "2026-04-01"],
        },
        {"trip__payment_type": []},
    ]
    requests = [
        (n, "total_fares", "pickup_zone__zone_name", "-total_fares", 1, spec)
        for n, spec in enumerate(filter_specs)
    ]
    response = answer_requests(
        make_metric_layer(spark),
        create_local_dataframe(
            spark, requests, f"{REQUEST_SCHEMA}, filters map<string,array<string>>"
        ),
    )
    result_df = response.results.select(
        "request_id", "pickup_zone__zone_name", "pickup_zone__borough", "total_fares"
    )
    assert collect_sorted_tuples(result_df) == [
        (0, "Alder", None, 10.0),
        (1, "Alder", None, 40.0),
        (4, "Alder", None, 40.0),
    ]
    assert collect_sorted_tuples(response.rejected.drop("error")) == [
        (3, "unknown_dimension")
    ]


def test_export_writes_all_rows_and_returns_truncated_preview(spark, tmp_path):
    names = [
        'Say "when"',
        "A, B",
        " padded ",
        "Two\nlines",
        *(f"🙂 Zone {n:03} " * 9 for n in range(90)),
    ]
    zones = [(n, name, None, "low") for n, name in enumerate(names)]
    layer = make_metric_layer(
        spark, [trip(pulocationid=n) for n in range(len(names))], zones
    )
    [(row_count, char_count, preview)] = collect_sorted_tuples(
        export_request(layer, str(tmp_path), "total_trips", "pickup_zone__zone_name")
    )
    text = read_exported_text(tmp_path)
    assert list(csv.reader(io.StringIO(text))) == [
        ["pickup_zone__zone_name", "total_trips"],
        *([name, "1"] for name in sorted(names)),
    ]
    assert (row_count, char_count, preview) == (
        len(names),
        len(text),
        text[:PREVIEW_CHARS],
    )
    assert char_count > PREVIEW_CHARS


def test_failed_export_leaves_no_stale_rows(spark, tmp_path):
    export_request(make_metric_layer(spark), str(tmp_path), "total_trips,avg_fare")
    assert read_exported_text(tmp_path) == "total_trips,avg_fare\n5,10.0\n"
    with pytest.raises(MetricQueryError):
        export_request(make_metric_layer(spark), str(tmp_path), "nope")
    assert read_exported_text(tmp_path) == ""


def test_multi_partition_export_round_trips_as_csv(spark, tmp_path):
    layer = make_metric_layer(
        spark, [trip(f"2026-03-10 {hour:02}:00") for hour in range(24)]
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        export_request(layer, str(tmp_path), "total_trips", "trip__pickup_hour")
    assert len(list(tmp_path.glob("metric_result/part-*.csv"))) > 1
    exported_df = spark.read.csv(
        str(tmp_path / "metric_result"), header=True, inferSchema=True
    )
    assert collect_sorted_tuples(exported_df) == [(hour, 1) for hour in range(24)]


def test_limit_is_applied_before_shuffle(spark):
    requests_df = create_local_dataframe(
        spark,
        [(1, "total_trips", "metric_time__day", "-total_trips", 10)],
        REQUEST_SCHEMA,
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        answer_requests(make_metric_layer(spark), requests_df).results
    )


def test_unlimited_request_has_consistent_row_numbers_across_partitions(spark):
    layer = make_metric_layer(
        spark,
        [
            trip(f"2026-03-{1 + n % 28:02} {n % 23:02}:00", pulocationid=n % 3)
            for n in range(300)
        ],
    )
    request = ("total_trips", ",".join(DIMENSIONS), "-metric_time__day", 0)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result_df = answer_requests(
            layer, create_local_dataframe(spark, [(1, *request)], REQUEST_SCHEMA)
        ).results
        rows = sorted(
            collect_records(result_df.selectExpr("*", "spark_partition_id() AS task")),
            key=lambda row: row["row_no"],
        )
    assert len({row["task"] for row in rows}) > 4 and [
        row["row_no"] for row in rows
    ] == list(range(1, 301))
    expected_df = layer.query(*request)
    assert [
        {name: row[name] for name in expected_df.columns} for row in rows
    ] == collect_records(expected_df)
