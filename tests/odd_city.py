"""Small synthetic city datasets, dense with edge cases that commonly break queries."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    BAR,
    LODGING,
    make_arrow_table,
    at,
    place,
    make_wkt_ring,
    trip,
    update,
    write_datasets,
    zone,
)

EDGE_CASE_ZONES = [
    zone(1, "Alder Airport", "North", (-74.0, 40.7, -73.9375, 40.75)),
    zone(1, "Alder Airport", "North", (-74.0, 40.7, -73.9375, 40.75)),
    zone(2, 'Birch, "Old"', "North", (-73.9375, 40.7, -73.875, 40.75)),
    zone(2, "Birch Annex", None, (-73.95, 40.72, -73.9, 40.74)),
    {
        **zone(3, "", "Süd"),
        "zone_geom": f" multipolygon ( ({make_wkt_ring(-74, 40.75, -73.9, 40.8)} ,\n{make_wkt_ring(-73.98, 40.76, -73.92, 40.79)}),"
        f"({make_wkt_ring(-73.96, 40.77, -73.94, 40.78)}) ) ",
    },
    zone(4, None, None, (-73.9, 40.75, -73.875, 40.8)),
    zone(5, "No Shape", "Süd", None),
    {**zone(6, "Not A Polygon", "Süd"), "zone_geom": "POINT(-73.95 40.75)"},
    zone(7, ' Line\nBreak, "Inn"', "North", (-73.98, 40.76, -73.96, 40.79)),
]

EDGE_CASE_PICKUPS = [
    *(
        "2025-08-31 23:59:59.999999",
        "2025-09-01 00:00",
        "2026-08-31 23:59:59.999999",
        "2026-09-01 00:00",
    ),
    *(
        "2026-03-08 01:50",
        "2026-03-08 02:30",
        "2025-11-02 01:30",
        "2026-03-09 00:00",
        "2026-03-15 23:45",
    ),
    *(
        "2026-03-10 04:30",
        "2026-03-10 05:00",
        "2026-03-10 05:30:00.000001",
        "2026-03-10 21:59",
        "2026-03-10 22:00",
    ),
    *(
        "2025-12-01 00:00",
        "2026-07-30 09:00",
        "2001-01-01 06:00",
        "2041-03-08 12:00",
        None,
    ),
]

EDGE_CASE_LABELS = [
    *(
        None,
        [],
        [None],
        [None, BAR],
        [BAR, BAR],
        [BAR, LODGING],
        [f"{BAR}becue"],
        [f"{LODGING} > Hostel"],
    ),
    *(
        ["retail"],
        ["Retail > "],
        [" > Retail"],
        [""],
        ["Retail > > Shop"],
        ["Arts and Entertainment", "Retail"],
    ),
]

EDGE_CASE_REQUESTS = [
    ("total_trips", None, None, None),
    (
        " avg_fare , avg_fare,,total_trips",
        "pickup_zone__borough, metric_time__day",
        " -avg_fare ",
        4,
    ),
    ("avg_tip_pct", "pickup_zone__zone_name,trip__payment_type", "avg_tip_pct", 0),
    (
        "total_revenue",
        "pickup_zone__zone_name,trip__pickup_hour",
        "-pickup_zone__zone_name",
        1000,
    ),
    ("total_fares", "pickup_zone__nightlife_tier,metric_time__month", "", 3),
    (" , ", "weather", None, 0),
    ("total_trips,Total_Fares,nope", "weather", None, 0),
    ("total_trips\t", "", "", 0),
    ("total_trips", "metric_time__day,weather", "nope", -1),
    ("total_trips", "", "-", 0),
    ("total_trips", "", "--total_trips", -1),
    ("total_trips", "", "total_trips", -1),
]


def _trips(rng, count, months):
    trips = []
    for _ in range(count):
        row = trip(
            rng.choice(EDGE_CASE_PICKUPS),
            minutes=rng.choice([-1, 0, 0.01, 10, 15, 30, 70, 3000]),
            source_month=rng.choice(months),
            vendorid=rng.choice([1, 1, 2, None]),
            passenger_count=rng.choice([1, 0, None]),
            trip_distance=rng.choice(
                [0.0, 0.5, 0.99, 0.35, 1.0, 90000.55, -0.01, None]
            ),
            pulocationid=rng.choice([1, 1, 1, 2, 3, 4, 5, 7, 99, None]),
            dolocationid=rng.choice([1, 2, 2, 3, 98, None]),
            payment_type=rng.choice([1, 1, 2, 77, None]),
            fare_amount=rng.choice(
                [0.0, 8.01, 8.02, 8.5, 9.0, 9.05, 9.95, 10.0, 7812.5, -0.01, None]
            ),
            tip_amount=rng.choice([0.0, 1.05, -3.0, None]),
            total_amount=rng.choice([12.35, -4.0, 0.0]),
            cbd_congestion_fee=rng.choice([0.75, -0.75, 0.0, None]),
        )
        if row["source_month"] == "2025-08":
            row.update(
                cbd_congestion_fee=None,
                **{rng.choice(["total_amount", "tpep_dropoff_datetime"]): None},
            )
        refund = {**row, "fare_amount": row["fare_amount"] and -row["fare_amount"]}
        trips += [
            row,
            *rng.choice([[], [], [row], [refund], [row, refund], [refund, refund]]),
        ]
    non_null_trips = [
        {**row, "source_month": "2026-08"}
        for row in trips[:80]
        if None not in row.values()
    ]
    return trips + non_null_trips


def _random_place_columns(rng):
    return {
        "lon": rng.choice(
            [
                -74.27,
                -74.28,
                None,
                *[-74.0, -73.9375, -73.98],
                *[rng.uniform(-74.01, -73.87)] * 14,
            ]
        ),
        "lat": rng.choice(
            [40.92, 0.0, None, *[40.7, 40.75, 40.77], *[rng.uniform(40.69, 40.81)] * 14]
        ),
        "labels": rng.choice(EDGE_CASE_LABELS),
        "name": rng.choice(
            ["Corner Bar", "Grand Hotel", "Shoe Shop", "", "東京", None]
        ),
        "date_closed": rng.choice([None] * 10 + ["", "2026-01-01"]),
        "postcode": rng.choice(["10001", " 10001", "", None]),
    }


def write_edge_case_datasets(output_dir):
    rng = random.Random(7)
    vectors = [[rng.choice([0.0, 0.25, -0.5]) for _ in range(32)] for _ in range(6)]
    updates = [
        update(
            n,
            f"2026-08-{rng.randint(5, 7):02} 10:00",
            f"p{rng.randint(270, 320)}",
            n % 5 == 0,
            **_random_place_columns(rng),
        )
        for n in range(90)
    ]
    questions = [
        "Tell me about Birch Annex",
        " \tquit\n",
        "EXIT",
        "",
        None,
        "quit now",
        " bars ",
        "¿?",
        "top 2 zones by tips",
    ]
    trips = _trips(rng, 500, ["2025-08", "2025-11", "2026-03", "2026-04"])
    data_dir = write_datasets(
        output_dir,
        yellow_trips=trips,
        places=[
            place(f"p{n}", source_file=n % 3 * 45, **_random_place_columns(rng))
            for n in range(300)
        ],
        place_updates=updates + updates[::4],
        taxi_zones=EDGE_CASE_ZONES,
        zone_documents=[
            {
                **zone(n, rng.choice(["Birch Annex", "", None])),
                "document": "Bars.\n🙂 " * 9 * (n % 4),
                "embedding": vectors[n % 4],
            }
            for n in range(9)
        ],
        venue_documents=[
            {
                "fsq_place_id": f"p{n * 11}",
                "document": "Old",
                "embedding": vectors[n % 2],
            }
            for n in range(30)
        ],
        zone_questions=[
            {
                "question_id": n,
                "asked_at": at("2026-08-30 23:00") + timedelta(hours=n),
                "question": questions[n % len(questions)],
                "n_results": rng.choice([None, 0, -1, 1, 3, 400]),
                "embedding": rng.choice([None, *vectors]),
                "tool_label": rng.choice(["metrics", "search", "Search", None]),
            }
            for n in range(45)
        ],
        metric_requests=[
            dict(
                zip(
                    ("request_id", "metrics", "group_by", "order_by", "row_limit"),
                    (n, *request),
                )
            )
            for n, request in enumerate(EDGE_CASE_REQUESTS)
        ],
    )
    unchanged_trips = [row for row in trips[::2] if row["source_month"] == "2026-03"]
    late_trips = make_arrow_table(
        "yellow_trips", unchanged_trips + _trips(rng, 40, ["2026-03", "2026-09"])
    )
    drifted_types = {"passenger_count": pa.float64(), "payment_type": pa.int32()}
    drifted_schema = pa.schema(
        [
            (field.name, drifted_types.get(field.name, field.type))
            for field in reversed(late_trips.schema)
        ]
    )
    pq.write_table(
        late_trips.select(drifted_schema.names).cast(drifted_schema),
        output_dir / "late_trip_files.parquet",
    )
    return data_dir
