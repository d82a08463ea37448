"""Tests for the assistant. All questions, documents and model responses are synthetic."""

import re

import pytest

from tests.support import (
    BAR,
    make_df,
    at,
    place,
    collect_records,
    run_sql,
    trip,
    collect_sorted_tuples,
    write_datasets,
    zone,
)
from zonelytics.retrieval.assistant import (
    NO_RESULTS_REQUESTED_MESSAGE,
    answer_questions_with_tools,
)
from zonelytics.retrieval.evaluation import evaluate_assistant
from zonelytics.retrieval.grounding import (
    NO_EVIDENCE_MESSAGE,
    ask_model,
    generate_grounded_answers,
    grounded_answers,
)
from zonelytics.retrieval.sql import BUILD_CHAT_PROMPTS_SQL
from zonelytics.sources.datasets import create_local_dataframe

DOCUMENTS = [
    {
        **zone(1, "Alder", "North"),
        "document": "Loud at night. Full of bars.",
        "embedding": [1.0, 0.0],
    },
    {
        **zone(2, "Alder Quay", "South"),
        "document": "Calm streets. Two bars and a garden.",
        "embedding": [0.0, 1.0],
    },
]

CITY_DATASETS = {
    "zone_documents": DOCUMENTS,
    "taxi_zones": [
        zone(1, "Alder", "North"),
        zone(2, "Alder Quay", "South", (-73.9, 40.7, -73.8, 40.8)),
        zone(3, "St. Mary's", "South", None),
    ],
    "places": [place("a", labels=[BAR]), place("b", lon=-73.85)],
    "yellow_trips": [
        trip(),
        trip("2026-04-04 09:00", fare_amount=20.0, payment_type=2),
        trip(pulocationid=2, fare_amount=1000.0),
        trip("2026-01-05 23:00", pulocationid=3),
    ],
}

# Expected answer for each question. 2026-04-04 is a Saturday.
ANSWERS = {
    "How many trips began in Alder Quay in March?": "Total trips from Alder Quay in 2026-03: 1.",
    "How many trips began in Alder in June?": "Total trips from Alder in 2026-06: no trips.",
    "What is the average fare from ALDER? Thanks!": "Average fare from Alder: $15.00.",
    "Top two zones by fares": "Total fares by zone (highest 2): Alder Quay = $1,000.00; Alder = $30.00.",
    "Top 1 zones by fares in April 2026": "Total fares in 2026-04 by zone (highest 1): Alder = $20.00.",
    "The busiest zones": "Total trips by zone: Alder = 2; unknown = 1; Alder Quay = 1.",
    "Which hour has the lowest tip share?": "Avg tip % by hour (lowest 1): 12 = 0.4%.",
    "Total tips for North by month": "Total tips from North by month: 2026-03-01 = $2.00; 2026-04-01 = $2.00.",
    "Compare revenue in Alder and South on weekends": (
        "Total revenue from Alder on Sat, Sun: $13.00.\nTotal revenue from South on Sat, Sun: no trips."
    ),
    "How many cash trips by borough?": "Total trips with payment type 2 by borough: North = 1.",
    "Trips and revenue by borough and month": (
        "Total trips and Total revenue by month and borough: 2026-01-01, unknown = 1 and $13.00; "
        "2026-03-01, North = 1 and $13.00; 2026-03-01, South = 1 and $13.00; 2026-04-01, North = 1 and $13.00."
    ),
    "Mean fare since March": "Average fare in 2026-03, 2026-04, 2026-05, 2026-06, 2026-07, 2026-08: $343.33.",
    "Rides between January and March": "Total trips in 2026-01, 2026-02, 2026-03: 3.",
    "Rides after January and before April": "Total trips in 2026-02, 2026-03: 2.",
    "How many trips were made? In cash, please.": "Total trips with payment type 2: 1.",
    "How many bars are in Alder?": "Loud at night. Full of bars. [Alder]",
    "What about takings in winter?": "Total revenue in 2025-12, 2026-01, 2026-02: $13.00.",
    "How many rides at noon?": "Total trips at hour 12: 2.",
    "Fares after dark": "Total fares at hour 20, 21, 22, 23, 0, 1, 2, 3, 4, 5: $10.00.",
    "Describe Alder and give its tips": "Loud at night. Full of bars. [Alder]\nTotal tips from Alder: $4.00.",
    "Fares near garden": "Two bars and a garden. [Alder Quay]\nTotal fares from Alder Quay: $1,000.00.",
    "Tell me about Alder": "Loud at night. Full of bars. [Alder]",
    "Tell me about bars around South": "Two bars and a garden. [Alder Quay]",
    "Tell me about somewhere with bars": "Full of bars. [Alder]\nTwo bars and a garden. [Alder Quay]",
    "Tell me about beaches around North": NO_EVIDENCE_MESSAGE,
}

# Questions that must be rejected, mapped to a substring of the expected error message.
REFUSALS = {
    "How many trips began in St. Mary's?": "no figures for St. Mary's",
    "How many trips began in Atlantis?": "cannot express 'atlantis'",
    "How many trips in March 2024?": "no figures for March 2024",
    "What was the average tip?": "cannot express 'average tip'",
    "The highest fare by borough": "cannot express 'fare'",
    "Trips in summer in 2025": "no figures for that time",
    "What is the median fare from Alder?": "cannot express 'median fare'",
    "How many trips to Alder?": "cannot express 'to'",
    "Fares by hour. Only in the rain.": "cannot express 'only rain'",
    "How many is the total?": "at least one metric",
}


def question(question_id, text, embedding=(1.0, 0.0), **columns):
    return {
        "question_id": question_id,
        "asked_at": at("2026-08-01"),
        "question": text,
        "embedding": embedding,
        **columns,
    }


@pytest.fixture(scope="module")
def replies(spark, tmp_path_factory):
    questions = [
        question(question_id, text)
        for question_id, text in enumerate([*ANSWERS, *REFUSALS, " Quit ", None])
    ]
    questions += [
        question(100, "Any bars?", n_results=1),
        question(101, "Bars, please", n_results=0),
        question(102, "A calm garden", embedding=None, n_results=1),
    ]
    data_dir = write_datasets(
        tmp_path_factory.mktemp("city"), zone_questions=questions, **CITY_DATASETS
    )
    return {
        row["question"]: row
        for row in collect_records(answer_questions_with_tools(spark, data_dir))
    }


@pytest.mark.parametrize("text", ANSWERS)
def test_assistant_answers_from_metrics_and_documents(replies, text):
    assert (replies[text]["answer"], replies[text]["error"]) == (ANSWERS[text], None)


@pytest.mark.parametrize("text", REFUSALS)
def test_assistant_returns_error_for_unanswerable_questions(replies, text):
    assert replies[text]["answer"] is None and REFUSALS[text] in replies[text]["error"]


def test_search_respects_n_results_and_handles_null_embedding(replies):
    assert len(replies) == len(ANSWERS) + len(REFUSALS) + 3
    assert (replies["Any bars?"]["zone_ids"], replies["A calm garden"]["zone_ids"]) == (
        [1],
        [2],
    )
    assert (replies["Bars, please"]["answer"], replies["Bars, please"]["error"]) == (
        None,
        NO_RESULTS_REQUESTED_MESSAGE,
    )


def test_filtered_tool_call_groups_by_filter_dimensions_and_omits_limit(replies):
    reply = replies["Top 1 zones by fares in April 2026"]
    tool_args = [
        reply[name] for name in ("metrics", "group_by", "order_by", "row_limit")
    ]
    assert tool_args == [
        "total_fares",
        "pickup_zone__zone_name,metric_time__month",
        "-total_fares",
        None,
    ]


def test_evaluation_matches_hand_computed_scores(spark, tmp_path):
    hour_dimension = "trip__pickup_hour"
    reviews = [
        (
            "Fares and trips by hour",
            False,
            {"metrics": " total_trips,total_fares", "group_by": hour_dimension},
        ),
        (
            "Fares by hour",
            False,
            {"metrics": "total_fares,avg_fare", "group_by": hour_dimension},
        ),
        (
            "Which hour has the most trips?",
            False,
            {"metrics": "total_trips", "group_by": hour_dimension},
        ),
        (
            "Trips",
            False,
            {"metrics": "total_trips", "group_by": "pickup_zone__borough"},
        ),
        (
            "Describe Alder and give its fares",
            True,
            {"metrics": "total_fares", "group_by": "pickup_zone__zone_name"},
        ),
        ("Describe Alder", True, {}),
        ("Trips", False, {"metrics": "Total_Trips"}),
        ("How does rain affect fares?", False, {}),
        ("exit", False, {}),
    ]
    rows = [
        question(n, text, needs_search=needs_search, **tool_args)
        for n, (text, needs_search, tool_args) in enumerate(reviews)
    ]
    scores_df = evaluate_assistant(
        spark, write_datasets(tmp_path, reviewed_questions=rows, **CITY_DATASETS)
    )
    assert collect_sorted_tuples(
        scores_df.select(
            "question_id",
            "kind",
            "true_values",
            "matched_values",
            "passed",
            "kind_accuracy",
        )
    ) == [
        (0, "metrics", 6, 6, True, 0.25),
        (1, "metrics", 6, 3, False, 0.25),
        (2, "metrics", 3, 1, False, 0.25),
        (3, "metrics", 3, 0, False, 0.25),
        (4, "hybrid", 3, 3, True, 1.0),
        (5, "search", 0, 0, True, 1.0),
        (6, "neither", 0, 0, False, 0.5),
        (7, "neither", 0, 0, True, 0.5),
    ]


def test_assistant_meets_accuracy_threshold_on_reviewed_questions(spark, data_dir):
    passed = [
        row["passed"] for row in collect_records(evaluate_assistant(spark, data_dir))
    ]
    assert len(passed) >= 300 and sum(passed) >= 0.9 * len(passed)


def test_all_tied_documents_are_cited(spark):
    documents = [
        {**zone(n, f"Z{n}"), "document": "Many bars.", "embedding": [1.0, 0.0]}
        for n in range(6)
    ]
    questions_df = make_df(spark, "zone_questions", [question(1, "Any bars?")])
    assert grounded_answers(
        questions_df, make_df(spark, "zone_documents", documents)
    ).first().zone_ids == list(range(6))


def test_every_valid_question_gets_answer_or_error(spark, data_dir):
    valid_questions_sql = r"FROM zone_questions WHERE lower(trim(question, E' \t\r\n')) NOT IN ('', 'quit', 'exit')"
    rows = collect_records(
        answer_questions_with_tools(spark, data_dir).orderBy("question_id")
    )
    assert [row["question_id"] for row in rows] == sorted(
        run_sql(data_dir, valid_questions_sql)["question_id"].to_pylist()
    )
    for row in rows:
        used_both_tools = row["searched"] and row["metrics"]
        assert row["answer"] or row["error"]
        assert used_both_tools or not (row["answer"] and row["error"])
    assert sum(row["error"] is not None for row in rows) < 0.05 * len(rows)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_extractive_answers_only_quote_retrieved_context(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    context_by_id = {
        row["question_id"]: row["context"]
        for row in run_sql(data_dir, BUILD_CHAT_PROMPTS_SQL).to_pylist()
    }
    rows = collect_records(generate_grounded_answers(spark, data_dir))
    assert sorted(row["question_id"] for row in rows) == sorted(context_by_id)
    for row in rows:
        assert (row["answer"] == NO_EVIDENCE_MESSAGE) == (row["zone_ids"] == [])
        if row["zone_ids"]:
            sentences = re.split(r"(?<=[.!?])\s+|\s*\[[^\]]*\]\s*|\n", row["answer"])
            assert all(
                sentence.strip() in context_by_id[row["question_id"]]
                for sentence in sentences
            )


def test_language_model_receives_grounded_prompt(spark):
    questions_df = make_df(
        spark, "zone_questions", [question(1, "Any gardens?", embedding=[0.0, 0.9])]
    )
    [row] = collect_records(
        grounded_answers(
            questions_df,
            make_df(spark, "zone_documents", DOCUMENTS),
            1,
            lambda: str.upper,
        )
    )
    assert row["answer"].endswith(
        "\n\nCONTEXT:\nCALM STREETS. TWO BARS AND A GARDEN.\n\nQUESTION: ANY GARDENS?"
    )
    assert (row["zone_ids"], row["error"]) == ([2], None)


def test_model_calls_are_deduplicated_retried_and_not_recomputed(spark, tmp_path):
    call_log_path = tmp_path / "calls.txt"

    def fake_complete(prompt):
        with call_log_path.open("a") as log:
            log.write(f"{prompt}\n")
        if prompt == "down" or (
            prompt == "flaky" and call_log_path.read_text().count("flaky") == 1
        ):
            raise ConnectionError("try later")
        return prompt[::-1]

    prompts_df = create_local_dataframe(
        spark, enumerate(["same", "same", "flaky", "down"]), "n int, prompt string"
    )
    replies_df = ask_model(
        prompts_df, lambda: fake_complete, attempts=2, pause_seconds=0
    ).orderBy("n")
    for _ in range(2):
        assert [
            (row["answer"], row["error"])
            for row in collect_records(replies_df.select("*"))
        ] == [
            *[("emas", None)] * 2,
            ("ykalf", None),
            (None, "ConnectionError: try later"),
        ]
    assert sorted(call_log_path.read_text().split()) == [
        "down",
        "down",
        "flaky",
        "flaky",
        "same",
    ]
