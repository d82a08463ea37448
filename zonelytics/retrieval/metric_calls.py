"""Plan tool calls for questions and format metric results as natural-language answers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from zonelytics.functions.text import wording, words
from zonelytics.metrics.batch import answer_requests
from zonelytics.metrics.definitions import DIMENSIONS, METRICS
from zonelytics.metrics.layer import MetricLayer
from zonelytics.operators.joins import join_lookup
from zonelytics.periods import Period
from zonelytics.retrieval.phrases import (
    BOROUGH,
    DAY,
    HOUR,
    MONTH,
    PAYMENT,
    ZONE,
    read_intent,
)
from zonelytics.sources.scratch import materialize

CALL_COLUMNS = ("metrics", "group_by", "order_by", "row_limit")

MAX_ROWS_PER_ANSWER = 10_000
TOO_MANY_ROWS_MESSAGE = "The result has more than %d rows, which is too many for an answer. Export it as CSV."
NO_ZONES_FOUND_MESSAGE = (
    "The search found no zones of that kind, so there is nothing to give figures for."
)
PLACE_AND_KIND_CONFLICT_MESSAGE = (
    "Ask either about a named place or about a kind of zone."
)
UNGOVERNED_PLACE_MESSAGE = "The governed metrics have no figures for %s: the zone dimension doesn't hold it under that name."

_INTENT_SCHEMA = (
    "searches boolean, metrics array<string>, breakdown array<string>, filters map<string,array<string>>, "
    "places array<int>, is_about_found_zones boolean, order_by string, row_limit int, problem string"
)


def plan_tool_calls(
    questions: DataFrame, zones: DataFrame, window: Period
) -> DataFrame:
    """Add the parsed `intent`, a `searched` flag and any metric tool arguments to each `question`.

    The metric call groups by both the breakdown and the filter dimensions, so that its result contains
    the rows needed for the answer. Duplicate questions are planned once.
    """
    dates = window.dates()
    schema = StructType.fromDDL(_INTENT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parse_intents(texts: pa.Array, place_names: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), place_names.to_pylist())
        return pa.array(
            [vars(read_intent(text, places or [], dates)) for text, places in pairs],
            arrow_type,
        )

    distinct_questions = questions.select("question").distinct()
    with_places = distinct_questions.join(
        _find_mentioned_places(distinct_questions, zones), "question", "left"
    )
    with_intent = with_places.withColumn(
        "intent", parse_intents("question", "places.name")
    )
    zone_dimension_sql = f"if(intent.is_about_found_zones, array('{ZONE}'), array())"
    filter_dimensions_sql = (
        f"places.dimension || map_keys(intent.filters) || {zone_dimension_sql}"
    )
    plans = (
        with_intent.selectExpr(
            "question", "intent", "transform(intent.places, at -> places[at]) AS places"
        )
        .selectExpr("*", f"{filter_dimensions_sql} AS narrowed")
        .selectExpr(
            "* EXCEPT (narrowed)",
            "intent.searches AS searched",
            "nullif(array_join(intent.metrics, ','), '') AS metrics",
            "nullif(array_join(array_union(intent.breakdown, narrowed), ','), '') AS group_by",
            "intent.order_by",
            "if(size(narrowed) = 0, intent.row_limit, NULL) AS row_limit",
        )
    )
    return join_lookup(questions, plans, ["question"])


def _get_place_names(zones: DataFrame) -> DataFrame:
    names = zones.selectExpr(
        "zone_id",
        f"stack(2, '{ZONE}', zone_name, '{BOROUGH}', borough) AS (dimension, name)",
    )
    return names.where("name IS NOT NULL")


def _find_mentioned_places(questions: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zones and boroughs mentioned by name in each question."""
    names = _get_place_names(zones).drop("zone_id").distinct()
    names = names.withColumns(
        {"word": F.get(words("name"), 0), "phrase": wording("name")}
    )
    question_tokens = questions.withColumn(
        "word", F.explode(F.array_distinct(words("question")))
    )
    matches = join_lookup(question_tokens, names, ["word"]).where(
        wording("question").contains(F.col("phrase"))
    )
    return matches.groupBy("question").agg(
        F.sort_array(F.collect_list(F.struct("dimension", "name"))).alias("places")
    )


def _find_ungoverned_places(zones: DataFrame, layer: MetricLayer) -> DataFrame:
    """Return zones that are missing or named differently in the zone dimension, and boroughs with no match in it."""
    governed = _get_place_names(layer.load_zones()).withColumn(
        "is_governed", F.lit(True)
    )
    coverage = (
        _get_place_names(zones)
        .join(governed, ["zone_id", "dimension", "name"], "left")
        .groupBy("dimension", "name")
    )
    match_counts = coverage.agg(
        F.count("is_governed").alias("governed"), F.count("*").alias("rows")
    )
    unmatched = match_counts.where(
        f"governed = 0 OR (dimension = '{ZONE}' AND governed < rows)"
    )
    return unmatched.select(
        "dimension",
        "name",
        F.format_string(UNGOVERNED_PLACE_MESSAGE, "name").alias("place_problem"),
    )


def answer_with_metrics(
    planned_questions: DataFrame,
    layer: MetricLayer,
    zones: DataFrame,
    max_rows: int = MAX_ROWS_PER_ANSWER,
) -> DataFrame:
    """Return the formatted metric `answer`, or an `error`, for each planned `question_id`.

    `found_zones` holds the zone names retrieved for a question such as `fares near bars`. Metric
    requests are deduplicated and computed in a single scan of the trips.
    """
    found_zones_sql = (
        f"transform(found_zones, name -> struct('{ZONE}' AS dimension, name))"
    )
    places_sql = (
        f"inline_outer(if(intent.is_about_found_zones, {found_zones_sql}, places))"
    )
    question_places = planned_questions.selectExpr(
        "question_id", "intent.*", places_sql, "size(places) AS named"
    )
    validation_error = F.coalesce(
        "problem",
        F.when(
            F.col("is_about_found_zones") & (F.col("named") > 0),
            PLACE_AND_KIND_CONFLICT_MESSAGE,
        ),
        F.when(
            F.col("is_about_found_zones") & F.isnull("name"), NO_ZONES_FOUND_MESSAGE
        ),
        "place_problem",
    )
    requests = join_lookup(
        question_places,
        _find_ungoverned_places(zones, layer),
        ["dimension", "name"],
        "left",
    ).select(
        "question_id",
        validation_error.alias("problem"),
        F.array_join("metrics", ",").alias("metrics"),
        F.array_join("breakdown", ",").alias("group_by"),
        "order_by",
        "row_limit",
        F.expr(
            "if(name IS NULL, filters, map_concat(filters, map(dimension, array(name)))) AS filters"
        ),
    )
    requests = materialize(
        requests.withColumn(
            "request_id", F.md5(F.to_json(F.struct(*CALL_COLUMNS, "filters")))
        )
    )
    valid_requests = (
        requests.where("problem IS NULL")
        .drop("question_id", "problem")
        .dropDuplicates(["request_id"])
    )
    rows = answer_requests(layer, valid_requests).results.where(
        F.col("row_no") <= max_rows + 1
    )
    results = rows.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct(*rows.columns[1:]))).alias("figures")
    )
    responses = valid_requests.join(results, "request_id", "left").select(
        "request_id",
        _format_metric_answer().alias("sentence"),
        F.when(F.size("figures") > max_rows, TOO_MANY_ROWS_MESSAGE % max_rows).alias(
            "overflow"
        ),
    )
    error = F.coalesce("problem", "overflow")

    def concat_distinct_lines(values: Column) -> Column:
        return F.nullif(
            F.array_join(F.sort_array(F.collect_set(values)), "\n"), F.lit("")
        )

    return (
        join_lookup(requests, responses, ["request_id"], "left")
        .groupBy("question_id")
        .agg(
            concat_distinct_lines(F.when(error.isNull(), F.col("sentence"))).alias(
                "answer"
            ),
            concat_distinct_lines(error).alias("error"),
        )
    )


def _format_metric_answer() -> Column:
    """Format a metric request and its `figures` as text, e.g. `Total trips from Alder by hour: 8 = 12; 9 = 30.`"""

    def concat_requested(
        column: str, texts: dict[str, Column], separator: str
    ) -> Column:
        requested = (
            F.when(F.find_in_set(F.lit(name), column) > 0, text)
            for name, text in texts.items()
        )
        return F.concat_ws(separator, *requested)

    def format_clause(prefix: str, value: Column) -> Column:
        return F.concat(F.lit(prefix), F.nullif(value, F.lit("")))

    def format_row(row: Column) -> Column:
        metric_values = {
            name: F.concat(F.lit("$"), F.format_number(row[name], 2))
            for name in METRICS
        }
        metric_values["total_trips"] = F.format_number(row["total_trips"], 0)
        metric_values["avg_tip_pct"] = F.concat(
            F.format_number(row["avg_tip_pct"] * 100, 1), F.lit("%")
        )
        dimension_values = {name: row[name].cast("string") for name in DIMENSIONS}
        dimension_text, metric_text = (
            concat_requested(
                column,
                {
                    name: F.coalesce(text, F.lit("unknown"))
                    for name, text in texts.items()
                },
                separator,
            )
            for column, texts, separator in (
                ("group_by", dimension_values, ", "),
                ("metrics", metric_values, " and "),
            )
        )
        return F.concat_ws(" = ", F.nullif(dimension_text, F.lit("")), metric_text)

    filters = F.col("filters")
    weekdays = F.array_distinct(
        F.transform(filters[DAY], lambda day: F.dayname(day.cast("date")))
    )
    description = F.concat_ws(
        " ",
        concat_requested(
            "metrics",
            {name: F.lit(metric.label) for name, metric in METRICS.items()},
            " and ",
        ),
        format_clause("from ", F.coalesce(filters[ZONE], filters[BOROUGH])[0]),
        format_clause(
            "in ",
            F.array_join(
                F.transform(filters[MONTH], lambda month: F.substring(month, 1, 7)),
                ", ",
            ),
        ),
        format_clause("on ", F.array_join(weekdays, ", ")),
        format_clause("at hour ", F.array_join(filters[HOUR], ", ")),
        format_clause("with payment type ", F.array_join(filters[PAYMENT], ", ")),
        format_clause(
            "by ",
            concat_requested(
                "group_by",
                {name: F.lit(dim.label) for name, dim in DIMENSIONS.items()},
                " and ",
            ),
        ),
        F.concat(
            F.when(F.col("order_by").startswith("-"), "(highest ").otherwise(
                "(lowest "
            ),
            "row_limit",
            F.lit(")"),
        ),
    )
    results_text = F.array_join(F.transform("figures", format_row), "; ")
    return F.format_string(
        "%s: %s.", description, F.coalesce(results_text, F.lit("no trips"))
    )
