"""Run zonelytics jobs. The exit status is 1 if a data test or a build fails, or a request is rejected."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from zonelytics.ingest import history, reissues, trip_files, trip_loads, venues, zones
from zonelytics.ingest.raw_trips import RawTripTable
from zonelytics.metrics.export import export_request
from zonelytics.metrics.layer import MetricLayer, MetricQueryError
from zonelytics.models.profiles import compose_profiles
from zonelytics.models.staging import clean_trips
from zonelytics.models.venue_marts import build_zone_dimension
from zonelytics.periods import reporting_window
from zonelytics.plans.build import (
    BuildError,
    RawSources,
    register_models,
    build_all,
    build_gated,
)
from zonelytics.plans.catalogue import build_catalogue
from zonelytics.plans.refresh import refresh
from zonelytics.plans.venue_refresh import refresh_venues
from zonelytics.quality.checks import RESULT_SCHEMA, DataTestError, raise_on_failure
from zonelytics.quality.suites import run_suites
from zonelytics.retrieval.assistant import answer_questions
from zonelytics.retrieval.encoder import SEARCH_DIMENSIONS
from zonelytics.retrieval.evaluation import evaluate
from zonelytics.retrieval.search import (
    DEFAULT_RESULTS,
    build_prompts_from_store,
    search_store,
)
from zonelytics.retrieval.stores import DocumentStore, deduplicate_zone_profiles
from zonelytics.session import get_spark_session
from zonelytics.sources.datasets import create_local_dataframe, stream_files
from zonelytics.sources.schemas import DATASETS, conform_to_schema
from zonelytics.sources.tables import Table, read_table_or_parquet
from zonelytics.streaming import (
    landing,
    question_hits,
    spells,
    trip_reports,
    venue_counts,
)

Command = Callable[[SparkSession, Namespace], None]

MAX_DISPLAY_ROWS = 100

# Path arguments. Each one is required by every command that declares it.
PATH_ARGUMENTS = {
    "--input": "the delivered file or folder to read",
    "--output": "the folder to write into",
    "--trips": "the raw trip table",
    "--venues": "the raw venue table",
    "--zones": "the zone table",
    "--models": "the folder of the built models",
    "--store": "the folder of the zone document store",
    "--documents": "zone documents with embeddings like those of the questions",
    "--data": "a folder with one <name>.parquet per dataset",
}

TRIP_STREAMS = {
    "dedup": landing.start_trip_dedup,
    "daily-metrics": trip_reports.start_daily_metrics,
    "spells": spells.start_activity_spells,
}

ARGUMENTS = {
    **{
        flag: {
            "required": True,
            "type": lambda path: path.rstrip("/"),
            "help": help_text,
        }
        for flag, help_text in PATH_ARGUMENTS.items()
    },
    "--run-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "yyyy-mm-dd; today if left out",
    },
    "--gated": {
        "action": "store_true",
        "help": "test each layer first, and build the zone profiles too",
    },
    "--catalogue": {
        "action": "store_true",
        "help": "describe every built column, with its tests and counts",
    },
    "--updates": {"help": "a Parquet log of the place updates since the release"},
    "updates": {"help": "a Parquet log of the place updates since the release"},
    "--prune": {
        "action": "store_true",
        "help": "delete stored zones that have no profile any more",
    },
    "metrics": {"help": "metric names, separated by commas"},
    "--group-by": {"default": "", "help": "dimension names, separated by commas"},
    "--order-by": {
        "default": "",
        "help": "a requested name; write --order-by=-name for descending",
    },
    "--limit": {
        "type": int,
        "default": 0,
        "help": "how many rows to keep; 0 keeps all",
    },
    "questions": {"nargs": "+", "help": "the questions, each in quotes"},
    "--results": {
        "type": int,
        "default": DEFAULT_RESULTS,
        "help": "how many zones to return per question",
    },
    "job": {"choices": list(TRIP_STREAMS)},
    "--interval": {
        "help": "keep running, with a batch this often (such as '5 minutes')"
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in one batch"},
    "statement": {
        "help": "a query that names models, such as stage_trips or zone_venue_counts"
    },
    "query": {"help": "a ready-made query, such as analytics.flows.zone_flow_matrix"},
    "--save-to": {
        "help": "a new folder for the result as Parquet; without it the first rows are shown"
    },
}

_METRIC_REQUEST_ARGS = ("metrics", "--group-by", "--order-by", "--limit")
_STREAM_ARGS = ("--input", "--output", "--interval", "--files-per-batch")

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, arguments
        return handler

    return register


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save_to:
        df.write.parquet(args.save_to)
    else:
        _show(df)


def _report_test_results(spark: SparkSession, results: list[Row]) -> None:
    _show(create_local_dataframe(spark, results, RESULT_SCHEMA))
    raise_on_failure(results)


def _read_trips(spark: SparkSession, path: str) -> DataFrame:
    table = RawTripTable(spark, path)
    return table.read() if table.exists() else read_table_or_parquet(spark, path)


def _read_sources(spark: SparkSession, args: Namespace) -> RawSources:
    raw_trips = _read_trips(spark, args.trips)
    return RawSources(
        raw_trips,
        read_table_or_parquet(spark, args.venues),
        read_table_or_parquet(spark, args.zones),
    )


def _read_model(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return Table(spark, f"{args.models}/{name}").read()


def _read_updates(spark: SparkSession, path: str) -> DataFrame:
    return conform_to_schema(spark.read.parquet(path), DATASETS["place_updates"])


def _build_metric_layer(spark: SparkSession, args: Namespace) -> MetricLayer:
    return MetricLayer(
        clean_trips(_read_trips(spark, args.trips), reporting_window(args.run_date)),
        lambda: build_zone_dimension(
            _read_model(spark, args, "zone_venue_counts"),
            read_table_or_parquet(spark, args.zones),
        ),
    )


def _open_zone_store(spark: SparkSession, args: Namespace) -> DocumentStore:
    return DocumentStore(
        Table(spark, args.store), "zone_id", dimensions=SEARCH_DIMENSIONS
    )


def _build_questions_df(spark: SparkSession, args: Namespace) -> DataFrame:
    return create_local_dataframe(
        spark, enumerate(args.questions, 1), "question_id bigint, question string"
    )


def _read_input_stream(spark: SparkSession, args: Namespace, dataset: str) -> DataFrame:
    return stream_files(spark, args.input, DATASETS[dataset], args.files_per_batch)


@command("load-trips", "--input", "--trips", "--run-date")
def _load_trips(spark: SparkSession, args: Namespace) -> None:
    """Load new monthly files incrementally, and apply retention."""
    print(
        trip_loads.load_trips(
            args.input, RawTripTable(spark, args.trips), args.run_date
        )
    )


@command("catch-up", "--input", "--trips", "--run-date")
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill the months that have too few pickups in the table, and apply retention."""
    _show(
        trip_loads.catch_up(args.input, RawTripTable(spark, args.trips), args.run_date)
    )


@command("reissue", "--input", "--trips")
def _reissue(spark: SparkSession, args: Namespace) -> None:
    """Replace months in the raw trip table with corrected monthly files."""
    paths = trip_files.list_monthly_files(spark, args.input)
    trips_by_month = {
        month: trip_files.read_trip_file(spark, path) for month, path in paths.items()
    }
    _show(
        reissues.reissue(RawTripTable(spark, args.trips), trips_by_month).orderBy(
            "source_month"
        )
    )


@command("retain", "--trips", "--run-date")
def _retain(spark: SparkSession, args: Namespace) -> None:
    """Delete raw trips older than the retention period."""
    _show(trip_loads.retain(RawTripTable(spark, args.trips), [args.run_date]))


@command("extract-venues", "--input", "--output")
def _extract_venues(spark: SparkSession, args: Namespace) -> None:
    """Extract the city's open places from a release, resuming where an earlier run stopped."""
    print(
        f"{venues.extract_venues(spark, args.input, args.output).count()} venues in {args.output}/extract"
    )


@command("load-venues", "--input", "--venues")
def _load_venues(spark: SparkSession, args: Namespace) -> None:
    """Replace the raw venue table with an extract."""
    print(
        f"{venues.load_venues(args.input, Table(spark, args.venues))} venues in {args.venues}"
    )


@command("merge-places", "--input", "--venues")
def _merge_places(spark: SparkSession, args: Namespace) -> None:
    """Merge the log of place updates into the raw venue table."""
    updates = _read_updates(spark, args.input)
    print(
        f"{venues.merge_updates(Table(spark, args.venues), updates).count()} venues in {args.venues}"
    )


@command("venue-history", "updates", "--input", "--output")
def _venue_history(spark: SparkSession, args: Namespace) -> None:
    """Write the version history of the city's places from a release and its updates."""
    versions = history.build_venue_versions(
        read_table_or_parquet(spark, args.input), _read_updates(spark, args.updates)
    )
    print(
        f"{Table(spark, args.output).replace(versions).count()} versions in {args.output}"
    )


@command("load-zones", "--input", "--zones")
def _load_zones(spark: SparkSession, args: Namespace) -> None:
    """Replace the zone table with the WKT geometries from a Parquet or CSV file."""
    _show(
        zones.load_zones(
            zones.read_zone_file(spark, args.input), Table(spark, args.zones)
        ).orderBy("zone_id")
    )


@command(
    "build",
    "--trips",
    "--venues",
    "--zones",
    "--models",
    "--run-date",
    "--gated",
    "--catalogue",
)
def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the staging views, the marts and the date spine."""
    build = (build_gated if args.gated else build_all)(
        _read_sources(spark, args), args.models, args.run_date
    )
    _show(build_catalogue(build) if args.catalogue else build.report())
    if args.gated:
        _report_test_results(spark, build.test_results)
    build.raise_on_error()


@command("test", "--trips", "--models", "--run-date")
def _test(spark: SparkSession, args: Namespace) -> None:
    """Run the data tests on the raw trips, the staged trips and the stored daily mart."""
    raw_trips = _read_trips(spark, args.trips)
    relations = {
        "raw_trips": raw_trips,
        "stage_trips": clean_trips(raw_trips, reporting_window(args.run_date)),
        "daily_trip_metrics": _read_model(spark, args, "daily_trip_metrics"),
    }
    _report_test_results(spark, run_suites(relations).collect())


@command(
    "refresh", "--input", "--trips", "--venues", "--zones", "--models", "--run-date"
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the weekly refresh: load trips, build the models and run the tests."""
    raw_venues = read_table_or_parquet(spark, args.venues)
    raw_zones = read_table_or_parquet(spark, args.zones)
    result = refresh(
        args.input,
        RawTripTable(spark, args.trips),
        raw_venues,
        raw_zones,
        args.models,
        args.run_date,
    )
    _report_test_results(spark, result.test_results)


@command(
    "refresh-venues",
    "--input",
    "--output",
    "--venues",
    "--zones",
    "--models",
    "--store",
    "--updates",
)
def _refresh_venues(spark: SparkSession, args: Namespace) -> None:
    """Run the monthly refresh: extract a release, replace the venue table, rebuild its mart and update profiles."""
    result = refresh_venues(
        args.input,
        args.output,
        Table(spark, args.venues),
        read_table_or_parquet(spark, args.zones),
        _read_model(spark, args, "zone_trip_stats"),
        args.models,
        _open_zone_store(spark, args),
        _read_updates(spark, args.updates) if args.updates else None,
    )
    print(f"{result.venue_rows} venues, {result.profiles} profiles")


@command(
    "sql",
    "statement",
    "--trips",
    "--venues",
    "--zones",
    "--models",
    "--run-date",
    "--save-to",
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the staging views and the built tables."""
    register_models(_read_sources(spark, args), args.models, args.run_date)
    _save_or_show(spark.sql(args.statement), args)


@command(
    "metrics",
    *_METRIC_REQUEST_ARGS,
    "--trips",
    "--zones",
    "--models",
    "--output",
    "--run-date",
)
def _metrics(spark: SparkSession, args: Namespace) -> None:
    """Run a metric request, export the result as CSV and print a preview."""
    layer = _build_metric_layer(spark, args)
    summary = export_request(
        layer, args.output, args.metrics, args.group_by, args.order_by, args.limit
    )
    print(summary.first().csv_text)


@command("profiles", "--models", "--store", "--prune")
def _profiles(spark: SparkSession, args: Namespace) -> None:
    """Build zone profiles from the stored marts, and upsert them into the store."""
    marts = (
        _read_model(spark, args, name)
        for name in ("zone_venue_counts", "zone_trip_stats")
    )
    profiles = deduplicate_zone_profiles(compose_profiles(*marts))
    _show(
        _open_zone_store(spark, args)
        .refresh(profiles, args.prune, adopt=True)
        .groupBy("outcome")
        .count()
    )


@command("search", "questions", "--store", "--results")
def _search(spark: SparkSession, args: Namespace) -> None:
    """Retrieve the zone profiles most similar to each question."""
    hits = search_store(
        _open_zone_store(spark, args),
        _build_questions_df(spark, args),
        args.results,
        "document",
    )
    _show(
        hits.select("question_id", "hit_rank", "distance", "document").orderBy(
            "question_id", "hit_rank"
        )
    )


@command("prompts", "questions", "--store", "--save-to")
def _prompts(spark: SparkSession, args: Namespace) -> None:
    """Build an LLM prompt for each question, grounded in the most similar zone profiles."""
    _save_or_show(
        build_prompts_from_store(args.store, _build_questions_df(spark, args)).select(
            "question_id", "prompt"
        ),
        args,
    )


@command(
    "ask",
    "questions",
    "--store",
    "--trips",
    "--zones",
    "--models",
    "--results",
    "--run-date",
)
def _ask(spark: SparkSession, args: Namespace) -> None:
    """Answer questions with figures from the governed metrics and quotes from the zone profiles."""
    store = _open_zone_store(spark, args)
    raw_zones = read_table_or_parquet(spark, args.zones)
    questions = store.embed(_build_questions_df(spark, args)).selectExpr(
        "*", f"{args.results} AS n_results"
    )
    window = reporting_window(args.run_date)
    answers = answer_questions(
        questions,
        store.searchable(),
        _build_metric_layer(spark, args),
        raw_zones,
        window,
    )
    _show(answers.orderBy("question_id").select("question", "answer", "error"))


@command(
    "evaluate", "--input", "--output", "--trips", "--zones", "--models", "--run-date"
)
def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the assistant on reviewed questions, and show its accuracy by question type."""
    reviewed_questions = spark.read.parquet(args.input)
    raw_zones = read_table_or_parquet(spark, args.zones)
    evaluate(
        reviewed_questions,
        _build_metric_layer(spark, args),
        raw_zones,
        reporting_window(args.run_date),
        args.output,
    )
    _show(read_table_or_parquet(spark, f"{args.output}/accuracy"))


@command("stream-ingest", *_STREAM_ARGS, "--trips", "--run-date")
def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Append trip files to the raw trip table as they arrive."""
    table = RawTripTable(spark, args.trips)
    job = landing.start_trip_ingest(
        table,
        args.input,
        args.output,
        args.run_date,
        args.interval,
        args.files_per_batch,
    )
    job.finish()


@command("stream-trips", "job", *_STREAM_ARGS, "--run-date")
def _stream_trips(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate or aggregate trip files as they arrive."""
    TRIP_STREAMS[args.job](
        _read_input_stream(spark, args, "yellow_trips"),
        args.output,
        args.run_date,
        args.interval,
    ).finish()


@command("compact-spells", "--output")
def _compact_spells(spark: SparkSession, args: Namespace) -> None:
    """Compact the batches of an activity spell stream into one snapshot to keep reads fast."""
    print(f"{spells.compact_spells(spark, args.output)} batches compacted")


@command("stream-demand", *_STREAM_ARGS, "--zones", "--run-date")
def _stream_demand(spark: SparkSession, args: Namespace) -> None:
    """Aggregate demand per borough over sliding windows as trip files arrive."""
    raw_trips = _read_input_stream(spark, args, "yellow_trips")
    raw_zones = read_table_or_parquet(spark, args.zones)
    trip_reports.start_borough_demand(
        raw_trips, raw_zones, args.output, args.run_date, args.interval
    ).finish()


@command("stream-alerts", *_STREAM_ARGS)
def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Monitor incoming trip files for days on which a provider sends unusually many invalid rows."""
    job = trip_reports.start_quality_alerts(
        _read_input_stream(spark, args, "yellow_trips"), args.output, args.interval
    )
    _show(job.finish().filter("alert"))


@command("stream-venues", *_STREAM_ARGS, "--venues", "--zones")
def _stream_venues(spark: SparkSession, args: Namespace) -> None:
    """Maintain venue counts per zone as place updates arrive."""
    static_tables = read_table_or_parquet(spark, args.venues), read_table_or_parquet(
        spark, args.zones
    )
    updates = _read_input_stream(spark, args, "place_updates")
    venue_counts.start_zone_venue_counts(
        updates, *static_tables, args.output, args.interval
    ).finish()


@command("stream-questions", *_STREAM_ARGS, "--documents")
def _stream_questions(spark: SparkSession, args: Namespace) -> None:
    """Count daily retrieval hits per zone as questions arrive."""
    questions = _read_input_stream(spark, args, "zone_questions")
    documents = read_table_or_parquet(spark, args.documents)
    question_hits.start_question_hits(
        questions, documents, args.output, args.interval
    ).finish()


@command("report", "query", "--data", "--run-date", "--save-to")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    module, _, name = args.query.rpartition(".")
    query = getattr(importlib.import_module(f"zonelytics.{module}"), name)
    kwargs = (
        {"run_date": args.run_date}
        if "run_date" in inspect.signature(query).parameters
        else {}
    )
    _save_or_show(query(spark, args.data, **kwargs), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="zonelytics", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("zonelytics").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or get_spark_session(), args)
    except (BuildError, DataTestError, MetricQueryError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
