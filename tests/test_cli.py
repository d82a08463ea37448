import shlex

import pytest

from tests.support import BAR, place, trip, update, write_file, zone
from zonelytics.cli import main
from zonelytics.sources.tables import read_table_or_parquet


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to `tmp_path`, checks the exit status and returns the captured output."""

    def run_command(line, status=0):
        assert main(shlex.split(line.replace("@", f"{tmp_path}/"))) == status
        return "".join(capsys.readouterr())

    return run_command


def test_pipeline_end_to_end(spark, run, tmp_path):
    write_file(
        tmp_path / "inbox" / "trips_2026-03.parquet",
        "yellow_trips",
        [trip(), trip(pulocationid=2), trip()],
    )
    write_file(
        tmp_path / "release" / "0.parquet",
        "places",
        [place("a", labels=[BAR]), place("far", 0.0, 0.0)],
    )
    write_file(
        tmp_path / "updates.parquet",
        "place_updates",
        [update(1, "2026-08-09", "b", lon=-73.85)],
    )
    write_file(
        tmp_path / "zones.parquet",
        "taxi_zones",
        [zone(1), zone(2, "Birch", box=(-73.9, 40.7, -73.8, 40.8))],
    )
    common_args = "--trips @raw --models @models --run-date 2026-09-12"

    assert "1 venues" in run("extract-venues --input @release --output @city")
    assert "1 venues" in run("load-venues --input @city/extract --venues @venues")
    assert "2 venues" in run("merge-places --input @updates.parquet --venues @venues")
    run("load-zones --input @zones.parquet --zones @zones")
    assert (
        run(
            f"refresh --input @inbox --venues @venues --zones @zones {common_args}"
        ).count("|pass")
        == 9
    )

    metrics_args = f"--zones @zones --output @answer {common_args}"
    metrics_output = run(
        f"metrics total_trips --group-by pickup_zone__zone_name --order-by=-total_trips {metrics_args}"
    )
    assert "pickup_zone__zone_name,total_trips\nAlder,2\nBirch,1\n" in metrics_output
    assert "no metric 'nope'" in run(f"metrics nope {metrics_args}", status=1)

    for view in ("stage_trips", "zone_venue_counts"):
        spark.catalog.dropTempView(view)
    query = "SELECT sum(tip_amount * bar_venues) FROM stage_trips JOIN zone_venue_counts ON pickup_zone_id = zone_id"
    assert "|4.0" in run(f"sql '{query}' --venues @venues --zones @zones {common_args}")

    assert "inserted" in run("profiles --models @models --store @store")
    assert "Birch is a taxi zone" in run(
        "search 'what is birch like?' --store @store --results 1"
    )
    assert "Question: is alder quiet?" in run(
        "prompts 'is alder quiet?' --store @store"
    )
    ask_output = run(
        f"ask 'Describe Birch and give its revenue' --store @store --zones @zones {common_args}"
    )
    assert (
        "Birch is a taxi zone" in ask_output
        and "Total revenue from Birch: $13.00." in ask_output
    )
    refresh_args = "--input @release --output @city --venues @venues --zones @zones --models @models --store @store"
    assert "2 venues, 2 profiles" in run(
        f"refresh-venues {refresh_args} --updates @updates.parquet"
    )
    assert "2 versions" in run(
        "venue-history @updates.parquet --input @release --output @history"
    )

    write_file(
        tmp_path / "late" / "trips_2026-03.parquet",
        "yellow_trips",
        [trip(total_amount=None)],
    )
    assert "replaced" in run("reissue --input @late --trips @raw")
    assert "raw.total_not_null" in run(f"test {common_args}", status=1)
    assert (
        run(
            f"build --gated --venues @venues --zones @zones {common_args}", status=1
        ).count("skipped")
        == 4
    )


def test_raw_table_ingestion_and_retention(run, tmp_path):
    write_file(tmp_path / "inbox" / "trips_2026-03.parquet", "yellow_trips", [trip()])
    assert "table_rows=1" in run(
        "load-trips --input @inbox --trips @raw --run-date 2026-09-12"
    )
    assert "loaded" in run("catch-up --input @inbox --trips @raw --run-date 2026-09-12")
    run(
        "stream-ingest --input @inbox --trips @raw --output @progress --run-date 2026-09-12"
    )
    run("retain --trips @raw --run-date 2027-04-01")
    assert not list((tmp_path / "raw").rglob("*.parquet"))


@pytest.mark.parametrize(
    "line",
    [
        "stream-trips daily-metrics --input {0}/yellow_trips.parquet --run-date 2026-09-12",
        "stream-demand --input {0}/yellow_trips.parquet --zones {0}/taxi_zones.parquet --run-date 2026-09-12",
        "stream-alerts --input {0}/yellow_trips.parquet",
        "stream-venues --input {0}/place_updates.parquet --venues {0}/places.parquet --zones {0}/taxi_zones.parquet",
        "stream-questions --input {0}/zone_questions.parquet --documents {0}/zone_documents.parquet",
    ],
    ids=lambda line: line.split()[0],
)
def test_stream_commands_write_output_table(spark, run, tmp_path, odd_dir, line):
    run(f"{line.format(odd_dir)} --output @out")
    assert read_table_or_parquet(spark, str(tmp_path / "out" / "table")).count() > 0


def test_spells_are_compacted(run, odd_dir):
    run(
        f"stream-trips spells --input {odd_dir}/yellow_trips.parquet --run-date 2026-09-12 --output @out"
    )
    assert "1 batches compacted" in run("compact-spells --output @out")


def test_report_respects_run_date(spark, run, tmp_path):
    write_file(
        tmp_path / "yellow_trips.parquet",
        "yellow_trips",
        [trip("2030-05-01 10:00"), trip()],
    )
    run(
        "report metrics.reports.metrics_overall --data @ --run-date 2030-06-01 --save-to @result"
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().total_trips == 1
