"""End-to-end tests for the daily job and the CLI, starting from CSV input."""

import shlex
from datetime import date, timedelta
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import csv_line, list_data_files, delivered, values
from triplake.cli import parse_command
from triplake.functions.csv_text import HEADER
from triplake.plans import daily
from triplake.plans.publish import read_published_trips
from triplake.sources.deliveries import read_export
from triplake.sources.lake import read_lake
from triplake.sources.tables import TABLES, table_path
from triplake.sources.topics import FolderTopic
from triplake.streaming.runner import Sink


@pytest.fixture
def work(tmp_path):
    """Create a working directory containing one input CSV file."""
    trips = [
        delivered("a", passenger_count=3),
        delivered("b", passenger_count=None, pickup_longitude=None),
        delivered("early", "2012-01-01 00:00:00 UTC"),
        delivered("timeless", None),
    ]
    (tmp_path / "in").mkdir()
    lines = [HEADER, *map(csv_line, trips), "a made-up,short line"]
    (tmp_path / "in/trips.csv").write_text("\n".join(lines))
    return tmp_path


def run_daily_job(spark, work_dir):
    topic = FolderTopic(f"{work_dir}/topic")
    lake = Sink(f"{work_dir}/lake", f"{work_dir}/checkpoint")
    summary_path = f"{work_dir}/summary"
    return daily.run_daily_job(
        spark, f"{work_dir}/in", topic, lake, summary_path, retry_delay=timedelta(0)
    )


def test_each_run_republishes_deliveries(spark, work):
    for run_count in (1, 2):
        report = run_daily_job(spark, work)
        assert report.published == (4, 1)
        assert report.ingested.counts == {"valid": 3, "invalid": 1}
        assert (
            values(report.ingested.read(), "key")
            == ["a"] * run_count + ["b"] * run_count
        )
        assert values(report.summary, *report.summary.columns) == [
            (date(2014, 3, 8), 1.5, 3, 0)
        ]


def test_retries_failed_stage_once(spark, work, monkeypatch):
    consolidate = Mock(side_effect=[OSError, "summary"])
    monkeypatch.setattr(daily, "consolidate", consolidate)
    assert run_daily_job(spark, work).summary == "summary"
    assert read_lake(spark, f"{work}/lake").count() == 2


def test_job_aborts_when_retry_fails(spark, work, monkeypatch):
    ingest = Mock(side_effect=OSError)
    monkeypatch.setattr(daily, "ingest", ingest)
    with pytest.raises(OSError):
        run_daily_job(spark, work)
    assert ingest.call_count == 2
    assert not (work / "summary").exists()


@pytest.fixture
def run(spark, work):
    """Return a function that runs a CLI command, expanding `@` to the working directory."""

    def run_command(line):
        parse_command([arg.replace("@", f"{work}/") for arg in shlex.split(line)])(
            spark
        )

    return run_command


def test_commands_from_delivery_to_summary(spark, work, run):
    bbox_args = (
        "--longitude-min -74 --longitude-max -73 --latitude-min 40.5 --latitude-max 41"
    )
    run("check-deliveries --deliveries @in --output @report")
    run("publish --deliveries @in --topic @topic")
    run(f"ingest --topic @topic --lake @lake --checkpoint @progress {bbox_args}")
    run(
        "stream quarantine --topic @topic --output @rejected --checkpoint @rejected-progress"
    )
    run("consolidate --lake @lake --summary @summary")
    run("replay --lake @lake --topic @replayed")

    def read_output_column(name, column):
        return values(spark.read.parquet(f"{work}/{name}"), column)

    assert read_output_column("report", "first_malformed") == [6]
    assert read_output_column("rejected", "reason") == ["bad_time"]
    assert read_output_column("summary", "date") == [date(2012, 1, 1), date(2014, 3, 8)]
    assert values(
        read_published_trips(spark, FolderTopic(f"{work}/replayed")), "key"
    ) == ["a", "early"]


def test_lake_maintenance_commands(spark, work, run):
    run(
        "daily --deliveries @in --topic @topic --lake @raw --checkpoint @progress --summary @days"
    )
    run("compact --lake @raw --output @lake --timeless @timeless")
    run("archive --lake @lake --archive @archive --cutoff 2013-01-01")
    run("export --lake @lake --output @export")
    assert values(read_export(spark, f"{work}/export"), "key") == ["a", "b"]

    run(
        "scan --lake @lake --period 2014-01-01 2015-01-01 --box -1 1 40 41 --output @found"
    )
    assert values(spark.read.parquet(f"{work}/found"), "key") == ["b"]

    run("working-set --deliveries @in --output @first --trips 1")
    run("backfill --deliveries @first --lake @lake --period 2014-03-08 2014-03-08")
    assert values(read_lake(spark, f"{work}/lake"), "key") == ["a"]


@pytest.mark.parametrize(
    "line",
    [
        "consolidate-cells --lake {lake_trips} --summary @out",
        "consolidate-zones --lake {lake_trips} --zones {service_zones} --summary @out",
        "sample --lake {lake_trips} --share 0.5 --seed 3 --output @out",
        "deduplicate --lake {lake_trips} --output @out",
        "split-quality --lake {lake_trips} --output @out",
        "repair-types --lake {lake_trips} --output @out",
        "to-millis --lake {archive_trips} --time-column pickup_nanos --output @out",
        "ingest --topic log:{trip_messages} --checkpoint @at --lake @out --more-fields 'n BIGINT'",
        "fan-out {stream} --filters {ingest_filters}",
        "zone-hours {stream} --zones {service_zones}",
        "surge-alerts {stream} --lake {lake_trips} --period 2014-01-01 2014-12-31",
        "match-deliveries {stream} --records {trip_records}",
        "train-fares --lake {lake_trips} --model @model; score-fares {stream} --model @model",
        "upsert --topic log:{trip_messages} --lake @out",
        "history --topic log:{trip_messages} --output @out",
        "stream latest-trips {stream}; compact-days --lake @out",
        "import-archive --lake @out --files {archive_overlap}; erase --lake @out --keys {keys}",
        "daily --by-header --deliveries @in --topic @t --lake @out --checkpoint @at --summary @s",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_non_empty_output(work, run, awkward_data, line):
    tables = {name: table_path(awkward_data, name) for name in TABLES}
    stream_args = (
        f"--topic log:{tables['trip_messages']} --checkpoint @progress --output @out"
    )
    for command in line.format(
        stream=stream_args, keys=tables["erasure_requests"], **tables
    ).split(";"):
        run(command)
    assert sum(
        pq.read_metadata(work / "out" / name).num_rows
        for name in list_data_files(work / "out")
    )


def test_query_command_prints_or_saves_without_overwriting(
    spark, work, run, awkward_data, capsys
):
    run(f"query tariff_fare_check --data {awkward_data}")
    assert "overcharged" in capsys.readouterr().out
    run(f"query trip_column_profile --data {awkward_data} --save-to @profile")
    assert spark.read.parquet(f"{work}/profile").count() == 8
    with pytest.raises(AnalysisException, match="already exists"):
        run(f"query trip_column_profile --data {awkward_data} --save-to @in")
