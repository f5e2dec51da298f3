"""Ingest taxi trips from CSV files through a topic into a Parquet lake, and report on them."""

import argparse
import dataclasses
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from triplake.analytics.cells import consolidate_by_cell
from triplake.analytics.zones import consolidate_by_zone
from triplake.catalog import QUERIES
from triplake.functions.geo import Box
from triplake.models.fare_model import train_and_test
from triplake.operators.filters import DateRange, TripFilter
from triplake.plans import extracts, history, maintenance, rewrites
from triplake.plans.consolidate import consolidate
from triplake.plans.daily import RETRY_DELAY, run_daily_job
from triplake.plans.publish import publish_deliveries, replay_lake
from triplake.quality.deliveries import check_csv_files
from triplake.quality.lake import split_by_quality
from triplake.schema import INGEST_FILTER, SERVICE_ZONE, TRIP
from triplake.sources.deliveries import read_delivered_trips, read_numbered_lines
from triplake.sources.lake import read_lake, read_lake_all_columns, require_outside_lake
from triplake.sources.parquet import require_source_outside_target, write_new_table
from triplake.sources.topics import topic_at
from triplake.streaming import (
    delivery_match,
    demand,
    fanout,
    ingest,
    monitors,
    scoring,
    trip_state,
)
from triplake.streaming.runner import TriggerConfig, Sink

Command = Callable[[SparkSession, Namespace], None]

_STREAM_JOBS = {
    "quarantine": ingest.quarantine,
    "recording": ingest.record_topic,
    "unknown-fields": ingest.ingest_with_unknown_fields,
    "unique-trips": trip_state.ingest_without_copies,
    "trip-versions": trip_state.track_trip_versions,
    "latest-trips": trip_state.ingest_latest_versions,
    "daily-summary": monitors.maintain_daily_summary,
    "arrivals": monitors.monitor_arrivals,
    "sliding-demand": demand.track_sliding_demand,
    "busy-spells": demand.track_busy_spells,
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _required_arg(help_text: str, **kwargs) -> dict:
    return {"required": True, "help": help_text, **kwargs}


_ARGUMENTS = {
    "--deliveries": _required_arg("headered trip CSV file, or a folder of them"),
    "--topic": _required_arg(
        "kafka://SERVERS/NAME, [partitioned-]log:PATH or a folder", type=topic_at
    ),
    "--lake": _required_arg("root folder of the lake"),
    "--checkpoint": _required_arg("folder in which the stream records its progress"),
    "--summary": _required_arg("Parquet table to replace with the daily summary"),
    "--output": _required_arg("where to write the result"),
    "--timeless": _required_arg("new table for the rows without a pickup time"),
    "--archive": _required_arg("root folder of the monthly archive"),
    "--cutoff": _required_arg(
        "first date that stays in the lake", type=date.fromisoformat
    ),
    "--period": _required_arg("first and last date", type=date.fromisoformat, nargs=2),
    "--box": _required_arg(
        "least and greatest longitude, then latitude", type=float, nargs=4
    ),
    "--zones": _required_arg("Parquet table of the service zones"),
    "--filters": _required_arg("Parquet table of each subscriber's filter parameters"),
    "--records": _required_arg("folder in which the source records arrive as Parquet"),
    "--model": _required_arg("folder of the fare model"),
    "--data": _required_arg("folder that holds each table as NAME.parquet"),
    "--start-date": {
        "type": date.fromisoformat,
        "help": "accept trips from 00:00 on this date",
    },
    "--end-date": {
        "type": date.fromisoformat,
        "help": "accept trips until 00:00 on this date",
    },
    "--longitude-min": {
        "type": float,
        "help": "west edge; the box yields to a pair of dates",
    },
    "--longitude-max": {"type": float, "help": "east edge"},
    "--latitude-min": {"type": float, "help": "south edge"},
    "--latitude-max": {"type": float, "help": "north edge"},
    "--batch-size": {
        "type": int,
        "help": "most messages (broker) or files (otherwise) per batch",
    },
    "--interval": {
        "type": _parse_seconds,
        "help": "keep running, with a batch every so many seconds",
    },
    "--rows-per-file": {"type": int, "help": "most trips in one lake file"},
    "--strict": {"action": "store_true", "help": "fail on an invalid message"},
    "--more-fields": {
        "help": "further message fields to store, like 'tip_amount DOUBLE'"
    },
    "--keep-extra-fields": {
        "action": "store_true",
        "help": "store all undeclared fields too",
    },
    "--by-header": {
        "action": "store_true",
        "help": "find each file's columns by its header",
    },
    "--quoted-breaks": {
        "action": "store_true",
        "help": "with --by-header, let cells span lines",
    },
    "--keys": _required_arg("Parquet table with the key of each trip to erase"),
    "--files": _required_arg(
        "flat Parquet trip files with their times in pickup_nanos", nargs="+"
    ),
    "--retry-delay": {
        "type": _parse_seconds,
        "default": RETRY_DELAY,
        "help": "seconds before a retry",
    },
    "--time-column": {
        "default": "pickup_datetime",
        "help": "the column that holds nanoseconds",
    },
    "--trips": {
        "type": int,
        "default": extracts.WORKING_SET_TRIPS,
        "help": "how many to take",
    },
    "--share": {"type": float, "default": 0.01, "help": "part of each month to draw"},
    "--seed": {"type": int, "default": 0, "help": "the same seed draws the same trips"},
    "--save-to": {
        "help": "new Parquet table for the result, instead of showing its start"
    },
    "table": {"choices": _STREAM_JOBS},
    "name": {"choices": QUERIES, "metavar": "NAME"},
}

_FILTER_FIELDS = [field.name for field in dataclasses.fields(TripFilter)]
_FILTER_OPTIONS = [f"--{name.replace('_', '-')}" for name in _FILTER_FIELDS]
_STREAM_OPTIONS = ["--topic", "--checkpoint", "--batch-size", "--interval"]

_PARSER = argparse.ArgumentParser(prog="triplake", description=__doc__)
_COMMANDS = _PARSER.add_subparsers(required=True, metavar="COMMAND")


def parse_command(argv: Sequence[str]) -> Callable[[SparkSession], None]:
    """Parse `argv` and return the job to run. Exit with a usage message on invalid arguments."""
    args = _PARSER.parse_args(argv)
    return partial(args.command, args=args)


def _register_command(
    name: str, *arg_names: str, epilog: str = ""
) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        parser = _COMMANDS.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for arg_name in arg_names:
            parser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        parser.set_defaults(command=command)
        return command

    return register


def _build_trip_filter(args: Namespace) -> TripFilter:
    return TripFilter(*(getattr(args, name) for name in _FILTER_FIELDS))


def _build_stream_kwargs(args: Namespace) -> dict:
    sink = Sink(args.output, args.checkpoint)
    trigger = TriggerConfig(args.batch_size, args.interval)
    return {"topic": args.topic, "sink": sink, "pace": trigger}


def _format_job_list(jobs: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )


@_register_command(
    "publish", "--deliveries", "--topic", "--by-header", "--quoted-breaks"
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish all delivered trips to the topic as JSON, filling missing values with zero."""
    publish_deliveries(
        spark, args.deliveries, args.topic, args.by_header, args.quoted_breaks
    )


@_register_command(
    "ingest",
    *_STREAM_OPTIONS,
    *("--lake", "--rows-per-file", "--strict", "--more-fields", "--keep-extra-fields"),
    *_FILTER_OPTIONS,
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest trips that pass the filter into the lake exactly once, partitioned by pickup date."""
    extra_fields = StructType.fromDDL(args.more_fields) if args.more_fields else ()
    ingest.ingest(
        spark,
        args.topic,
        Sink(args.lake, args.checkpoint),
        _build_trip_filter(args),
        TriggerConfig(args.batch_size, args.interval),
        args.rows_per_file,
        args.strict,
        StructType([*TRIP, *extra_fields]),
        args.keep_extra_fields,
    )


@_register_command("consolidate", "--lake", "--summary")
def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Recompute the daily passenger summary from the whole lake and show the first rows."""
    consolidate(spark, args.lake, args.summary).orderBy("date").show(5)


@_register_command(
    "daily",
    *(
        "--deliveries",
        "--topic",
        "--checkpoint",
        "--lake",
        "--summary",
        "--retry-delay",
    ),
    "--by-header",
    *_FILTER_OPTIONS,
)
def _daily(spark: SparkSession, args: Namespace) -> None:
    """Run publish, ingest and consolidate in order, retrying a failed stage once."""
    lake_sink = Sink(args.lake, args.checkpoint)
    trip_filter = _build_trip_filter(args)
    locations = args.deliveries, args.topic, lake_sink, args.summary
    run_daily_job(spark, *locations, trip_filter, args.retry_delay, args.by_header)


@_register_command("consolidate-cells", "--lake", "--summary")
def _consolidate_cells(spark: SparkSession, args: Namespace) -> None:
    """Recompute the daily summary for each grid cell."""
    consolidate_by_cell(spark, args.lake, args.summary)


@_register_command("consolidate-zones", "--lake", "--zones", "--summary")
def _consolidate_zones(spark: SparkSession, args: Namespace) -> None:
    """Recompute the daily summary for each service zone."""
    require_source_outside_target(spark, args.zones, args.summary)
    zones = spark.read.schema(SERVICE_ZONE).parquet(args.zones)
    consolidate_by_zone(spark, args.lake, zones, args.summary)


@_register_command(
    "stream",
    "table",
    *_STREAM_OPTIONS,
    "--output",
    epilog=_format_job_list(_STREAM_JOBS),
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streaming jobs whose only input is the topic."""
    _STREAM_JOBS[args.table](spark, **_build_stream_kwargs(args))


@_register_command("fan-out", *_STREAM_OPTIONS, "--filters", "--output")
def _fan_out(spark: SparkSession, args: Namespace) -> None:
    """Write the trips that match each subscriber's filter."""
    filters = spark.read.schema(INGEST_FILTER).parquet(args.filters)
    fanout.fan_out(spark, filters=filters, **_build_stream_kwargs(args))


@_register_command("zone-hours", *_STREAM_OPTIONS, "--zones", "--output")
def _zone_hours(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly trip counts and revenue for each service zone."""
    zones = spark.read.schema(SERVICE_ZONE).parquet(args.zones)
    demand.track_zone_hours(spark, zones=zones, **_build_stream_kwargs(args))


@_register_command("surge-alerts", *_STREAM_OPTIONS, "--lake", "--period", "--output")
def _surge_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert when hourly demand far exceeds that of a baseline period in the lake."""
    period = DateRange(*args.period)
    baseline = demand.hourly_baseline(read_lake(spark, args.lake, period), period)
    demand.alert_on_surges(spark, baseline=baseline, **_build_stream_kwargs(args))


@_register_command("match-deliveries", *_STREAM_OPTIONS, "--records", "--output")
def _match_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Confirm which source records reach the topic within a day."""
    delivery_match.match_deliveries(spark, args.records, **_build_stream_kwargs(args))


@_register_command("train-fares", "--lake", "--model")
def _train_fares(spark: SparkSession, args: Namespace) -> None:
    """Train and save a fare model, and report its error on held-out days."""
    train_and_test(read_lake(spark, args.lake), args.model)


@_register_command("score-fares", *_STREAM_OPTIONS, "--model", "--output")
def _score_fares(spark: SparkSession, args: Namespace) -> None:
    """Write a fare prediction for every city trip in the topic."""
    scoring.score_fares(spark, model_path=args.model, **_build_stream_kwargs(args))


@_register_command("replay", "--lake", "--topic")
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Republish stored trips for a consumer that missed them."""
    replay_lake(spark, args.lake, args.topic)


@_register_command("check-deliveries", "--deliveries", "--output")
def _check_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Validate each CSV file against the trip schema and write a report."""
    write_new_table(
        check_csv_files(read_numbered_lines(spark, args.deliveries)), args.output
    )


@_register_command("working-set", "--deliveries", "--output", "--trips")
def _working_set(spark: SparkSession, args: Namespace) -> None:
    """Export the first N delivered trips as CSV."""
    require_source_outside_target(spark, args.deliveries, args.output)
    lines = read_numbered_lines(spark, args.deliveries)
    extracts.export_first_trips(lines, args.output, args.trips)


@_register_command("sample", "--lake", "--output", "--share", "--seed")
def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write a reproducible sample of stored trips, stratified by month."""
    extracts.sample_working_set(spark, args.lake, args.output, args.share, args.seed)


@_register_command("scan", "--lake", "--period", "--box", "--output")
def _scan(spark: SparkSession, args: Namespace) -> None:
    """Extract the stored trips picked up within both a date range and a bounding box."""
    require_outside_lake(spark, args.lake, args.output)
    trips = extracts.scan_lake(
        spark, args.lake, DateRange(*args.period), Box(*args.box)
    )
    write_new_table(trips, args.output)


@_register_command("export", "--lake", "--output")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the whole lake as CSV in the delivery format."""
    extracts.export_lake(spark, args.lake, args.output)


@_register_command("compact", "--lake", "--output", "--timeless")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of the lake, repartitioned by pickup date."""
    rewrites.compact_lake(spark, args.lake, args.output, args.timeless)


@_register_command("deduplicate", "--lake", "--output")
def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Copy the lake, removing duplicates caused by republishing."""
    rewrites.deduplicate_lake(spark, args.lake, args.output)


@_register_command("split-quality", "--lake", "--output")
def _split_quality(spark: SparkSession, args: Namespace) -> None:
    """Copy the lake, splitting it into valid trips and quarantined trips with their failed rules."""
    require_outside_lake(spark, args.lake, args.output)
    split_by_quality(read_lake_all_columns(spark, args.lake), args.output)


@_register_command("repair-types", "--lake", "--output")
def _repair_types(spark: SparkSession, args: Namespace) -> None:
    """Copy a lake with inconsistent file schemas into a table with a single schema."""
    rewrites.repair_mixed_types(spark, args.lake, args.output)


@_register_command("to-millis", "--lake", "--output", "--time-column")
def _to_millis(spark: SparkSession, args: Namespace) -> None:
    """Copy an unpartitioned trip file, truncating nanosecond timestamps to milliseconds."""
    rewrites.convert_nanosecond_file(spark, args.lake, args.output, args.time_column)


@_register_command("upsert", "--topic", "--lake")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest version of each trip from the topic into the lake by key."""
    args.topic.require_offsets()
    maintenance.upsert_trips(
        maintenance.get_latest_versions(args.topic.read(spark)), args.lake
    )


@_register_command("backfill", "--deliveries", "--lake", "--period")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the lake partitions in a date range with the delivered trips for those dates."""
    records = read_delivered_trips(spark, args.deliveries)
    maintenance.backfill(records, args.lake, DateRange(*args.period))


@_register_command("archive", "--lake", "--archive", "--cutoff")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move partitions older than the cutoff date from the lake to the monthly archive."""
    maintenance.archive_expired(spark, args.lake, args.archive, args.cutoff)


@_register_command("compact-days", "--lake")
def _compact_days(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each daily partition in place."""
    maintenance.compact_days(spark, args.lake)


@_register_command("erase", "--lake", "--keys")
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete all rows with the given trip keys from the lake."""
    maintenance.erase_keys(spark.read.parquet(args.keys), args.lake)


@_register_command("import-archive", "--lake", "--files")
def _import_archive(spark: SparkSession, args: Namespace) -> None:
    """Import trips from legacy nanosecond-timestamp files, skipping those already in the lake."""
    maintenance.import_archive(spark, args.files, args.lake)


@_register_command("history", "--topic", "--output")
def _history(spark: SparkSession, args: Namespace) -> None:
    """Write every version of each trip in the topic with its validity interval."""
    args.topic.require_offsets()
    write_new_table(history.build_version_history(args.topic.read(spark)), args.output)


@_register_command(
    "query", "name", "--data", "--save-to", epilog=_format_job_list(QUERIES)
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in check, report, model or trial job against a data directory."""
    result = QUERIES[args.name](spark, args.data)
    if args.save_to:
        write_new_table(result, args.save_to)
    else:
        result.show(truncate=40)
