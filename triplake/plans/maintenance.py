"""In-place maintenance jobs for a day-partitioned lake. Each is safe to rerun if interrupted."""

import logging
import uuid
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StringType

from triplake.functions.times import month_start, nanos_to_millis
from triplake.functions.values import is_valid_key, total
from triplake.operators.filters import STANDARD_PERIOD, DateRange
from triplake.operators.lookups import (
    Lookup,
    join_hint,
    join_lookup,
    estimate_table_bytes,
)
from triplake.operators.messages import message_order_key, valid_trips
from triplake.operators.summaries import trip_count
from triplake.operators.trips import (
    drop_null_pickup,
    fill_missing,
    parse_pickup_time,
    to_lake_rows,
)
from triplake.schema import (
    DAY_PARTITION_COLUMNS,
    LAKE_ROW,
    STORED_COLUMNS,
    nanosecond_trip_schema,
    build_schema,
)
from triplake.sources.lake import (
    append_to_lake,
    open_lake_for_update,
    open_lake,
    day_partition,
    partition_date,
    read_lake,
    require_outside_lake,
)
from triplake.sources.partitioned import PartitionedTable
from triplake.sources.tables import read_table, table_path
from triplake.workspace import (
    materialize,
    materialize_with_metrics,
    observe,
    release,
    scratch_folder,
)

log = logging.getLogger(__name__)


class BackfillReport(NamedTuple):
    """Counts of records written and records with no parseable pickup time."""

    stored: int
    unreadable: int


class ImportReport(NamedTuple):
    """Counts of trips inserted and archive rows with a null pickup time."""

    added: int
    timeless: int


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest trip for each valid key, ignoring invalid `messages`."""
    keyed_trips = valid_trips(messages).filter(is_valid_key())
    order_key = message_order_key(messages)
    latest_values = (max_by(name, order_key).alias(name) for name in STORED_COLUMNS[1:])
    return keyed_trips.groupBy("key").agg(*latest_values)


def upsert_trips(changes: DataFrame, lake_path: str) -> DataFrame:
    """Upsert `changes`, which must have one trip per key, into the lake at `lake_path`.

    Each change replaces all existing rows with its key, across all partitions. Only affected
    partitions are rewritten. Returns each `key` with its `action`: `updated` or `inserted`.
    """
    lake = open_lake_for_update(changes.sparkSession, lake_path)
    changes, change_metrics = materialize_with_metrics(
        to_lake_rows(changes),
        size=estimate_table_bytes(changes.select("key")),
        days=lake.partition_names(),
    )
    change_keys = changes.select("key").hint(
        join_hint(changes.sparkSession, change_metrics["size"])
    )

    matched_rows = (
        lake.read()
        .select("key", *DAY_PARTITION_COLUMNS)
        .join(change_keys, "key", "left_semi")
    )
    stale_rows, stale_metrics = materialize_with_metrics(
        matched_rows, days=lake.partition_names()
    )
    incoming_days = set(change_metrics["days"])
    stale_days = set(stale_metrics["days"])

    # Most changes are inserts, so anti-join on the much smaller set of matched keys.
    matched_keys = Lookup(stale_rows.select("key").distinct())
    unchanged_rows = matched_keys.join_to(
        lake.read(incoming_days | stale_days, whole=True), ["key"], "left_anti"
    )
    lake.replace(
        unchanged_rows.unionByName(changes, allowMissingColumns=True),
        stale_days - incoming_days,
    )
    release(stale_rows)

    existing_keys = matched_keys.table.withColumn("stored", lit(True))
    flagged_keys = changes.select("key", lit(False).alias("stored")).union(
        existing_keys
    )
    action = when(F.max("stored"), "updated").otherwise("inserted")
    return flagged_keys.groupBy("key").agg(action.alias("action"))


def backfill(records: DataFrame, lake_path: str, period: DateRange) -> BackfillReport:
    """Overwrite the lake's day partitions in `period` with the delivered `records` for those days.

    Missing values are zero-filled, as when publishing. Partitions with no new records are emptied.
    """
    in_period = period.covers_day_of("pickup_datetime")
    trips, observation = observe(
        parse_pickup_time(fill_missing(records)),
        stored=count_if(in_period),
        unreadable=count_if(isnull("pickup_datetime")),
    )
    partitions = [day_partition(day) for day in period.dates()]
    open_lake_for_update(records.sparkSession, lake_path).replace(
        to_lake_rows(trips.filter(in_period)), partitions
    )
    report = BackfillReport(**observation.get)
    log.info("Backfilled %d trips; %d records had no readable time", *report)
    return report


def monthly_archive(spark: SparkSession, archive_path: str) -> PartitionedTable:
    """Return the archive of lake rows, partitioned by year, month and `move` (archival batch ID)."""
    schema = build_schema(LAKE_ROW, move=StringType())
    return PartitionedTable(spark, archive_path, schema, ("year", "month", "move"))


def archive_expired(
    spark: SparkSession, lake_path: str, archive_path: str, cutoff: date
) -> int:
    """Move day partitions before `cutoff` to the archive and return the number moved.

    Partitions are cleared only after their rows have been archived with all columns.
    """
    require_outside_lake(spark, lake_path, archive_path)
    lake = open_lake_for_update(spark, lake_path)
    partitions = lake.partitions_of(lake.read().filter(partition_date() < cutoff))
    if partitions:
        batch_id = lit(f"before-{cutoff}-{uuid.uuid4().hex}")
        expired_rows = lake.read(partitions, whole=True).withColumn("move", batch_id)
        lake.hand_over(partitions, expired_rows, monthly_archive(spark, archive_path))
    return len(partitions)


def read_lake_and_archive(
    spark: SparkSession, lake_path: str, archive_path: str
) -> DataFrame:
    """Union the lake and its archive, recording each row's source in `store`."""
    lake_rows = read_lake(spark, lake_path).withColumn("store", lit("lake"))
    archive_rows = (
        monthly_archive(spark, archive_path).read().withColumn("store", lit("archive"))
    )
    return lake_rows.unionByName(archive_rows.drop("move"))


def compact_days(
    spark: SparkSession, lake_path: str, small_file_bytes: int = 8 * 1024 * 1024
) -> int:
    """Compact day partitions with multiple files under `small_file_bytes` and return their count.

    All rows and columns are preserved. Other partitions are not rewritten.
    """
    lake = open_lake_for_update(spark, lake_path)
    if not lake.has_partitions():
        return 0
    small_file_rows = lake.read().filter(col("_metadata.file_size") < small_file_bytes)
    file_counts = small_file_rows.groupBy(*DAY_PARTITION_COLUMNS).agg(
        countDistinct("_metadata.file_name").alias("files")
    )
    partitions = lake.partitions_of(file_counts.filter("files > 1"))
    if partitions:
        lake.replace(lake.read(partitions, whole=True))
    return len(partitions)


def erase_keys(requests: DataFrame, lake_path: str) -> int:
    """Delete rows matching a valid `key` in `requests`; return the number of partitions rewritten.

    Rows with a null pickup time have their own partition, which is included in the count.
    """
    lake = open_lake_for_update(requests.sparkSession, lake_path)
    keys = Lookup(requests.filter(is_valid_key()).select("key").distinct())
    partitions = lake.partitions_of(keys.join_to(lake.read(), ["key"], "left_semi"))
    if partitions:
        lake.replace(
            keys.join_to(lake.read(partitions, whole=True), ["key"], "left_anti"),
            partitions,
        )
    release(keys.table)
    return len(partitions)


def _trip_dedup_key() -> Column:
    """Build the deduplication key: `key` if it is valid, otherwise all other trip columns.

    Struct comparison is null-safe and treats NaN as equal to NaN.
    """
    values = when(~is_valid_key(), struct(*STORED_COLUMNS[1:])).alias("values")
    return struct(when(is_valid_key(), col("key")).alias("key"), values).alias(
        "identity"
    )


def import_archive(
    spark: SparkSession, source_paths: Sequence[str], lake_path: str
) -> ImportReport:
    """Insert trips missing from the lake, read from unpartitioned files with nanosecond timestamps.

    Rows are duplicates if they share a valid key, or have no valid key and match on all other
    columns. The earliest row is kept, with ties broken by the other columns in ascending order.
    The import only inserts missing trips, so it is idempotent and safe to rerun if interrupted.
    """
    lake = open_lake_for_update(spark, lake_path)
    archive_rows = spark.read.schema(nanosecond_trip_schema("pickup_nanos")).parquet(
        *source_paths
    )
    archive_rows = archive_rows.withColumn(
        "pickup_datetime", nanos_to_millis("pickup_nanos")
    )
    earliest_trip = F.min(struct("pickup_datetime", *STORED_COLUMNS[:-1])).alias("trip")
    trips = materialize(
        drop_null_pickup(archive_rows).groupBy(_trip_dedup_key()).agg(earliest_trip)
    )

    # The archive is the smaller side, so semi-join on its keys to filter the lake before shuffling.
    archive_keys = Lookup(trips.select("identity"))
    existing_keys = archive_keys.join_to(
        lake.read().select(_trip_dedup_key()), ["identity"], "left_semi"
    )
    missing_trips = trips.join(
        existing_keys.distinct(), "identity", "left_anti"
    ).select("trip.*")
    new_rows, metrics = materialize_with_metrics(
        to_lake_rows(missing_trips), added=count("*")
    )
    lake.append(new_rows)
    release(trips, archive_keys.table, new_rows)
    report = ImportReport(
        metrics["added"], archive_rows.filter(isnull("pickup_nanos")).count()
    )
    log.info("Imported %d trips; %d archive rows had no time", *report)
    return report


def _create_working_lake(spark: SparkSession, data_dir: str) -> str:
    lake_path = scratch_folder(spark, "lake")
    append_to_lake(read_table(spark, data_dir, "lake_trips"), lake_path)
    return lake_path


def lake_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a working copy of the lake and return each row with its `action`."""
    lake_path = _create_working_lake(spark, data_dir)
    actions = upsert_trips(
        get_latest_versions(read_table(spark, data_dir, "trip_messages")), lake_path
    )
    return join_lookup(read_lake(spark, lake_path), actions, ["key"], "left").na.fill(
        {"action": "kept"}
    )


def lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a working copy of the lake with September 2014 backfilled from delivered records."""
    lake_path = _create_working_lake(spark, data_dir)
    september = DateRange(date(2014, 9, 1), date(2014, 9, 30))
    backfill(read_table(spark, data_dir, "trip_records"), lake_path, september)
    return read_lake(spark, lake_path)


def lake_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly lake and archive statistics after archiving days before the standard period."""
    lake_path = _create_working_lake(spark, data_dir)
    archive_path = scratch_folder(spark, "archive")
    archive_expired(spark, lake_path, archive_path, STANDARD_PERIOD.start)
    return (
        read_lake_and_archive(spark, lake_path, archive_path)
        .groupBy("store", month_start("pickup_datetime").alias("month_start"))
        .agg(
            trip_count(),
            total("passenger_count").alias("passengers"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def lake_erase_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a working copy of the lake, including null pickup times, with requested keys erased."""
    lake_path = scratch_folder(spark, "lake")
    open_lake(spark, lake_path).append(
        to_lake_rows(read_table(spark, data_dir, "lake_trips"))
    )
    erase_keys(read_table(spark, data_dir, "erasure_requests"), lake_path)
    return read_lake(spark, lake_path)


def archive_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a working copy of the lake with missing trips imported from the legacy archives."""
    lake_path = _create_working_lake(spark, data_dir)
    source_paths = [
        table_path(data_dir, name) for name in ("archive_trips", "archive_overlap")
    ]
    import_archive(spark, source_paths, lake_path)
    return read_lake(spark, lake_path)
