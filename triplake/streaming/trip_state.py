"""Streaming jobs with per-trip state, which is always stored off the heap."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    equal_null,
    isnull,
    left,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from triplake.functions.values import is_valid_key
from triplake.operators.lookups import Lookup, join_hint, estimate_table_bytes
from triplake.operators.messages import (
    order_columns,
    message_order_key,
    select_trip_schema,
)
from triplake.operators.trips import to_lake_rows
from triplake.schema import DAY_PARTITION_COLUMNS, STORED_COLUMNS
from triplake.sources.lake import open_lake_for_update
from triplake.sources.partitioned import PartitionedTable
from triplake.sources.topics import Topic, recorded_topic
from triplake.streaming.ingest import trip_stream
from triplake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    Sink,
    StreamResult,
    log_updates,
    run_stream,
    upsert_stream,
)
from triplake.workspace import materialize, observe, release


def ingest_without_copies(
    spark: SparkSession, topic: Topic, sink: Sink, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamResult:
    """Append the first occurrence of each trip and drop duplicates, however late they arrive.

    Duplicates share a valid key and match on all other fields. An aggregation is used instead of
    `dropDuplicates` so that each task pre-aggregates bursts of retries before the shuffle.
    """
    topic.require_offsets()
    # Group messages without a valid key by offset so they are never deduplicated.
    keyless_offset = when(~is_valid_key(), col("topic_offset")).alias("keyless_offset")
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    trips = trip_stream(spark, topic, pace).withColumn(
        "batch_time", current_timestamp()
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    distinct_trips = trips.groupBy(*STORED_COLUMNS, keyless_offset).agg(
        is_new.alias("is_new")
    )
    return log_updates(
        distinct_trips.filter("is_new").select(*STORED_COLUMNS), sink, pace
    )


def track_trip_versions(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    pace: TriggerConfig = AVAILABLE_NOW,
    num_buckets: int = 64,
) -> StreamResult:
    """Maintain one row per trip with its latest version and message count.

    The table has `num_buckets` partitions, which must not change once it is created. Buckets are
    assigned by hashing the key prefix, which trips from the same day tend to share, so each batch
    rewrites only a few partitions.
    """
    topic.require_offsets()
    trips = trip_stream(
        spark, topic, pace, select_trip_schema("key", "fare_amount", "passenger_count")
    )
    order_key = message_order_key(trips)
    value_columns = ("fare_amount", "passenger_count", "pickup_datetime")
    trip_states = (
        trips.filter(is_valid_key())
        .groupBy("key")
        .agg(
            count("*").alias("messages"),
            max_by("topic_offset", order_key).alias("last_offset"),
            *(max_by(name, order_key).alias(name) for name in value_columns),
            min_by("fare_amount", order_key).alias("first_fare"),
        )
        .withColumn("fare_changed", ~equal_null("first_fare", "fare_amount"))
    )
    bucket = pmod(xxhash64(left("key", lit(len("2014-03-08")))), lit(num_buckets))
    return upsert_stream(trip_states, sink, ["key"], pace, bucket=bucket)


def ingest_latest_versions(
    spark: SparkSession, topic: Topic, sink: Sink, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamResult:
    """Upsert the most recently sent message for each valid key into a day-partitioned lake.

    All messages without a valid key are kept. The lake itself is the state: each row stores its
    message's position in the topic, so batches can be replayed or processed out of order.
    """
    topic.require_offsets()
    trips = trip_stream(spark, topic, pace)
    lake_rows = to_lake_rows(trips, *order_columns(trips))
    lake = replace(open_lake_for_update(spark, sink.path), schema=lake_rows.schema)
    writer = lake_rows.writeStream.foreachBatch(
        lambda batch_df, _: _upsert_latest(batch_df, lake)
    )
    return run_stream(spark, writer, sink.checkpoint, lake.read, pace)


def _dedup_key(trips: DataFrame) -> Column:
    """Build the key shared by a trip's versions. Messages without a valid key get a unique one."""
    fallback_key = when(~is_valid_key(), message_order_key(trips)).alias("message")
    return struct("key", fallback_key).alias("_identity")


def _upsert_latest(batch_df: DataFrame, lake: PartitionedTable) -> None:
    """Upsert each trip's latest row in `batch_df` if it is newer than any version in `lake`."""
    latest_row = max_by(struct(*batch_df.columns), message_order_key(batch_df)).alias(
        "row"
    )
    latest_df = batch_df.groupBy(_dedup_key(batch_df)).agg(latest_row)
    latest_df, key_stats = observe(
        latest_df, size=estimate_table_bytes(latest_df.select("_identity"))
    )
    updates = materialize(latest_df.select("row.*"), lake.spark)

    lake.recover()
    if lake.has_partitions():
        _merge_updates(updates, key_stats.get["size"], lake)
    else:
        lake.append(updates)
    release(updates)


def _merge_updates(
    updates: DataFrame, total_key_bytes: int, lake: PartitionedTable
) -> None:
    """Merge `updates` (one row per trip) into `lake`, inserting new trips and replacing older rows.

    Most updates match no existing row, so the lookups hold only the keys to discard from each side.
    """
    dedup_key = _dedup_key(updates)
    order_key = message_order_key(updates)
    update_keys = updates.select(dedup_key).hint(join_hint(lake.spark, total_key_bytes))
    existing_rows = lake.read().select(
        dedup_key, order_key.alias("_order"), *DAY_PARTITION_COLUMNS
    )
    matched_rows = materialize(
        existing_rows.join(update_keys, "_identity", "left_semi")
    )

    latest_existing = matched_rows.groupBy("_identity").agg(
        F.max("_order").alias("_order")
    )
    matched_updates = updates.select("*", dedup_key).join(latest_existing, "_identity")
    is_newer = isnull("_order") | (order_key > col("_order")).eqNullSafe(True)
    stale_update_keys = Lookup(matched_updates.filter(~is_newer).select("_identity"))
    superseded_rows = stale_update_keys.join_to(
        matched_rows, ["_identity"], "left_anti"
    )
    superseded_rows, partition_observation = observe(
        superseded_rows, days=lake.partition_names()
    )
    superseded_keys = Lookup(superseded_rows.select("_identity").distinct())

    def exclude_keys(keys: Lookup, df: DataFrame) -> DataFrame:
        remaining_rows = keys.join_to(
            df.select("*", dedup_key), ["_identity"], "left_anti"
        )
        return remaining_rows.drop("_identity")

    # Delete superseded rows before appending. After a crash between the two steps, the replayed
    # batch finds no matching rows and inserts the updates.
    if not superseded_keys.is_empty:
        affected_partitions = partition_observation.get["days"]
        lake.replace(
            exclude_keys(superseded_keys, lake.read(affected_partitions, whole=True)),
            affected_partitions,
        )
    lake.append(exclude_keys(stale_update_keys, updates))
    release(matched_rows, stale_update_keys.table, superseded_keys.table)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, dropping retried and republished duplicates, and return the stored trips."""
    sink = Sink.scratch(spark, "unique-trips")
    return ingest_without_copies(spark, recorded_topic(data_dir), sink).read()


def stream_latest_trip_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic's backlog and return the latest version of every trip."""
    sink = Sink.scratch(spark, "trip-versions")
    return track_trip_versions(spark, recorded_topic(data_dir), sink).read()
