"""Stream-stream join that checks which source records reached the topic on time."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    to_date,
)
from pyspark.sql.types import ArrayType, LongType

from triplake.functions.times import day_number, floor_div, interval, seconds_between
from triplake.functions.values import is_valid_key
from triplake.operators.lookups import join_lookup
from triplake.operators.messages import select_trip_schema
from triplake.operators.trips import drop_null_pickup, parse_pickup_time
from triplake.schema import TRIP, build_schema
from triplake.sources.tables import table_path
from triplake.sources.topics import Topic, recorded_topic, stream_parquet
from triplake.streaming.event_time import MAX_SEND_DELAY, with_event_time
from triplake.streaming.ingest import trip_stream
from triplake.streaming.runner import (
    AVAILABLE_NOW,
    ROCKSDB_STATE_CONF,
    TriggerConfig,
    Sink,
    StreamResult,
    append_stream,
)

_RECORD_COLUMNS = ["key", "pickup_datetime"]
_MESSAGE_COLUMNS = ["topic_offset", "sent_at"]
# Include the send week in the join key to reduce skew from keys that are reused indefinitely.
_JOIN_KEY = ["key", "week"]


def _prepare_expected_records(records: DataFrame) -> DataFrame:
    return drop_null_pickup(parse_pickup_time(records.filter(is_valid_key()))).select(
        *_RECORD_COLUMNS
    )


def _week_number(timestamp: Column) -> Column:
    return floor_div(day_number(timestamp), 7)


def _count_copies(expected: DataFrame) -> DataFrame:
    """Deduplicate and count records within each Arrow batch, without state or a shuffle."""
    columns = expected.columns

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "copies"}).to_batches()

    return expected.mapInArrow(
        aggregate_batches, build_schema(expected.schema, copies=LongType())
    )


def _group_messages(messages: DataFrame) -> DataFrame:
    """Group messages that differ only in offset and send time, collecting both into arrays.

    Grouping is per Arrow batch, which bounds the array size and needs no state or shuffle.
    """
    key_schema = messages.drop(*_MESSAGE_COLUMNS).schema
    array_types = {
        name: ArrayType(messages.schema[name].dataType) for name in _MESSAGE_COLUMNS
    }

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(key_schema.names, use_threads=False)
            aggregated = groups.aggregate([(name, "list") for name in array_types])
            yield from aggregated.rename_columns(
                {f"{name}_list": name for name in array_types}
            ).to_batches()

    return messages.mapInArrow(
        aggregate_batches, build_schema(key_schema, **array_types)
    )


def _explode_delivery_weeks(expected: DataFrame) -> DataFrame:
    """Explode each record into one row per week in which its message could be sent on time."""
    pickup = col("pickup_datetime")
    weeks = sequence(
        _week_number(pickup), _week_number(pickup + interval(MAX_SEND_DELAY))
    )
    return _count_copies(expected).withColumn("week", explode(weeks))


def _build_salted_message_groups(trips: DataFrame, salts: int) -> DataFrame:
    """Group messages by key, day and salt, adding each group's latest send time as `last_sent`."""
    day = to_date("sent_at")
    salt = pmod(F.hash("topic_offset"), lit(salts))
    messages = trips.filter(is_valid_key()).select("key", *_MESSAGE_COLUMNS)
    groups = _group_messages(messages.withColumns({"day": day, "salt": salt}))
    return groups.withColumns(
        {"week": _week_number(col("day")), "last_sent": array_max("sent_at")}
    )


def _join_records_to_messages(
    records: DataFrame, message_groups: DataFrame
) -> DataFrame:
    """Join records to candidate message groups, then repartition and explode them in parallel."""
    pickup = col("pickup_datetime")
    event_time = col("picked_up")
    deadline = pickup + interval(MAX_SEND_DELAY)
    # The time bounds let the join evict state. A group ends less than a day after a matching message.
    in_range = col("sent").between(
        event_time, event_time + interval(MAX_SEND_DELAY + timedelta(days=1))
    )
    candidates = records.join(message_groups, _JOIN_KEY).filter(
        in_range & (array_min("sent_at") <= deadline)
    )

    repartitioned = candidates.repartition(*_RECORD_COLUMNS, "salt")
    pairs = repartitioned.select(
        *_RECORD_COLUMNS, "copies", inline(arrays_zip(*_MESSAGE_COLUMNS))
    )
    is_on_time = col("sent_at").between(pickup, deadline)
    delay = seconds_between("pickup_datetime", "sent_at").alias("delay_seconds")
    matches = pairs.filter(is_on_time).withColumn(
        "copy", expr("explode(sequence(1, copies))")
    )
    return matches.select(*_RECORD_COLUMNS, "topic_offset", delay)


def match_deliveries(
    spark: SparkSession,
    records: str,
    topic: Topic,
    sink: Sink,
    pace: TriggerConfig = AVAILABLE_NOW,
    record_disorder: timedelta | None = None,
    salts: int = 8,
) -> StreamResult:
    """Match records streamed from the Parquet path `records` to their on-time topic messages.

    The result has one row per match, plus a row with a null offset for each record that is still
    unmatched. An outer join would delay those rows until the watermark passes, so the job writes
    every record alongside the matches and `delivery_status` anti-joins them on read.

    Both streams are pre-aggregated so that hot keys contribute few rows to the join. Each record's
    matches are then distributed across `salts` tasks, which explode and write them.

    Join state is evicted only if both streams have bounded out-of-orderness: `disorder` for the
    topic and `record_disorder` for the records' pickup times.
    """
    topic.require_offsets()
    delays = (record_disorder, topic.disorder)
    record_delay, message_delay = (None, None) if None in delays else delays

    expected = _prepare_expected_records(
        stream_parquet(spark, records, TRIP, pace.batch_size)
    )
    records_by_week = with_event_time(
        _explode_delivery_weeks(expected), "pickup_datetime", record_delay, "picked_up"
    )
    message_groups = _build_salted_message_groups(
        trip_stream(spark, topic, pace, select_trip_schema("key")), salts
    )
    matches = _join_records_to_messages(
        records_by_week,
        with_event_time(message_groups, "last_sent", message_delay, "sent"),
    )

    rows = matches.unionByName(expected, allowMissingColumns=True)
    result = append_stream(rows, sink, pace, settings=ROCKSDB_STATE_CONF)
    return replace(result, read=lambda: delivery_status(result.read()))


def delivery_status(sink_rows: DataFrame) -> DataFrame:
    """Return the matches and unmatched records from the rows written by `match_deliveries`."""
    matches = sink_rows.filter(isnotnull("topic_offset"))
    records = sink_rows.filter(isnull("topic_offset"))
    matched_keys = matches.select(*_RECORD_COLUMNS).distinct()
    return matches.unionByName(
        join_lookup(records, matched_keys, _RECORD_COLUMNS, "left_anti")
    )


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source records reached the topic within a day and which did not."""
    records_path = table_path(data_dir, "trip_records")
    sink = Sink.scratch(spark, "delivery-matches")
    return match_deliveries(spark, records_path, recorded_topic(data_dir), sink).read()
