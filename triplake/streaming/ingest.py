"""Streaming ingestion from a topic into the lake, a quarantine table and a raw message archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.types import DoubleType, StringType, StructType

from triplake.functions.geo import CITY_BOUNDS
from triplake.operators.filters import STANDARD_FILTER, TripFilter
from triplake.operators.json_fields import ALLOW_DUPLICATE_KEYS_CONF
from triplake.operators.messages import (
    fail_on_invalid,
    is_valid,
    select_trip_schema,
    validate,
    with_extra_fields,
    with_unknown_fields,
)
from triplake.operators.trips import to_lake_rows
from triplake.schema import DAY_PARTITION_COLUMNS, TRIP, TRIP_COLUMNS, build_schema
from triplake.sources.topics import Topic, recorded_topic
from triplake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    Sink,
    StreamResult,
    append_stream,
    append_to_partitions,
)
from triplake.workspace import session_defaults

NO_FILTER = TripFilter()


def observe_message_counts(messages: DataFrame, schema: StructType = TRIP) -> DataFrame:
    """Validate `messages` and report the `valid` and `invalid` counts in the job's result."""
    return validate(messages, schema).observe(
        "messages",
        count_if(is_valid()).alias("valid"),
        count_if(~is_valid()).alias("invalid"),
    )


def trip_stream(
    spark: SparkSession,
    topic: Topic,
    pace: TriggerConfig,
    schema: StructType = TRIP,
    strict: bool = False,
) -> DataFrame:
    """Return a stream of the parsed, valid messages in `topic`.

    Invalid messages are counted and dropped, or fail the job if `strict` is set.
    """
    messages = observe_message_counts(topic.subscribe(spark, pace.batch_size), schema)
    return fail_on_invalid(messages) if strict else messages.filter(is_valid())


def ingest(
    spark: SparkSession,
    topic: Topic,
    lake: Sink,
    trip_filter: TripFilter = NO_FILTER,
    pace: TriggerConfig = AVAILABLE_NOW,
    rows_per_file: int | None = None,
    strict: bool = False,
    schema: StructType = TRIP,
    keep_extra_fields: bool = False,
) -> StreamResult:
    """Write the trips that pass `trip_filter` to a lake partitioned by year, month and day.

    Writes are exactly-once across restarts, and lake maintenance may run between them. Duplicate
    and late trips are kept. Additional fields in `schema` are written after the standard trip
    columns. With `keep_extra_fields`, fields not declared in `schema` are stored as well.
    """
    filtered_trips = trip_filter.apply(trip_stream(spark, topic, pace, schema, strict))
    extra_columns = [name for name in schema.names if name not in TRIP_COLUMNS]
    if keep_extra_fields:
        filtered_trips = with_extra_fields(filtered_trips, schema)
        extra_columns = [*extra_columns, "extra_fields"]
    lake_rows = to_lake_rows(filtered_trips, *extra_columns)
    with session_defaults(spark, ALLOW_DUPLICATE_KEYS_CONF):
        return append_to_partitions(
            lake_rows, lake, DAY_PARTITION_COLUMNS, pace, rows_per_file
        )


def ingest_with_unknown_fields(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    schema: StructType = TRIP,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamResult:
    """Write valid messages with `schema` fields as typed columns and unknown fields as JSON."""
    trips = with_unknown_fields(trip_stream(spark, topic, pace, schema), schema)
    output_df = trips.select(
        "topic_offset", *schema.names, "other_names", "other_fields"
    )
    return append_stream(output_df, sink, pace, settings=ALLOW_DUPLICATE_KEYS_CONF)


def quarantine(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    pace: TriggerConfig = AVAILABLE_NOW,
    strict: bool = False,
) -> StreamResult:
    """Write each invalid message's raw payload and rejection reason, or fail if `strict` is set."""
    messages = observe_message_counts(
        topic.subscribe(spark, pace.batch_size), select_trip_schema()
    )
    invalid_messages = messages.filter(~is_valid())
    if strict:
        invalid_messages = fail_on_invalid(invalid_messages)
    return append_stream(
        invalid_messages.select("topic_offset", "reason", "payload"), sink, pace
    )


def record_topic(
    spark: SparkSession, topic: Topic, sink: Sink, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamResult:
    """Archive raw messages to a table that outlasts broker retention and can be read as a topic."""
    return append_stream(topic.subscribe(spark, pace.batch_size), sink, pace)


def _ingest_into_new_lake(
    spark: SparkSession, data_dir: str, trip_filter: TripFilter
) -> DataFrame:
    return ingest(
        spark, recorded_topic(data_dir), Sink.scratch(spark, "lake"), trip_filter
    ).read()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic with the standard filter and return the resulting lake."""
    return _ingest_into_new_lake(spark, data_dir, STANDARD_FILTER)


def stream_ingest_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trips picked up within the city and return the resulting lake.

    The filter has a start date but no end date, so only its bounding box applies.
    """
    return _ingest_into_new_lake(
        spark, data_dir, TripFilter(date(2013, 6, 1), None, *CITY_BOUNDS)
    )


def stream_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire backlog without a filter, then stop and return the resulting lake."""
    return _ingest_into_new_lake(spark, data_dir, NO_FILTER)


def stream_ingest_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid messages and return their stored payment fields and unknown fields."""
    schema = build_schema(TRIP, payment_type=StringType(), tip_amount=DoubleType())
    sink = Sink.scratch(spark, "extended-trips")
    stored_trips = ingest_with_unknown_fields(
        spark, recorded_topic(data_dir), sink, schema
    ).read()
    return stored_trips.select(
        "topic_offset",
        "key",
        "pickup_datetime",
        "payment_type",
        "tip_amount",
        "other_names",
        "other_fields",
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's invalid messages and return them with their rejection reasons."""
    return quarantine(
        spark, recorded_topic(data_dir), Sink.scratch(spark, "quarantine")
    ).read()


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message a new subscriber receives, starting from the earliest offset."""
    return record_topic(
        spark, recorded_topic(data_dir), Sink.scratch(spark, "recording")
    ).read()
