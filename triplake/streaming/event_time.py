"""Event-time helpers for windows, watermarks and stream joins."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros, unix_micros

from triplake.functions.times import (
    epoch_micros,
    from_epoch_micros,
    interval,
    timedelta_to_micros,
)
from triplake.functions.values import ColumnOrName
from triplake.operators.messages import select_trip_schema
from triplake.sources.topics import Topic
from triplake.streaming.ingest import trip_stream
from triplake.streaming.runner import TriggerConfig

# A trip is on time if it is sent no earlier than its pickup and at most this much later.
MAX_SEND_DELAY = timedelta(hours=24)

# Spark's initial watermark is 1970-01-01, and rows at or before it are late even in the first
# batch. A reset meter clock reports exactly that time, so measure event time from before year 1.
_SHIFT_MICROS = timedelta_to_micros(date(1970, 1, 3) - date.min)


def with_event_time(
    stream: DataFrame,
    time_column: str,
    delay: timedelta | None,
    output_column: str = "event_time",
) -> DataFrame:
    """Add an event-time column derived from `time_column`, with a watermark if `delay` is set."""
    df = stream.withColumn(
        output_column, timestamp_micros(epoch_micros(time_column) + _SHIFT_MICROS)
    )
    if delay is None:
        return df
    # A row exactly on the watermark counts as late, so add one second to the delay.
    return df.withWatermark(output_column, f"{int(delay.total_seconds()) + 1} seconds")


def from_event_time(event_time: ColumnOrName) -> Column:
    """Convert a shifted event time or window bound back to a timezone-naive UTC timestamp."""
    return from_epoch_micros(unix_micros(event_time) - _SHIFT_MICROS)


def sending_delay() -> Column:
    """Return the interval between a trip's pickup time and its message's send time."""
    return col("sent_at") - col("pickup_datetime")


def is_on_time() -> Column:
    """Return a predicate for trips sent within `MAX_SEND_DELAY` after pickup."""
    return sending_delay().between(interval(timedelta(0)), interval(MAX_SEND_DELAY))


def read_on_time_trips(
    spark: SparkSession, topic: Topic, trigger: TriggerConfig, *fields: str
) -> DataFrame:
    """Stream on-time trips with the given `fields`, using pickup time as event time."""
    trips = trip_stream(spark, topic, trigger, select_trip_schema(*fields)).filter(
        is_on_time()
    )
    delay = None if topic.disorder is None else topic.disorder + MAX_SEND_DELAY
    return with_event_time(trips, "pickup_datetime", delay)
