"""Daily metrics updated incrementally from the topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, size, to_date, when

from triplake.functions.times import interval, month_start, seconds_between
from triplake.operators.filters import STANDARD_FILTER, TripFilter
from triplake.operators.messages import is_valid, select_trip_schema
from triplake.operators.summaries import daily_summary, trip_count
from triplake.sources.topics import Topic, recorded_topic
from triplake.streaming.event_time import MAX_SEND_DELAY, is_on_time, sending_delay
from triplake.streaming.ingest import observe_message_counts, trip_stream
from triplake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    Sink,
    StreamResult,
    upsert_stream,
)


def _upsert_by_date(
    daily_metrics: DataFrame, sink: Sink, date_column: str, pace: TriggerConfig
) -> StreamResult:
    """Upsert `daily_metrics` by date into a table partitioned by month.

    With one row per date, the state fits on the heap and each month fits in one small file.
    """
    return upsert_stream(
        daily_metrics,
        sink,
        [date_column],
        pace,
        settings={},
        month=month_start(date_column),
    )


def maintain_daily_summary(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    trip_filter: TripFilter = STANDARD_FILTER,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamResult:
    """Incrementally update the daily passenger summary of the trips that pass `trip_filter`.

    No watermark is used, because a trip counts toward its pickup date however late it arrives.
    The state is one small row per date.
    """
    trips = trip_filter.apply(
        trip_stream(spark, topic, pace, select_trip_schema("passenger_count"))
    )
    return _upsert_by_date(daily_summary(trips, trip_count()), sink, "date", pace)


def monitor_arrivals(
    spark: SparkSession, topic: Topic, sink: Sink, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamResult:
    """Count invalid, early, on-time and late messages per send date.

    `stale_dates` is the number of distinct pickup dates whose metrics late messages made stale.
    The job measures lateness, so it uses no watermark regardless of the topic's ordering guarantee.
    """
    messages = observe_message_counts(
        topic.subscribe(spark, pace.batch_size), select_trip_schema()
    )
    is_early = is_valid() & (sending_delay() < interval(timedelta(0)))
    is_late = is_valid() & (sending_delay() > interval(MAX_SEND_DELAY))
    delay_seconds = when(is_valid(), seconds_between("pickup_datetime", "sent_at"))
    stale_dates = collect_set(when(is_late, to_date("pickup_datetime")))
    daily_metrics = messages.groupBy(to_date("sent_at").alias("sent_date")).agg(
        count("*").alias("messages"),
        count_if(~is_valid()).alias("invalid"),
        count_if(is_early).alias("early"),
        count_if(is_valid() & is_on_time()).alias("on_time"),
        count_if(is_late).alias("late"),
        size(stale_dates).cast("long").alias("stale_dates"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
    return _upsert_by_date(daily_metrics, sink, "sent_date", pace)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic's backlog and return the stored daily passenger summary."""
    sink = Sink.scratch(spark, "summary")
    return maintain_daily_summary(spark, recorded_topic(data_dir), sink).read()


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message lateness metrics for each send date."""
    return monitor_arrivals(
        spark, recorded_topic(data_dir), Sink.scratch(spark, "arrivals")
    ).read()
