"""Fan-out of one stream to multiple subscribers, each with its own filter settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from triplake.functions.geo import PICKUP, Box
from triplake.operators.lookups import join_lookup
from triplake.operators.range_joins import (
    box_slots,
    period_slots,
    point_slot,
    time_slot,
)
from triplake.operators.trips import to_lake_rows
from triplake.sources.tables import read_table
from triplake.sources.topics import Topic, recorded_topic
from triplake.streaming.ingest import trip_stream
from triplake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    Sink,
    StreamResult,
    append_stream,
)

log = logging.getLogger(__name__)

_DATE_COLUMNS = ("start_date", "end_date")


def _count_non_null(columns: tuple[str, ...]) -> Column:
    return sum(isnotnull(name).cast("int") for name in columns)


def with_mode(filters: DataFrame) -> DataFrame:
    """Add each filter's `mode`, as in `TripFilter`: `date`, `box` or `all` (unfiltered)."""
    mode = (
        when(_count_non_null(_DATE_COLUMNS) == len(_DATE_COLUMNS), "date")
        .when(_count_non_null(Box._fields) == len(Box._fields), "box")
        .otherwise("all")
    )
    return filters.withColumn("mode", mode)


def _warn_about_incomplete(filters: DataFrame) -> None:
    incomplete = filters.filter(
        (_count_non_null(_DATE_COLUMNS) == 1)
        | _count_non_null(Box._fields).between(1, 3)
    )
    count, example_id = incomplete.agg(F.count("*"), F.min("filter_id")).first()
    if count:
        log.warning(
            "Ignoring incomplete settings in %d filters, such as filter %d",
            count,
            example_id,
        )


def route_to_subscribers(trips: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per trip and matching filter, tagged with `filter_id`.

    Filters are indexed by the day or grid-cell slots they cover. Each trip is joined on its day,
    its cell and the slot shared by unfiltered subscribers, then tested only against those filters.
    """
    mode, box = col("mode"), Box.from_columns()
    filter_slots = (
        when(mode == "date", period_slots(*_DATE_COLUMNS))
        .when(mode == "box", box_slots(box))
        .otherwise(array(lit(0)))
    )
    filter_index = with_mode(filters).withColumn("slot", explode(filter_slots))

    trip_slots = {
        "date": time_slot("wall_clock"),
        "box": point_slot(PICKUP),
        "all": lit(0),
    }
    join_keys = [
        struct(lit(name).alias("mode"), slot.alias("slot"))
        for name, slot in trip_slots.items()
    ]
    candidates = join_lookup(
        trips.select("*", inline(array(*join_keys))), filter_index, ["mode", "slot"]
    )

    start, end = (col(name).cast("timestamp_ntz") for name in _DATE_COLUMNS)
    matches_filter = (
        when(mode == "date", col("wall_clock").between(start, end))
        .when(mode == "box", box.contains(PICKUP))
        .otherwise(True)
    )
    return candidates.filter(matches_filter).select(*trips.columns, "filter_id")


def fan_out(
    spark: SparkSession,
    topic: Topic,
    filters: DataFrame,
    sink: Sink,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamResult:
    """Write each subscriber's matching trips as lake rows, partitioned by `filter_id`.

    The filters are read once, when the job starts.
    """
    _warn_about_incomplete(filters)
    trips = to_lake_rows(trip_stream(spark, topic, pace), "wall_clock")
    routed_trips = route_to_subscribers(trips, filters).drop("wall_clock")
    return append_stream(routed_trips, sink, pace, partition_by=["filter_id"])


def stream_filter_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's received trip count and first and last pickup times."""
    filters = read_table(spark, data_dir, "ingest_filters")
    routed_trips = fan_out(
        spark, recorded_topic(data_dir), filters, Sink.scratch(spark, "fanout")
    ).read()
    subscriber_stats = routed_trips.groupBy("filter_id").agg(
        F.count("*").alias("accepted"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    subscribers = with_mode(filters).select("filter_id", "mode")
    return subscribers.join(subscriber_stats, "filter_id", "left").na.fill(
        {"accepted": 0}
    )
