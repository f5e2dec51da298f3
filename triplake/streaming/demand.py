"""Streaming demand aggregations by location and time, over trips that reach the topic on time.

These jobs keep one RocksDB state row per location and window, regardless of trip volume. If the
topic has bounded out-of-orderness, a watermark also evicts finalized windows. Tables on the
0.01-degree grid are partitioned by day. Zone tables and tables on the 0.1-degree grid are much
smaller, so they are partitioned by month.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    hour,
    inline,
    isnotnull,
    lag,
    struct,
    to_date,
    when,
)

from triplake.functions.geo import CELL_COLUMNS, PICKUP, grid_cell
from triplake.functions.times import interval, month_start
from triplake.functions.values import total
from triplake.operators.filters import STANDARD_HISTORY, DateRange, filter_city_pickups
from triplake.operators.lookups import join_lookup
from triplake.operators.summaries import trip_count
from triplake.operators.zones import with_zone
from triplake.sources.parquet import create_empty_df
from triplake.sources.partitioned import KeyedTable, upsert_by_keys
from triplake.sources.tables import read_table
from triplake.sources.topics import Topic, recorded_topic
from triplake.streaming.event_time import from_event_time, read_on_time_trips
from triplake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    Sink,
    StreamResult,
    merge_stream,
    upsert_stream,
)

# A surge hour has at least this many pickups and exceeds the baseline multiplied by this factor.
SURGE_MIN_TRIPS = 3
SURGE_FACTOR = 4

# Maximum gap between consecutive pickups in the same session.
SESSION_GAP = timedelta(minutes=15)


def _hour_start() -> Column:
    return from_event_time("window.start").alias("hour_start")


def track_sliding_demand(
    spark: SparkSession, topic: Topic, sink: Sink, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamResult:
    """Aggregate pickups per 0.1-degree cell over one-hour windows that slide every 15 minutes."""
    trips = filter_city_pickups(
        read_on_time_trips(spark, topic, pace, "passenger_count", "fare_amount")
    )
    window = F.window("event_time", "60 minutes", "15 minutes")
    demand = trips.groupBy(window, *grid_cell(PICKUP, 10)).agg(
        trip_count(),
        total("passenger_count").alias("passengers"),
        F.max("fare_amount").alias("max_fare"),
    )
    bounds = (
        from_event_time(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    rows = demand.select(*bounds, "*").drop("window")
    keys = ["window_start", *CELL_COLUMNS]
    return upsert_stream(rows, sink, keys, pace, month=month_start("window_start"))


def track_zone_hours(
    spark: SparkSession,
    topic: Topic,
    zones: DataFrame,
    sink: Sink,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamResult:
    """Aggregate trip counts and fare revenue per service zone and clock hour."""
    trips = read_on_time_trips(spark, topic, pace, "passenger_count", "fare_amount")
    hourly_stats = (
        with_zone(trips, zones, zone_id=PICKUP)
        .filter(isnotnull("zone_id"))
        .groupBy(F.window("event_time", "1 hour"), "zone_id")
        .agg(
            trip_count(),
            avg("passenger_count").alias("average_passengers"),
            total(when(col("fare_amount") > 0, col("fare_amount"))).alias("fare_total"),
        )
    )
    rows = join_lookup(
        hourly_stats, zones.select("zone_id", "zone_name"), ["zone_id"]
    ).select(
        _hour_start(),
        "zone_id",
        "zone_name",
        "trips",
        "average_passengers",
        "fare_total",
    )
    keys = ["hour_start", "zone_id"]
    return upsert_stream(rows, sink, keys, pace, month=month_start("hour_start"))


def hourly_baseline(
    trips: DataFrame, history: DateRange = STANDARD_HISTORY
) -> DataFrame:
    """Compute mean daily pickups per 0.01-degree cell and UTC `hour` over the `history` dates."""
    return (
        filter_city_pickups(trips)
        .filter(history.covers_day_of("pickup_datetime"))
        .groupBy(*grid_cell(PICKUP, 100), hour("pickup_datetime").alias("hour"))
        .agg((count("*") / len(history.dates())).alias("baseline"))
    )


def alert_on_surges(
    spark: SparkSession,
    topic: Topic,
    baseline: DataFrame,
    sink: Sink,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamResult:
    """Upsert one alert per cell and clock hour whose pickups surge above its `hourly_baseline`.

    An alert is emitted as soon as the count crosses the threshold. Counts only increase, so an
    alert may be updated but never needs to be retracted.
    """
    hourly_counts = (
        filter_city_pickups(read_on_time_trips(spark, topic, pace))
        .groupBy(F.window("event_time", "1 hour"), *grid_cell(PICKUP, 100))
        .agg(trip_count())
        .filter(col("trips") >= SURGE_MIN_TRIPS)
        .select(_hour_start(), *CELL_COLUMNS, "trips")
        .withColumn("hour", hour("hour_start"))
    )
    alerts = (
        join_lookup(hourly_counts, baseline, [*CELL_COLUMNS, "hour"], "left")
        .na.fill({"baseline": 0.0})
        .filter(col("trips") > SURGE_FACTOR * col("baseline"))
        .select("hour_start", *CELL_COLUMNS, "trips", "baseline")
    )
    return upsert_stream(
        alerts, sink, ["hour_start", *CELL_COLUMNS], pace, date=to_date("hour_start")
    )


def track_busy_spells(
    spark: SparkSession, topic: Topic, sink: Sink, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamResult:
    """Sessionize pickups per 0.01-degree cell, splitting on gaps longer than `SESSION_GAP`.

    All pickups in a tumbling window (slot) of that length belong to the same session, so the stream
    keeps only per-slot aggregates and each micro-batch re-sessionizes the affected days. Sessions
    are stored split at midnight and rejoined by `merge_daily_sessions`. A native session window
    would send all pickups of a hot cell to one task and emit a session only after it closes.
    """
    slot_window = F.window("event_time", f"{SESSION_GAP.seconds} seconds")
    slots = (
        filter_city_pickups(read_on_time_trips(spark, topic, pace, "passenger_count"))
        .groupBy(slot_window, *grid_cell(PICKUP, 100))
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            trip_count(),
            total("passenger_count").alias("passengers"),
        )
    )
    rows = slots.withColumn("slot_start", from_event_time("window.start")).drop(
        "window"
    )
    schema = _sessionize_by_day(create_empty_df(spark, rows.schema)).schema
    table = KeyedTable(
        spark, sink.path, schema, _upsert_session_slots, date=to_date("first_pickup")
    )
    result = merge_stream(rows, table, sink.checkpoint, pace)
    return replace(result, read=lambda: merge_daily_sessions(result.read()))


def _merge_sessions(
    partial_sessions: DataFrame, group_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge consecutive partial sessions that are at most `SESSION_GAP` apart."""
    window = Window.partitionBy(*group_by).orderBy("first_pickup")
    gap = col("first_pickup") - lag("last_pickup").over(window)
    return (
        partial_sessions.withColumn("after_a_lull", gap > interval(SESSION_GAP))
        .withColumn("spell", count_if("after_a_lull").over(window))
        .groupBy(*group_by, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
            F.sum("passengers").alias("passengers"),
            *aggregates,
        )
        .drop("spell")
    )


def _sessionize_by_day(slots: DataFrame) -> DataFrame:
    """Build sessions per day. Each retains its `slots` (at most 96) so it can be recomputed."""
    slot_list = collect_list(struct(*sorted(slots.drop(*CELL_COLUMNS).columns))).alias(
        "slots"
    )
    slots_with_date = slots.withColumn("date", to_date("first_pickup"))
    return _merge_sessions(slots_with_date, ["date", *CELL_COLUMNS], slot_list).drop(
        "date"
    )


def _upsert_session_slots(spells: DataFrame, changed: DataFrame) -> DataFrame:
    slots = spells.select(*CELL_COLUMNS, inline("slots"))
    return _sessionize_by_day(
        upsert_by_keys("slot_start", *CELL_COLUMNS)(slots, changed)
    )


def merge_daily_sessions(daily_sessions: DataFrame) -> DataFrame:
    """Merge sessions from `track_busy_spells` across days, sorting only those near midnight."""
    sessions = daily_sessions.drop("slots", "date")
    gap = interval(SESSION_GAP)
    near_midnight = to_date(col("first_pickup") - gap) != to_date(
        col("last_pickup") + gap
    )
    return sessions.filter(~near_midnight).unionByName(
        _merge_sessions(sessions.filter(near_midnight), CELL_COLUMNS)
    )


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per grid cell over the trailing hour, at 15-minute intervals."""
    sink = Sink.scratch(spark, "sliding-demand")
    return track_sliding_demand(spark, recorded_topic(data_dir), sink).read()


def stream_zone_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and fare revenue per service zone and hour."""
    zones = read_table(spark, data_dir, "service_zones")
    sink = Sink.scratch(spark, "zone-hours")
    return track_zone_hours(spark, recorded_topic(data_dir), zones, sink).read()


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surge alerts per grid cell and hour, using the lake's history as the baseline."""
    baseline = hourly_baseline(read_table(spark, data_dir, "lake_trips"))
    sink = Sink.scratch(spark, "surge-alerts")
    return alert_on_surges(spark, recorded_topic(data_dir), baseline, sink).read()


def stream_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup sessions of each grid cell."""
    return track_busy_spells(
        spark, recorded_topic(data_dir), Sink.scratch(spark, "spells")
    ).read()
