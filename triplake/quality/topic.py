"""Data quality checks for topic messages, and reconciliation against the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, least, lit, when

from triplake.functions.geo import CITY_BOUNDS, PICKUP, Box
from triplake.functions.times import month_start, seconds_between
from triplake.functions.values import is_valid_key
from triplake.operators.filters import STANDARD_PERIOD, DateRange
from triplake.operators.json_fields import (
    ALLOW_DUPLICATE_KEYS_CONF,
    explode_json_fields,
)
from triplake.operators.messages import select_trip_schema, valid_trips
from triplake.operators.ordering import with_running_max
from triplake.operators.summaries import trip_count
from triplake.schema import STORED_COLUMNS
from triplake.sources.tables import read_table
from triplake.workspace import materialize, session_defaults


def count_fields(messages: DataFrame) -> DataFrame:
    """Count messages by month, top-level field and JSON type."""
    fields = explode_json_fields(
        messages.withColumn("month_start", month_start("sent_at"))
    )
    counts = fields.groupBy("month_start", "field", "json_type").agg(
        count("*").alias("messages"), F.min("topic_offset").alias("first_offset")
    )
    with session_defaults(messages.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        return materialize(counts)


def reconcile(messages: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the topic count, lake count and reconciliation `status` for each valid key.

    The status is `only_topic`, `only_lake`, `same` (both sides have the same set of trip versions)
    or `changed`. Using two aggregations instead of an outer join avoids fan-out when a key is
    duplicated on both sides.
    """
    topic_trips = valid_trips(messages).select(*STORED_COLUMNS, lit(True).alias("sent"))
    lake_trips = lake.select(*STORED_COLUMNS, lit(False).alias("sent"))
    version_counts = (
        topic_trips.union(lake_trips)
        .filter(is_valid_key())
        .groupBy(*STORED_COLUMNS)
        .agg(
            count_if("sent").alias("messages"),
            count_if(~col("sent")).alias("lake_rows"),
        )
    )
    key_counts = version_counts.groupBy("key").agg(
        F.sum("messages").alias("messages"),
        F.sum("lake_rows").alias("lake_rows"),
        every(least("messages", "lake_rows") > 0).alias("agree"),
    )
    status = (
        when(col("lake_rows") == 0, "only_topic")
        .when(col("messages") == 0, "only_lake")
        .when(col("agree"), "same")
        .otherwise("changed")
    )
    return key_counts.select("key", "messages", "lake_rows", status.alias("status"))


def measure_out_of_order(messages: DataFrame) -> DataFrame:
    """Return the monthly count of out-of-order messages and their maximum lateness.

    A message is out of order if it was sent before one with a lower offset. The overall maximum
    lateness is the minimum safe `disorder` (watermark delay) for the topic.
    """
    send_times = messages.select("topic_offset", "sent_at")
    lateness_seconds = seconds_between("sent_at", "latest")
    return (
        with_running_max(send_times, "topic_offset", "sent_at", "latest")
        .groupBy(month_start("sent_at").alias("month_start"))
        .agg(
            count("*").alias("messages"),
            count_if(lateness_seconds > 0).alias("out_of_order"),
            F.max(lateness_seconds).alias("max_disorder_seconds"),
        )
    )


def compare_filter_rules(messages: DataFrame, period: DateRange, box: Box) -> DataFrame:
    """Count valid trips per pickup month by which of the two ingest filters they would pass.

    When both filters are set, only the date filter applies, so `dates_only` trips are stored even
    though they are outside the bounding box. `cut_on_end_date` counts the trips rejected because
    the period ends at midnight.
    """
    in_period = period.contains("wall_clock")
    in_box = box.contains(PICKUP)
    return (
        valid_trips(messages, select_trip_schema())
        .groupBy(month_start("pickup_datetime").alias("month_start"))
        .agg(
            trip_count(),
            count_if(in_period & in_box).alias("dates_and_box"),
            count_if(in_period & ~in_box).alias("dates_only"),
            count_if(~in_period & in_box).alias("box_only"),
            count_if(~in_period & ~in_box).alias("neither"),
            count_if(~in_period & period.covers_day_of("wall_clock")).alias(
                "cut_on_end_date"
            ),
        )
    )


def topic_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order the topic's send times are, to choose a safe watermark."""
    return measure_out_of_order(read_table(spark, data_dir, "trip_messages"))


def filter_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many trips per month pass the standard date range and the city bounding box."""
    return compare_filter_rules(
        read_table(spark, data_dir, "trip_messages"), STANDARD_PERIOD, CITY_BOUNDS
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's fields and JSON types by month to detect schema drift."""
    return count_fields(read_table(spark, data_dir, "trip_messages"))


def topic_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the lake to find missing, duplicated or changed trips."""
    return reconcile(
        read_table(spark, data_dir, "trip_messages"),
        read_table(spark, data_dir, "lake_trips"),
    )
