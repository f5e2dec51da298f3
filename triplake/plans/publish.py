"""Publish trips to the topic from CSV deliveries or from the lake.

Publishing is append-only and not idempotent: publishing a delivery twice duplicates its messages.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from triplake.functions.times import iso_spelling
from triplake.operators.messages import decode, encode, is_valid
from triplake.operators.trips import (
    classify_lines,
    filter_data_lines,
    fill_missing,
    to_delivery_format,
)
from triplake.schema import TRIP_COLUMNS
from triplake.sources.deliveries import read_lines, read_lines_by_header
from triplake.sources.lake import read_lake
from triplake.sources.tables import read_table, table_path
from triplake.sources.topics import FolderTopic, Topic
from triplake.workspace import observe, scratch_folder

log = logging.getLogger(__name__)


class PublishReport(NamedTuple):
    """Counts of messages published and invalid lines or rows skipped."""

    published: int
    left_out: int


def publish_records(records: DataFrame, topic: Topic) -> None:
    """Publish one keyless JSON message per record, with missing values zero-filled."""
    topic.publish(encode(fill_missing(records)))


def publish_deliveries(
    spark: SparkSession,
    deliveries_path: str,
    topic: Topic,
    by_header: bool = False,
    multiline: bool = False,
) -> PublishReport:
    """Publish all trips in the CSV files at `deliveries_path` and count malformed lines.

    By default, each line must have the eight trip columns in order. With `by_header`, columns are
    resolved by name and messages have the fields in their file's header; see `read_lines_by_header`.
    """
    if by_header:
        lines = read_lines_by_header(spark, deliveries_path, multiline)
    else:
        lines = classify_lines(read_lines(spark, deliveries_path))
    lines, observation = observe(
        lines,
        published=count_if(col("kind") == "data"),
        left_out=count_if(col("kind") == "malformed"),
    )
    topic.publish(
        filter_data_lines(lines)
        if by_header
        else encode(fill_missing(filter_data_lines(lines)))
    )
    report = PublishReport(**observation.get)
    log.info("Published %d trips and left out %d malformed lines", *report)
    return report


def replay_lake(spark: SparkSession, lake_path: str, topic: Topic) -> PublishReport:
    """Replay the lake to `topic` so that consumers can catch up on expired messages.

    Missing values are not filled. Rows without a pickup time or location would produce invalid
    messages, so they are counted and skipped.
    """
    rows, observation = observe(
        to_delivery_format(read_lake(spark, lake_path), iso_spelling),
        published=count_if(is_valid()),
        left_out=count_if(~is_valid()),
    )
    topic.publish(encode(rows.filter(is_valid())))
    report = PublishReport(**observation.get)
    log.info("Replayed %d trips and left out %d without a time or place", *report)
    return report


def read_published_trips(spark: SparkSession, topic: Topic) -> DataFrame:
    """Decode the trip fields of every message in `topic`, leaving the pickup time as a string."""
    return decode(topic.read(spark)).select(*TRIP_COLUMNS)


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delivered records to a new topic and return its decoded messages."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    publish_records(read_table(spark, data_dir, "trip_records"), topic)
    return read_published_trips(spark, topic)


def lake_replay_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire lake to a new topic and return its decoded messages."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    replay_lake(spark, table_path(data_dir, "lake_trips"), topic)
    return read_published_trips(spark, topic)
