"""Tests for topic transports. Broker addresses are placeholders; no broker is contacted."""

import json
from datetime import timedelta

import pytest

from tests.support import at, delivered, table, values
from triplake.plans.maintenance import get_latest_versions
from triplake.plans.publish import publish_records, read_published_trips
from triplake.schema import MESSAGE, TRIP
from triplake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    LogTopic,
    PartitionedLogTopic,
    topic_at,
)


def test_parses_topic_uris():
    assert topic_at("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")
    assert topic_at("log:/recordings/trips") == LogTopic("/recordings/trips")
    assert topic_at("log:s3a://bucket/trips?disorder=60").disorder == timedelta(
        minutes=1
    )
    assert topic_at("partitioned-log:/trips") == PartitionedLogTopic("/trips")
    assert topic_at("kafka://a:9092/trips").disorder is None
    assert topic_at("kafka://a:9092/trips?disorder=none").disorder is None
    assert topic_at("kafka://a:9092,b:9092/trips?minPartitions=64") == KafkaTopic(
        "a:9092,b:9092", "trips", {"minPartitions": "64"}
    )


def test_kafka_topic_defaults_to_earliest_offsets_and_acks_all():
    topic = KafkaTopic("a:9092", "trips")
    assert topic.source_options(batch_size=100) == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "trips",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
    }
    assert topic.sink_options()["kafka.acks"] == "all"


def test_topic_offsets_are_unique_across_partitions(spark):
    records_df = spark.range(4).selectExpr(
        "int(id % 2) AS partition",
        "id div 2 AS offset",
        "timestamp_seconds(id) AS timestamp",
        "binary('é') AS value",
    )
    messages_df = KafkaTopic("a:9092", "trips").to_messages(records_df)
    assert len(set(values(messages_df, "topic_offset"))) == 4
    expected = [(at(f"1970-01-01 00:00:0{n}"), n % 2, n // 2, "é") for n in range(4)]
    assert (
        values(messages_df, "sent_at", "topic_partition", "partition_offset", "payload")
        == expected
    )


def test_latest_version_prefers_later_timestamp_over_higher_offset(spark):
    versions = [(0, 900, 0, 5.0), (1, 10, 86_400, 9.0)]
    rows = [
        (*metadata, json.dumps(delivered(fare_amount=fare)))
        for *metadata, fare in versions
    ]
    records_df = spark.createDataFrame(
        rows, "partition INT, offset BIGINT, at BIGINT, value STRING"
    )
    records_df = records_df.selectExpr("*", "timestamp_seconds(at) AS timestamp")
    messages_df = KafkaTopic("a:9092", "trips").to_messages(records_df)
    assert values(get_latest_versions(messages_df), "fare_amount") == [9.0]


def test_publish_appends_and_fills_nulls(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for _ in range(2):
        publish_records(table(spark, [delivered(None, fare_amount=None)], TRIP), topic)
    assert (
        values(read_published_trips(spark, topic), "key", "fare_amount")
        == [("0", 0.0)] * 2
    )


def test_transports_reject_unsupported_operations(spark):
    with pytest.raises(ValueError, match="needs message offsets"):
        FolderTopic("anywhere").require_offsets()
    with pytest.raises(TypeError, match="read-only"):
        LogTopic("anywhere").publish(table(spark, [], MESSAGE))
