"""Tests for topic-to-lake ingestion: exactly-once writes, batch limits and failure recovery."""

import json
import os
import signal
import threading
import time
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import DoubleType

from tests.support import (
    list_data_files,
    delivered,
    make_message,
    make_stored_trip,
    table,
    values,
    write_parquet,
)
from triplake.operators.messages import explode_extra_fields
from triplake.operators.trips import to_lake_rows
from triplake.plans.maintenance import archive_expired, compact_days
from triplake.plans.rewrites import describe_day_files
from triplake.schema import (
    DAY_PARTITION_COLUMNS,
    LAKE_ROW,
    MESSAGE,
    STORED_TRIP,
    TRIP,
    build_schema,
)
from triplake.sources import partitioned
from triplake.sources.lake import append_to_lake, open_lake, read_lake
from triplake.sources.topics import LogTopic
from triplake.streaming.ingest import ingest, quarantine, trip_stream
from triplake.streaming.runner import AVAILABLE_NOW, TriggerConfig, Sink, append_stream


@pytest.fixture
def topic(tmp_path):
    return LogTopic(str(tmp_path / "topic"))


@pytest.fixture
def lake(tmp_path):
    return Sink(str(tmp_path / "lake"), str(tmp_path / "checkpoint"))


def send_messages(topic, start_offset, *payloads):
    messages = [
        make_message(*offset_and_payload)
        for offset_and_payload in enumerate(payloads, start_offset)
    ]
    write_parquet(f"{topic.path}/from-{start_offset}.parquet", messages, MESSAGE)


def test_restart_ingests_only_new_messages(spark, topic, lake):
    send_messages(topic, 0, delivered("a"), delivered("a"), "made-up junk")
    assert ingest(spark, topic, lake).counts == {"valid": 2, "invalid": 1}
    send_messages(topic, 3, delivered("late", "2013-01-02 03:04:05 UTC"))
    assert ingest(spark, topic, lake).counts["valid"] == 1
    assert ingest(spark, topic, lake).batches == 0
    actual = values(read_lake(spark, lake.path), "key", "year")
    assert actual == [("a", 2014), ("a", 2014), ("late", 2013)]


@pytest.mark.parametrize("written", ["false", "key = 'b'", "true"])
def test_ingest_is_exactly_once_after_write_failure(
    spark, topic, lake, monkeypatch, written
):
    original_write = partitioned.write_partitions

    def write_then_fail(df, *args):
        original_write(df.filter(written), *args)
        raise OSError("made-up storage failure")

    send_messages(topic, 0, delivered("a"), delivered("b"))
    ingest(spark, topic, lake)
    send_messages(topic, 2, delivered("b"), delivered("c", "2014-05-05 00:00:00 UTC"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(partitioned, "write_partitions", write_then_fail)
        ingest(spark, topic, lake)

    assert values(ingest(spark, topic, lake).read(), "key") == ["a", "b", "b", "c"]
    assert values(spark.read.parquet(lake.path), "key") == ["a", "b", "b", "c"]


def test_replayed_batch_does_not_reinsert_archived_trips(spark, topic, lake, tmp_path):
    send_messages(
        topic, 0, delivered("old"), delivered("kept", "2014-05-05 00:00:00 UTC")
    )
    ingest(spark, topic, lake)
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    for commit_file in ("0", ".0.crc"):
        (tmp_path / "checkpoint/commits" / commit_file).unlink()
    archive_expired(spark, lake.path, str(tmp_path / "archive"), date(2014, 4, 1))
    send_messages(topic, 2, delivered("late"))
    assert values(ingest(spark, topic, lake).read(), "key") == ["kept", "late"]


def test_orphaned_task_output_is_not_committed(spark, topic, lake):
    orphaned_file = (
        f"{lake.path}/_temporary/0/task_0_0_m_0/year=2014/month=3/day=8/part.parquet"
    )
    write_parquet(orphaned_file, [make_stored_trip("a")], STORED_TRIP)
    send_messages(topic, 0, delivered("a"))
    assert values(ingest(spark, topic, lake).read(), "key") == ["a"]


def test_restored_topic_file_is_ingested_regardless_of_age(spark, topic, lake):
    send_messages(topic, 0, delivered("a"))
    ingest(spark, topic, lake)
    send_messages(topic, 1, delivered("restored"))
    os.utime(f"{topic.path}/from-1.parquet", (time.time() - 30 * 86_400,) * 2)
    for _ in range(2):
        assert values(ingest(spark, topic, lake).read(), "key") == ["a", "restored"]


def test_empty_topic_produces_empty_lake(spark, topic, lake):
    os.mkdir(topic.path)
    assert ingest(spark, topic, lake).batches == 0
    assert read_lake(spark, lake.path).isEmpty()


def test_ingest_respects_batch_and_file_size_limits(spark, topic, lake):
    send_messages(topic, 0, *[delivered()] * 230)
    send_messages(topic, 230, *[delivered()] * 7)
    assert (
        ingest(
            spark, topic, lake, pace=TriggerConfig(batch_size=1), rows_per_file=100
        ).batches
        == 2
    )
    day_stats_df = describe_day_files(spark, lake.path)
    assert values(day_stats_df, "trips", "files", "largest_file") == [(237, 4, 100)]


def test_skewed_day_partition_is_split_across_writers(spark, configure, topic, lake):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"})
    for start in range(0, 4_000, 1_000):
        send_messages(topic, start, *(delivered(f"k{start + n}") for n in range(1_000)))
    assert ingest(spark, topic, lake).read().count() == 4_000
    assert len(list_data_files(lake.path)) > 1


def test_ingest_drains_pending_messages_on_sigint(spark, topic, lake, tmp_path):
    def send_more_and_interrupt():
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "checkpoint/commits/0").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        send_messages(topic, 1, delivered("b"))
        os.kill(os.getpid(), signal.SIGINT)

    send_messages(topic, 0, delivered("a"))
    threading.Thread(target=send_more_and_interrupt, daemon=True).start()
    result = ingest(
        spark, topic, lake, pace=TriggerConfig(interval=timedelta(days=365))
    )
    assert values(result.read(), "key") == ["a", "b"]
    assert not spark.streams.active


@pytest.mark.parametrize("job", [ingest, quarantine])
def test_strict_mode_fails_on_invalid_message(spark, topic, lake, job):
    send_messages(topic, 0, delivered())
    assert job(spark, topic, lake, strict=True).counts["valid"] == 1
    send_messages(topic, 1, delivered(time="0"))
    with pytest.raises(StreamingQueryException, match="offset 1: bad_time"):
        job(spark, topic, lake, strict=True)


def test_extended_schema_fields_are_written_to_lake(spark, topic, lake):
    send_messages(
        topic, 0, delivered("a", tip_amount=2, note="unlisted"), delivered("b")
    )
    trips_df = ingest(
        spark, topic, lake, schema=build_schema(TRIP, tip_amount=DoubleType())
    ).read()
    assert trips_df.columns == [*LAKE_ROW.names, "tip_amount"]
    assert values(trips_df, "key", "tip_amount") == [("a", 2.0), ("b", None)]


def test_ingest_appends_to_lake_with_legacy_layout(spark, topic, lake):
    write_parquet(
        f"{lake.path}/2014/3/8/old.parquet", [make_stored_trip("old")], LAKE_ROW
    )
    send_messages(topic, 0, delivered("new"))
    ingest(spark, topic, lake)
    assert values(read_lake(spark, lake.path), "key") == ["new", "old"]


def test_streaming_and_batch_writes_can_be_interleaved(spark, topic, lake, tmp_path):
    append_to_lake(table(spark, [make_stored_trip("before")]), lake.path)
    send_messages(topic, 0, delivered("sent"))
    ingest(spark, topic, lake)
    append_to_lake(table(spark, [make_stored_trip("between")]), lake.path)
    ingest(spark, topic, Sink(lake.path, str(tmp_path / "other-checkpoint")))
    assert values(spark.read.parquet(lake.path), "key") == [
        "before",
        "between",
        "sent",
        "sent",
    ]


def test_lake_with_commit_log_is_read_only(spark, topic, lake):
    send_messages(topic, 0, delivered("a"))
    append_stream(
        to_lake_rows(trip_stream(spark, topic, AVAILABLE_NOW)),
        lake,
        partition_by=DAY_PARTITION_COLUMNS,
    )
    assert values(read_lake(spark, lake.path), "key") == ["a"]
    with pytest.raises(ValueError, match="commit log"):
        ingest(spark, topic, lake)


def test_extra_fields_are_preserved_across_restart_and_compaction(spark, topic, lake):
    send_messages(topic, 0, delivered("a"), delivered("b", tip=1.5, year=1, gone=None))
    ingest(spark, topic, lake, keep_extra_fields=True)
    duplicate_keys_payload = (
        json.dumps(delivered("d"))[:-1] + ', "n": 1, "n": {"x": 1, "x": [2]}}'
    )
    send_messages(
        topic, 2, delivered("c", tip='1"é\n', Tip=False), duplicate_keys_payload
    )
    ingest(spark, topic, lake, keep_extra_fields=True)
    assert compact_days(spark, lake.path) == 1

    fields_df = explode_extra_fields(open_lake(spark, lake.path).read(whole=True))
    assert values(fields_df, *fields_df.drop("pickup_datetime").columns) == [
        ("a", None, None, None, None, None),
        ("b", "tip", None, 1.5, None, None),
        ("c", "Tip", None, None, False, None),
        ("c", "tip", '1"é\n', None, None, None),
        ("d", "n", None, None, None, '{"x":[2]}'),
    ]
