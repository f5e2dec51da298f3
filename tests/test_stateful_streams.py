"""Tests that stateful streaming output is independent of micro-batch boundaries and restarts."""

from datetime import timedelta
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    list_data_files,
    delivered,
    make_message,
    read_table_rows,
    run_sql,
    make_stored_trip,
    table,
    values,
    write_data_folder,
    write_parquet,
)
from triplake.definitions import load_definition
from triplake.schema import MESSAGE, PARTITIONED_MESSAGE, TRIP
from triplake.sources.lake import append_to_lake
from triplake.sources.partitioned import PartitionedTable
from triplake.sources.tables import read_table
from triplake.sources.topics import LogTopic, PartitionedLogTopic
from triplake.streaming import demand, monitors, trip_state
from triplake.streaming.delivery_match import match_deliveries, stream_delivery_match
from triplake.streaming.runner import LateRowsError, Sink

NO_WATERMARK_DELAY = timedelta(0)

JOBS = {
    "stream_daily_summary": monitors.maintain_daily_summary,
    "stream_deduplicate": trip_state.ingest_without_copies,
    "stream_latest_trip_state": trip_state.track_trip_versions,
}

WINDOWED_JOBS = {
    "stream_late_arrivals": monitors.monitor_arrivals,
    "stream_sliding_demand": demand.track_sliding_demand,
    "stream_busy_spells": demand.track_busy_spells,
    "stream_zone_hourly": demand.track_zone_hours,
    "stream_surge_alerts": demand.alert_on_surges,
}


@pytest.fixture
def sink(tmp_path):
    return Sink(str(tmp_path / "table"), str(tmp_path / "checkpoint"))


def split_in_half(rows):
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def send_on_time(topic, first_offset, *times):
    messages = [
        make_message(n, delivered(time=time), time)
        for n, time in enumerate(times, first_offset)
    ]
    write_parquet(f"{topic.path}/{first_offset}.parquet", messages, MESSAGE)


def load_lookup_tables(spark, job_name, data_dir):
    if job_name == "stream_zone_hourly":
        return [read_table(spark, data_dir, "service_zones")]
    if job_name == "stream_surge_alerts":
        return [demand.hourly_baseline(read_table(spark, data_dir, "lake_trips"))]
    return []


@pytest.mark.parametrize(
    ("name", "disorder"),
    [*product(JOBS, [None]), *product(WINDOWED_JOBS, [None, NO_WATERMARK_DELAY])],
)
def test_output_is_independent_of_batch_boundaries(
    spark, awkward_data, tmp_path, sink, name, disorder
):
    messages = read_table_rows(awkward_data, "trip_messages")[::-1]
    if disorder is not None:
        messages.sort(key=lambda row: row["sent_at"])
    topic = LogTopic(str(tmp_path / "topic"), disorder=disorder)
    job = (JOBS | WINDOWED_JOBS)[name]
    lookups = load_lookup_tables(spark, name, awkward_data)
    for batch_id, batch in enumerate(split_in_half(messages)):
        write_parquet(f"{topic.path}/{batch_id}.parquet", batch, MESSAGE)
        result = job(spark, topic, *lookups, sink)
    assert_same_rows(result.read(), run_sql(awkward_data, load_definition(name)))


@pytest.mark.parametrize("name", ["stream_daily_summary", "stream_deduplicate"])
def test_batch_replay_is_idempotent(spark, awkward_data, tmp_path, sink, name):
    topic = LogTopic(f"{awkward_data}/trip_messages.parquet")
    JOBS[name](spark, topic, sink)
    # Simulate a crash between the sink write and the checkpoint commit.
    for commit_file in ("0", ".0.crc"):
        (tmp_path / "checkpoint/commits" / commit_file).unlink()
    result = JOBS[name](spark, topic, sink)
    assert result.batches == 1
    assert_same_rows(result.read(), run_sql(awkward_data, load_definition(name)))


def test_rows_behind_watermark_fail_job_on_every_restart(spark, tmp_path, sink):
    topic = LogTopic(str(tmp_path / "topic"), disorder=NO_WATERMARK_DELAY)
    arrivals_sink = Sink(
        str(tmp_path / "arrivals"), str(tmp_path / "arrivals-checkpoint")
    )
    send_on_time(topic, 0, "2014-04-01 00:00:00")
    demand.track_sliding_demand(spark, topic, sink)
    monitors.monitor_arrivals(spark, topic, arrivals_sink)
    send_on_time(topic, 1, "2014-03-09 00:00:00")
    for _ in range(2):
        with pytest.raises(LateRowsError):
            demand.track_sliding_demand(spark, topic, sink)
    assert values(
        monitors.monitor_arrivals(spark, topic, arrivals_sink).read(), "messages"
    ) == [1, 1]


def test_sessions_are_persisted_and_only_changed_partitions_are_rewritten(
    spark, tmp_path, sink
):
    topic = LogTopic(str(tmp_path / "topic"))
    unchanged_partition = tmp_path / "table/date=2014-03-01"
    times = ["2014-03-01 12:00:00", "2014-03-08 23:35:00", "2014-03-09 00:05:00"]
    send_on_time(topic, 0, *times)
    assert demand.track_busy_spells(spark, topic, sink).read().count() == 3
    files_before = list_data_files(unchanged_partition)

    send_on_time(topic, 3, "2014-03-08 23:50:00")
    assert values(demand.track_busy_spells(spark, topic, sink).read(), "trips") == [
        1,
        3,
    ]
    assert values(spark.read.parquet(sink.path), "trips") == [1, 1, 2]
    assert files_before and list_data_files(unchanged_partition) == files_before
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()


def test_stored_state_has_one_row_per_key(spark, tmp_path, sink):
    topic = LogTopic(str(tmp_path / "topic"))
    for offset in range(2):
        send_on_time(topic, offset, "2014-03-08 12:00:00")
        trip_state.track_trip_versions(spark, topic, sink)
    assert values(spark.read.parquet(sink.path), "key", "messages") == [("k", 2)]


def test_upsert_applies_corrections_across_new_partitions(spark, tmp_path, sink):
    topic = PartitionedLogTopic(str(tmp_path / "topic"))
    unchanged_partition = "year=2014/month=3/day=2"
    batches = [
        [(0, 900, 5, "moved", 1), (0, 901, 5, "kept", 2), (0, 902, 5, None, 3)],
        [(6, 0, 6, "moved", 3), (6, 1, 4, "kept", 3), (0, 903, 5, None, 3)],
    ]
    for batch_id, batch in enumerate(batches):
        rows = [
            make_message(
                None,
                delivered(key, f"2014-03-0{pickup_day} 10:00:00"),
                f"2014-03-0{sent_day}",
            )
            | {"topic_partition": partition, "partition_offset": offset}
            for partition, offset, sent_day, key, pickup_day in batch
        ]
        files_before = list_data_files(tmp_path / "table" / unchanged_partition)
        write_parquet(f"{topic.path}/{batch_id}.parquet", rows, PARTITIONED_MESSAGE)
        trip_state.ingest_latest_versions(spark, topic, sink)
    assert (
        files_before
        and list_data_files(tmp_path / "table" / unchanged_partition) == files_before
    )

    trip_state.ingest_latest_versions(
        spark, topic, Sink(sink.path, str(tmp_path / "replay"))
    )
    actual = values(spark.read.parquet(sink.path), "key", "day")
    assert actual == [(None, 3), (None, 3), ("kept", 2), ("moved", 3)]


def test_upsert_scans_new_trips_a_bounded_number_of_times(
    spark, tmp_path, sink, rows_scanned
):
    topic = LogTopic(str(tmp_path / "topic"))
    # Writing to an empty lake takes one scan. Later batches are also scanned to find
    # key conflicts and to resolve them.
    for first_offset, count, expected_scans in ((0, 10, 1), (10, 1_000, 3)):
        trips = [delivered(f"trip {first_offset + n}") for n in range(1, count)] + [
            delivered("resent")
        ]
        messages = [
            make_message(*offset_and_trip)
            for offset_and_trip in enumerate(trips, first_offset)
        ]
        write_parquet(f"{topic.path}/{first_offset}.parquet", messages, MESSAGE)
        scanned_count = rows_scanned(
            trip_state.ingest_latest_versions, spark, topic, sink
        )
        assert scanned_count // count == expected_scans
    assert spark.read.parquet(sink.path).count() == 1_009


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_upsert_handles_duplicate_keyless_and_invalid_messages(
    spark, configure, tmp_path, sink, settings
):
    configure(settings)
    topic = LogTopic(str(tmp_path / "topic"))
    day_before = "2014-03-07 12:00:00"
    append_to_lake(
        table(
            spark,
            [
                make_stored_trip("a"),
                make_stored_trip("a", day_before),
                make_stored_trip(None),
            ],
        ),
        sink.path,
    )

    def ingest(batch_name, *entries):
        messages = [make_message(offset, payload) for offset, payload in entries]
        write_parquet(f"{topic.path}/{batch_name}.parquet", messages * 2, MESSAGE)
        return trip_state.ingest_latest_versions(spark, topic, sink)

    files_before = list_data_files(sink.path)
    assert ingest("invalid", (0, None), (1, "")).counts["invalid"] == 4
    assert list_data_files(sink.path) == files_before

    first_batch = list(enumerate(map(delivered, ["a", "b", "c", None, "", "0"]), 10))
    failing_append = patch.object(
        PartitionedTable, "append", side_effect=OSError("made-up failure")
    )
    with failing_append, pytest.raises(StreamingQueryException):
        ingest("first", *first_batch)
    conflicting_versions = [
        (2, delivered("a", day_before)),
        (20, delivered("b", day_before)),
    ]
    result = ingest(
        "second", *first_batch[2:], *conflicting_versions, (21, delivered(None))
    )
    assert values(result.read(), "key", "topic_offset", "day") == [
        *((None, offset, 8) for offset in (None, 13, 21)),
        ("", 14, 8),
        ("0", 15, 8),
        ("a", 10, 8),
        ("b", 20, 7),
        ("c", 12, 8),
    ]


def test_stream_join_matches_regardless_of_arrival_order(
    spark, awkward_data, tmp_path, sink
):
    topic = LogTopic(str(tmp_path / "topic"))
    records_dir = str(tmp_path / "records")
    batches = (
        split_in_half(read_table_rows(awkward_data, name))
        for name in ("trip_records", "trip_messages")
    )
    for batch_id, (record_batch, message_batch) in enumerate(zip(*batches)):
        write_parquet(f"{records_dir}/{batch_id}.parquet", record_batch, TRIP)
        write_parquet(f"{topic.path}/{batch_id}.parquet", message_batch, MESSAGE)
        result = match_deliveries(spark, records_dir, topic, sink)
    assert_same_rows(
        result.read(), run_sql(awkward_data, load_definition("stream_delivery_match"))
    )


def test_salted_join_matches_hot_keys_on_either_side(spark, tmp_path, sink):
    topic = LogTopic(str(tmp_path / "topic"), disorder=NO_WATERMARK_DELAY)
    records_dir = str(tmp_path / "records")
    record_keys = ["often recorded"] * 50 + ["often sent", "lost"]
    message_keys = ["often sent"] * 60 + ["often recorded"] * 2
    write_parquet(
        f"{records_dir}/0.parquet", [delivered(key) for key in record_keys], TRIP
    )
    messages = [
        make_message(offset, delivered(key)) for offset, key in enumerate(message_keys)
    ]
    write_parquet(f"{topic.path}/0.parquet", messages, MESSAGE)

    status_df = match_deliveries(
        spark, records_dir, topic, sink, record_disorder=NO_WATERMARK_DELAY
    ).read()
    assert values(status_df, "key", "topic_offset") == [
        ("lost", None),
        *(("often recorded", offset) for offset in (60, 61) for _ in range(50)),
        *(("often sent", offset) for offset in range(60)),
    ]


def test_hot_key_in_later_batch_is_distributed_across_tasks(spark, tmp_path, sink):
    topic = LogTopic(str(tmp_path / "topic"))
    records_dir = str(tmp_path / "records")
    write_parquet(f"{records_dir}/0.parquet", [delivered()], TRIP)
    for first_offset, count in ((0, 0), (1, 400)):
        send_on_time(topic, first_offset, *["2014-03-08 19:30:00"] * count)
        match_deliveries(spark, records_dir, topic, sink)
    matches_df = spark.read.parquet(sink.path).filter("topic_offset IS NOT NULL")
    rows_per_task = values(matches_df.groupBy("_metadata.file_name").count(), "count")
    assert sum(rows_per_task) == 400 and max(rows_per_task) < 200


def test_join_state_stores_records_once_and_hot_key_messages_per_salt(
    spark, tmp_path, sink
):
    topic = LogTopic(str(tmp_path / "topic"))
    records_dir = str(tmp_path / "records")
    write_parquet(f"{records_dir}/0.parquet", [delivered(), delivered("lost")], TRIP)
    send_on_time(
        topic, 0, *(f"2014-03-08 20:{n // 60:02d}:{n % 60:02d}" for n in range(400))
    )
    status_df = match_deliveries(spark, records_dir, topic, sink, salts=8).read()
    assert values(status_df, "topic_offset") == [None, *range(400)]

    state_reader = spark.read.format("statestore")
    state_counts = [
        state_reader.load(sink.checkpoint, joinSide=side).count()
        for side in ("left", "right")
    ]
    assert state_counts == [2, 8]


def test_join_time_bounds_are_applied_per_message(spark, tmp_path):
    # Use a Wednesday so the one-day delivery window crosses into the join's next weekly bucket.
    pickup_time = "2014-03-05 12:00:00"
    keys = ["k", "k", "K", None, "", "0"]
    boundary_times = [
        "05 11:59:59.999999",
        "05 12:00:00",
        "06 12:00:00",
        "06 12:00:00.000001",
    ]
    trips = [delivered(key, pickup_time) for key in keys] + [delivered("k", None)]
    cases = product([*trips, None, ""] * 10, boundary_times)
    data_dir = write_data_folder(
        tmp_path,
        trip_records=[*trips, *[delivered("lost", pickup_time)] * 2],
        trip_messages=[
            make_message(n, trip, f"2014-03-{sent_at}")
            for n, (trip, sent_at) in enumerate(cases)
        ],
    )
    status_df = stream_delivery_match(spark, data_dir)
    assert_same_rows(
        status_df, run_sql(data_dir, load_definition("stream_delivery_match"))
    )
    assert set(values(status_df, "delay_seconds")) == {None, 0, 86_400}


def test_watermarked_join_evicts_state_without_losing_matches(spark, tmp_path, sink):
    topic = LogTopic(str(tmp_path / "topic"), disorder=NO_WATERMARK_DELAY)
    records_dir = str(tmp_path / "records")
    batches = {
        0: ("k", "2014-03-08 12:00:00", ["2014-03-08 12:00:00"]),
        1: ("later", "2014-03-09 12:00:00", ["2014-03-09 12:00:00"]),
        2: (None, None, ["2014-03-09 12:00:00", "2014-03-09 23:59:59"]),
        4: ("last", "2014-03-20 12:00:00", ["2014-03-20 12:00:00"]),
    }
    for offset, (key, pickup_time, times) in batches.items():
        write_parquet(
            f"{records_dir}/{offset}.parquet", [delivered(key, pickup_time)], TRIP
        )
        send_on_time(topic, offset, *times)
        result = match_deliveries(
            spark, records_dir, topic, sink, record_disorder=NO_WATERMARK_DELAY, salts=1
        )
    actual = values(result.read(), "key", "topic_offset")
    assert actual == [("k", 0), ("k", 1), ("k", 2), ("last", None), ("later", None)]

    state_reader = spark.read.format("statestore")
    state_dfs = [
        state_reader.load(sink.checkpoint, joinSide=side) for side in ("left", "right")
    ]
    assert [values(df, "value.key") for df in state_dfs] == [["last"], ["k"]]
