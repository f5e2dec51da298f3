"""Tests for in-place lake maintenance: preserving unaffected data and recovering from failures."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    list_data_files,
    delivered,
    make_stored_trip,
    table,
    values,
    write_parquet,
)
from triplake.operators.filters import DateRange
from triplake.operators.trips import to_lake_rows
from triplake.plans.maintenance import (
    archive_expired,
    backfill,
    compact_days,
    erase_keys,
    import_archive,
    monthly_archive,
    upsert_trips,
)
from triplake.plans.rewrites import repair_mixed_types
from triplake.schema import LAKE_ROW, TRIP, nanosecond_trip_schema
from triplake.sources import partitioned
from triplake.sources.lake import append_to_lake, open_lake, read_lake


def make_trip_on_day(key, day, **overrides):
    return make_stored_trip(key, f"2014-03-{day:02d} 00:00:00", **overrides)


def read_keys_and_days(spark, lake):
    """Return the lake's (key, day) pairs, asserting that a plain Parquet read returns the same."""
    rows = values(read_lake(spark, str(lake)), "key", "day")
    assert values(spark.read.parquet(str(lake)), "key", "day") == rows
    return rows


def list_partition_files(lake, day):
    return list_data_files(lake / f"year=2014/month=3/day={day}")


@pytest.fixture
def lake(spark, tmp_path):
    trips = [
        make_trip_on_day("a", 1),
        make_trip_on_day("a", 2),
        make_trip_on_day("b", 2),
        make_trip_on_day(None, 2),
        make_trip_on_day("c", 3),
    ]
    append_to_lake(table(spark, trips), str(tmp_path / "lake"))
    return tmp_path / "lake"


@pytest.fixture
def crash_in_next_write(monkeypatch):
    """Return a function that makes the next write overwrite partitions with partial data and fail."""
    original_write = partitioned.write_partitions

    def write_then_fail(df, *args):
        monkeypatch.setattr(partitioned, "write_partitions", original_write)
        original_write(df.filter("key = 'b'"), *args)
        raise OSError("made-up storage failure")

    return lambda: monkeypatch.setattr(partitioned, "write_partitions", write_then_fail)


EXPECTED_MERGED_ROWS = [(None, 2), ("a", 4), ("b", 2), ("c", 3), ("d", 2)]


def test_upsert_moves_trip_and_preserves_unaffected_partitions(spark, lake):
    files_before = list_partition_files(lake, 3)
    updates_df = table(spark, [make_trip_on_day("a", 4), make_trip_on_day("d", 2)])
    actions_df = upsert_trips(updates_df, str(lake))
    assert values(actions_df, "key", "action") == [("a", "updated"), ("d", "inserted")]
    assert read_keys_and_days(spark, lake) == EXPECTED_MERGED_ROWS

    upsert_trips(updates_df, str(lake))
    assert read_keys_and_days(spark, lake) == EXPECTED_MERGED_ROWS
    assert list_partition_files(lake, 3) == files_before


def test_upsert_can_be_retried_after_write_failure(spark, lake, crash_in_next_write):
    updates_df = table(spark, [make_trip_on_day("a", 4), make_trip_on_day("d", 2)])
    crash_in_next_write()
    with pytest.raises(OSError):
        upsert_trips(updates_df, str(lake))
    upsert_trips(updates_df, str(lake))
    assert read_keys_and_days(spark, lake) == EXPECTED_MERGED_ROWS


def test_upsert_avoids_extra_scan_to_list_partitions(spark, lake, rows_scanned):
    updates_df = table(
        spark,
        [
            make_trip_on_day("a", 4),
            *(make_trip_on_day(f"new {n}", 2) for n in range(999)),
        ],
    )
    # Allow three scans of the updates: read the keys, write to staging, and copy into the lake.
    assert 1_000 <= rows_scanned(upsert_trips, updates_df, str(lake)) < 3_100
    assert {day for _, day in read_keys_and_days(spark, lake)} == {2, 3, 4}


def test_upsert_handles_null_keys_duplicates_and_null_timestamps(spark, lake):
    open_lake(spark, str(lake)).append(
        to_lake_rows(table(spark, [make_stored_trip("a", None)]))
    )
    files_before = list_data_files(lake)
    assert upsert_trips(table(spark, []), str(lake)).count() == 0
    assert list_data_files(lake) == files_before

    updates_df = table(spark, [make_trip_on_day("a", 4), make_trip_on_day(None, 2)] * 2)
    actions_df = upsert_trips(updates_df, str(lake))
    assert values(actions_df, "key", "action") == [(None, "inserted"), ("a", "updated")]
    other_rows = [*[(None, 2)] * 3, *[("a", 4)] * 2, ("b", 2)]
    assert read_keys_and_days(spark, lake) == [*other_rows, ("c", 3)]

    upsert_trips(table(spark, [make_stored_trip("c", None)]), str(lake))
    assert read_keys_and_days(spark, lake) == [*other_rows, ("c", None)]


def test_backfill_overwrites_only_its_date_range(spark, lake):
    files_before = list_partition_files(lake, 3)
    records = [
        delivered(None, "2014-02-28T23:00:00-05:00"),
        delivered("outside", "2014-03-03 00:00:00 UTC"),
        delivered("unreadable", "soon"),
    ]
    date_range = DateRange(date(2014, 2, 27), date(2014, 3, 2))
    for _ in range(2):
        assert backfill(table(spark, records, TRIP), str(lake), date_range) == (1, 1)
        assert read_keys_and_days(spark, lake) == [("0", 1), ("c", 3)]
    assert list_partition_files(lake, 3) == files_before


def test_backfill_with_empty_input_clears_date_range(spark, lake):
    date_range = DateRange(date(2014, 3, 2), date(2014, 3, 2))
    assert backfill(table(spark, [], TRIP), str(lake), date_range) == (0, 0)
    assert read_keys_and_days(spark, lake) == [("a", 1), ("c", 3)]


def test_archive_expired_is_idempotent_and_handles_late_data(spark, lake, tmp_path):
    archive_path = str(tmp_path / "archive")
    cutoff = date(2014, 3, 3)
    assert archive_expired(spark, str(lake), archive_path, cutoff) == 2
    assert archive_expired(spark, str(lake), archive_path, cutoff) == 0
    assert read_keys_and_days(spark, lake) == [("c", 3)]
    assert repair_mixed_types(spark, str(lake), str(tmp_path / "copy")).count() == 1

    append_to_lake(
        table(spark, [make_trip_on_day("late", 2), make_trip_on_day("new", 3)]),
        str(lake),
    )
    assert read_keys_and_days(spark, lake) == [("c", 3), ("late", 2), ("new", 3)]
    assert archive_expired(spark, str(lake), archive_path, cutoff) == 1
    assert values(monthly_archive(spark, archive_path).read(), "key") == [
        None,
        "a",
        "a",
        "b",
        "late",
    ]


def test_expired_trips_are_deleted_only_after_archive_write_succeeds(
    spark, lake, tmp_path, crash_in_next_write
):
    archive_path = str(tmp_path / "archive")
    cutoff = date(2014, 3, 3)
    rows_before = read_keys_and_days(spark, lake)
    crash_in_next_write()
    with pytest.raises(OSError):
        archive_expired(spark, str(lake), archive_path, cutoff)
    assert read_keys_and_days(spark, lake) == rows_before

    archive_expired(spark, str(lake), archive_path, cutoff)
    assert read_keys_and_days(spark, lake) == [("c", 3)]
    assert values(monthly_archive(spark, archive_path).read(), "key") == [
        None,
        "a",
        "a",
        "b",
    ]


@pytest.mark.parametrize("elsewhere", ["flat.parquet", "2014/3/1/old.parquet"])
def test_maintenance_rejects_lake_with_rows_outside_day_partitions(
    spark, lake, tmp_path, elsewhere
):
    write_parquet(lake / elsewhere, [make_trip_on_day("a", 1)], LAKE_ROW)
    trips_df = table(spark, [make_trip_on_day("a", 1)])
    day = date(2014, 3, 2)
    for operation in (
        lambda: upsert_trips(trips_df, str(lake)),
        lambda: erase_keys(trips_df, str(lake)),
        lambda: backfill(table(spark, [], TRIP), str(lake), DateRange(day, day)),
        lambda: archive_expired(spark, str(lake), str(tmp_path / "archive"), day),
    ):
        with pytest.raises(ValueError, match="outside day partitions"):
            operation()


def test_erase_keys_preserves_other_rows_after_write_failure(
    spark, lake, crash_in_next_write
):
    open_lake(spark, str(lake)).append(
        to_lake_rows(table(spark, [make_stored_trip(k, None) for k in "ae"]))
    )
    files_before = list_partition_files(lake, 3)
    erasure_requests_df = table(
        spark, [make_stored_trip(key) for key in ("a", "a", "C", None, "unknown")]
    )
    crash_in_next_write()
    with pytest.raises(OSError):
        erase_keys(erasure_requests_df, str(lake))
    assert erase_keys(erasure_requests_df, str(lake)) == 0
    assert read_keys_and_days(spark, lake) == [
        (None, 2),
        ("b", 2),
        ("c", 3),
        ("e", None),
    ]
    assert list_partition_files(lake, 3) == files_before


def test_maintenance_preserves_extra_columns(spark, lake, tmp_path):
    with_tip_df = to_lake_rows(
        table(spark, [make_trip_on_day("t", 2)]), lit(1.5).alias("tip")
    )
    open_lake(spark, str(lake)).append(with_tip_df)
    files_before = list_partition_files(lake, 3)
    rows_before = read_keys_and_days(spark, lake)
    assert [compact_days(spark, str(lake)) for _ in range(2)] == [1, 0]
    assert (
        len(list_partition_files(lake, 2)) == 1
        and list_partition_files(lake, 3) == files_before
    )
    assert read_keys_and_days(spark, lake) == rows_before

    upsert_trips(table(spark, [make_trip_on_day("a", 2)]), str(lake))
    erase_keys(table(spark, [make_stored_trip("b")]), str(lake))
    archive_expired(spark, str(lake), str(tmp_path / "archive"), date(2014, 3, 3))
    archived_df = spark.read.parquet(str(tmp_path / "archive"))
    assert values(archived_df, "key", "tip") == [(None, None), ("a", None), ("t", 1.5)]


def test_import_archive_is_idempotent(spark, lake, tmp_path):
    march_2_nanos = 1_393_718_400 * 10**9
    key_offsets = [("c", 0), (None, 999_999), ("0", 10**6), ("new", 10**9), ("new", -1)]
    rows = [
        make_stored_trip(key) | {"pickup_nanos": march_2_nanos + offset_nanos}
        for key, offset_nanos in key_offsets
    ]
    write_parquet(
        tmp_path / "old.parquet",
        [*rows, make_stored_trip()],
        nanosecond_trip_schema("pickup_nanos"),
    )
    files_before = list_partition_files(lake, 3)
    rows_before = read_keys_and_days(spark, lake)
    for expected_inserts in (2, 0):
        assert import_archive(spark, [f"{tmp_path}/old.parquet"], str(lake)) == (
            expected_inserts,
            1,
        )
        assert read_keys_and_days(spark, lake) == [
            rows_before[0],
            ("0", 2),
            *rows_before[1:],
            ("new", 1),
        ]
    assert list_partition_files(lake, 3) == files_before
