"""Tests for reading, consolidating and copying lakes in every supported layout."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    run_sql,
    make_stored_trip,
    table,
    values,
    write_parquet,
)
from triplake.functions.geo import CITY_BOUNDS
from triplake.operators.filters import DateRange
from triplake.plans.consolidate import consolidate, merge_into_summary
from triplake.plans.extracts import scan_lake
from triplake.plans.rewrites import (
    compact_lake,
    convert_nanosecond_file,
    deduplicate_lake,
    lake_compact,
    repair_mixed_types,
)
from triplake.quality.lake import lake_folder_audit, split_by_quality
from triplake.schema import LAKE_ROW, STORED_TRIP
from triplake.sources.lake import append_to_lake, read_lake, read_lake_all_columns

MARCH = DateRange(date(2014, 3, 1), date(2014, 4, 1))


def stored_schema_with_types(**type_overrides):
    """Return the stored trip Arrow schema with type overrides. A type of None drops the column."""
    default_types = {field.name: field.type for field in to_arrow_schema(STORED_TRIP)}
    return pa.schema(
        {
            name: dtype
            for name, dtype in (default_types | type_overrides).items()
            if dtype
        }
    )


@pytest.fixture
def misfiled_lake(tmp_path):
    """Create a legacy-layout (YYYY/M/D) lake with a March trip in a September partition."""
    root = tmp_path / "lake_trips.parquet"
    september_rows = [
        make_stored_trip("a", "2014-09-20 10:00:00"),
        make_stored_trip("b", passenger_count=4),
    ]
    write_parquet(
        root / "2014/9/20/one.parquet",
        [*september_rows, make_stored_trip("c", None)],
        LAKE_ROW,
    )
    write_parquet(root / "2014/3/8/one.parquet", [make_stored_trip("d")], LAKE_ROW)
    return root


def test_trips_are_partitioned_by_pickup_date(spark, tmp_path):
    trips = [
        make_stored_trip("a"),
        make_stored_trip("b", "1969-12-31 23:59:59.999"),
        make_stored_trip("c", None),
    ]
    append_to_lake(table(spark, trips), str(tmp_path))
    partition_dirs = sorted(
        name.rpartition("/")[0] for name in list_data_files(tmp_path)
    )
    assert partition_dirs == ["year=1969/month=12/day=31", "year=2014/month=3/day=8"]
    assert read_lake(spark, str(tmp_path)).schema == LAKE_ROW


def test_range_scan_prunes_partitions(spark, tmp_path):
    append_to_lake(
        table(
            spark, [make_stored_trip("a"), make_stored_trip("b", "2014-09-20 10:00:00")]
        ),
        str(tmp_path),
    )
    (tmp_path / "year=2014/month=9/day=20/unreadable.parquet").write_text(
        "made up, not Parquet"
    )
    assert values(scan_lake(spark, str(tmp_path), MARCH, CITY_BOUNDS), "key") == ["a"]


def test_range_scan_finds_trips_in_wrong_partition(spark, misfiled_lake):
    assert values(scan_lake(spark, str(misfiled_lake), MARCH, CITY_BOUNDS), "key") == [
        "b",
        "d",
    ]


def test_audit_reports_physical_directories(spark, misfiled_lake):
    audit_df = lake_folder_audit(spark, str(misfiled_lake.parent))
    actual = values(audit_df, "folder", "files", "trips", "timeless", "misfiled")
    assert actual == [("2014/3/8", 1, 1, 0, 0), ("2014/9/20", 1, 3, 1, 1)]


def test_summary_inside_lake_is_overwritten_and_excluded_from_input(
    spark, misfiled_lake
):
    summary_path = misfiled_lake / "summary"
    write_parquet(
        summary_path / "old.parquet",
        [make_stored_trip("x", "2000-01-01 00:00:00")],
        LAKE_ROW,
    )
    for _ in range(2):
        summary_df = consolidate(spark, str(misfiled_lake), str(summary_path))
        assert values(summary_df, *summary_df.columns) == [
            (date(2014, 3, 8), 2.5, 4, 1),
            (date(2014, 9, 20), 1.0, 1, 1),
        ]


@pytest.mark.parametrize("summary", [".", "..", "2014", "year=2014/month=1"])
def test_summary_cannot_overwrite_lake_data(spark, misfiled_lake, summary):
    files_before = list_data_files(misfiled_lake)
    with pytest.raises(ValueError):
        consolidate(spark, str(misfiled_lake), str(misfiled_lake / summary))
    assert list_data_files(misfiled_lake) == files_before


def test_failed_summary_write_raises(spark, misfiled_lake, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Exception, match="not a directory"):
        consolidate(spark, str(misfiled_lake), str(tmp_path / "file/summary"))


def test_merge_into_summary_is_idempotent(spark, tmp_path):
    old_trips = [
        make_stored_trip(passenger_count=1),
        make_stored_trip(time="2014-09-20 10:00:00", passenger_count=None),
    ]
    new_trips = [
        make_stored_trip(passenger_count=4),
        make_stored_trip(passenger_count=None),
        make_stored_trip(time="2014-03-09"),
    ]
    merge_into_summary(table(spark, old_trips), str(tmp_path), "old")
    september_files = list_data_files(tmp_path / "month=2014-09-01")
    for _ in range(2):
        summary_df = merge_into_summary(table(spark, new_trips), str(tmp_path), "new")
        assert values(
            summary_df, "date", "average_value", "max_value", "min_value", "trips"
        ) == [
            (date(2014, 3, 8), 2.5, 4, 1, 3),
            (date(2014, 3, 9), 1.0, 1, 1, 1),
            (date(2014, 9, 20), None, None, None, 1),
        ]
    assert list_data_files(tmp_path / "month=2014-09-01") == september_files


def test_compaction_preserves_all_rows(spark, awkward_data):
    expected_sql = """
        SELECT pickup_datetime::DATE AS date, count(*) AS trips,
            coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
            count(DISTINCT (folder, file_name)) AS source_files,
            1::BIGINT AS files, count(*) AS largest_file
        FROM lake_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1
    """
    assert_same_rows(
        lake_compact(spark, awkward_data), run_sql(awkward_data, expected_sql)
    )


def test_compaction_splits_large_partition_of_identical_rows(
    spark, misfiled_lake, tmp_path
):
    write_parquet(
        misfiled_lake / "2014/1/1/flood.parquet",
        [make_stored_trip("d")] * 998,
        LAKE_ROW,
    )
    files_before = list_data_files(misfiled_lake)
    target_path = str(tmp_path / "new")
    null_timestamp_path = str(tmp_path / "timeless")
    day_stats_df = compact_lake(
        spark, str(misfiled_lake), target_path, null_timestamp_path, rows_per_file=300
    )

    large_partition, small_partition = day_stats_df.orderBy("date").collect()
    assert (
        large_partition.trips,
        large_partition.source_files,
        small_partition.trips,
    ) == (1_000, 3, 1)
    assert large_partition.files == 4 and large_partition.largest_file <= 300
    assert values(spark.read.parquet(null_timestamp_path), "key") == ["c"]
    assert list_data_files(misfiled_lake) == files_before


def test_compaction_sorts_rows_by_pickup_area(spark, tmp_path):
    longitudes = [-73.15, -73.95, -73.55, -73.95]
    trips = [make_stored_trip(pickup_longitude=longitude) for longitude in longitudes]
    write_parquet(tmp_path / "old.parquet", trips, LAKE_ROW)
    compact_lake(
        spark, *(str(tmp_path / name) for name in ("old.parquet", "new", "timeless"))
    )
    rows = read_lake(spark, str(tmp_path / "new")).collect()
    assert [row.pickup_longitude for row in rows] == sorted(longitudes)


def test_repair_casts_mixed_types_to_stored_trip_schema(spark, tmp_path):
    epoch_nanos = 1_394_305_467_000_999_999
    variants = {
        "a": ({}, {}),
        "b": ({"passenger_count": pa.float64()}, {"passenger_count": 1.0}),
        "c": ({"dropoff_latitude": None}, {}),
        "d": ({"dropoff_latitude": pa.null()}, {"dropoff_latitude": None}),
        "e": ({"dropoff_latitude": pa.int64()}, {"dropoff_latitude": 0}),
        "f": (
            {"pickup_datetime": pa.timestamp("ns", "UTC")},
            {"pickup_datetime": epoch_nanos},
        ),
        "g": ({"pickup_datetime": pa.timestamp("ms", "UTC")}, {}),
        "h": (
            {"pickup_datetime": pa.string()},
            {"pickup_datetime": "2014-03-08T14:04:27-05:00"},
        ),
    }
    for key, (type_overrides, value_overrides) in variants.items():
        path = tmp_path / "old lake" / key / "trips.parquet"
        write_parquet(
            path,
            [make_stored_trip(key) | value_overrides],
            stored_schema_with_types(**type_overrides),
        )
    unrelated_schema = pa.schema({"total": pa.int64()})
    write_parquet(
        tmp_path / "old lake/summary/x.parquet", [{"total": 1}], unrelated_schema
    )

    repaired_df = repair_mixed_types(
        spark, str(tmp_path / "old lake"), str(tmp_path / "new")
    )
    expected_latitudes = {"c": None, "d": None, "e": 0.0}
    assert repaired_df.schema == STORED_TRIP
    assert values(
        repaired_df, "key", "passenger_count", "pickup_datetime", "dropoff_latitude"
    ) == [
        (key, 1, at("2014-03-08 19:04:27"), expected_latitudes.get(key, 40.775))
        for key in variants
    ]


def test_converts_file_with_nanosecond_timestamps(spark, tmp_path):
    schema = stored_schema_with_types(pickup_datetime=pa.timestamp("ns", "UTC"))
    write_parquet(tmp_path / "old.parquet", [make_stored_trip(time=-1)], schema)
    source_path = str(tmp_path / "old.parquet")
    target_path = str(tmp_path / "new")
    converted_df = convert_nanosecond_file(
        spark, source_path, target_path, "pickup_datetime"
    )
    assert values(converted_df, "pickup_datetime") == [at("1969-12-31 23:59:59.999")]


def test_reads_unpartitioned_files_alongside_day_partitions(
    spark, misfiled_lake, tmp_path
):
    write_parquet(
        misfiled_lake / "flat.parquet", [make_stored_trip("flat")] * 2, LAKE_ROW
    )
    append_to_lake(table(spark, [make_stored_trip("new")]), str(misfiled_lake))
    assert values(read_lake(spark, str(misfiled_lake)), "key") == [
        *"abcd",
        "flat",
        "flat",
        "new",
    ]


@pytest.mark.parametrize("count_type", [pa.int64(), pa.float64()])
def test_reads_legacy_layout_files_with_mixed_schemas(spark, tmp_path, count_type):
    partial_schema = stored_schema_with_types(
        dropoff_longitude=None, dropoff_latitude=None
    )
    write_parquet(
        tmp_path / "2014/3/8/a.parquet", [make_stored_trip("a")], partial_schema
    )
    write_parquet(
        tmp_path / "2014/3/9/b",
        [make_stored_trip("b")],
        stored_schema_with_types(passenger_count=count_type),
    )
    lake_df = read_lake(spark, str(tmp_path))
    assert lake_df.dtypes == table(spark, [], LAKE_ROW).dtypes
    actual = values(lake_df, "key", "passenger_count", "dropoff_latitude")
    assert actual == [("a", 1, None), ("b", 1, 40.775)]


def test_compaction_preserves_extra_columns_across_layouts(spark, tmp_path):
    source_path = tmp_path / "old"
    for path, key, column, value in [
        ("flat.parquet", "a", "date", "as sent"),
        ("2014/3/8/one.parquet", "b", "tip", 1),
        ("2014/3/8/two.parquet", "c", "tip", 2.5),
        ("year=2014/month=3/day=8/one.parquet", "d", "meter.id", "m"),
    ]:
        schema = stored_schema_with_types(**{column: pa.scalar(value).type})
        write_parquet(
            source_path / path, [make_stored_trip(key) | {column: value}], schema
        )
    compact_lake(
        spark, str(source_path), str(tmp_path / "new"), str(tmp_path / "timeless")
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/new"), "key", "date", "tip", "`meter.id`"
    ) == [
        ("a", "as sent", None, None),
        ("b", None, 1.0, None),
        ("c", None, 2.5, None),
        ("d", None, None, "m"),
    ]


@pytest.fixture
def tipped_lake(tmp_path):
    """Create a lake with trip `a` twice (once with extra columns) and a trip with null key and fare."""
    extra_types = {"tip": pa.int64(), "meter.fields": pa.map_(pa.string(), pa.string())}
    rows = [
        make_stored_trip("a"),
        make_stored_trip("a") | {"tip": 1, "meter.fields": {"id": "m"}},
    ]
    write_parquet(
        tmp_path / "old/2014/3/8/one.parquet",
        rows,
        stored_schema_with_types(**extra_types),
    )
    null_key_trip = make_stored_trip(None, fare_amount=None, tip=2.5)
    write_parquet(
        tmp_path / "old/2014/3/8/two.parquet",
        [null_key_trip],
        stored_schema_with_types(tip=pa.float64()),
    )
    return str(tmp_path / "old")


def collect_tips(trips_df):
    return values(trips_df, "key", "tip", "`meter.fields`.id")


def test_deduplication_preserves_most_complete_extra_columns(
    spark, tipped_lake, tmp_path
):
    first_pass_df = deduplicate_lake(spark, tipped_lake, f"{tmp_path}/once")
    assert values(first_pass_df, "key", "copies", "conflict") == [
        (None, 1, False),
        ("a", 2, False),
    ]
    second_pass_df = deduplicate_lake(spark, f"{tmp_path}/once", f"{tmp_path}/twice")
    assert (
        collect_tips(first_pass_df)
        == collect_tips(second_pass_df)
        == [(None, 2.5, None), ("a", 1.0, "m")]
    )


def test_repair_and_quality_split_preserve_extra_columns(spark, tipped_lake, tmp_path):
    repair_mixed_types(spark, tipped_lake, f"{tmp_path}/repaired")
    repaired_df = read_lake_all_columns(spark, f"{tmp_path}/repaired")
    clean_df, quarantine_df = split_by_quality(repaired_df, f"{tmp_path}/split")
    assert collect_tips(clean_df) == [("a", None, None), ("a", 1.0, "m")]
    assert collect_tips(quarantine_df) == [(None, 2.5, None)]


def test_repair_ignores_file_extensions_and_logs_skipped_files(spark, tmp_path, caplog):
    write_parquet(tmp_path / "old/part-0", [make_stored_trip("a")], STORED_TRIP)
    write_parquet(
        tmp_path / "old/totals.parquet",
        [{"total": 1}],
        pa.schema({"total": pa.int64()}),
    )
    (tmp_path / "old/notes.txt").write_text("made up, not Parquet")
    repaired_df = repair_mixed_types(
        spark, str(tmp_path / "old"), str(tmp_path / "new")
    )
    assert values(repaired_df, "key") == ["a"]
    assert "Leaving out 2 files" in caplog.text
