"""Tests for parsing, converting and formatting pickup timestamps."""

from datetime import timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql.types import LongType

from tests.support import at, delivered, make_stored_trip, table
from triplake.functions import times
from triplake.operators.trips import parse_pickup_time
from triplake.schema import TRIP, build_schema

# (input string, expected wall-clock time, expected stored UTC time)
VALID_TIMESTAMPS = [
    ("2014-03-08 19:04:27 UTC", "2014-03-08 19:04:27", "2014-03-08 19:04:27"),
    ("  2014-03-08T19:04:27Z ", "2014-03-08 19:04:27", "2014-03-08 19:04:27"),
    ("2014-03-09 02:30:00", "2014-03-09 02:30:00", "2014-03-09 02:30:00"),
    ("2015-05-31T23:30:00-05:00", "2015-05-31 23:30:00", "2015-06-01 04:30:00"),
    ("2015-01-01 00:10:00-00:30", "2015-01-01 00:10:00", "2015-01-01 00:40:00"),
    (
        "2015-01-01 00:00:00.5+18:00",
        "2015-01-01 00:00:00.500",
        "2014-12-31 06:00:00.500",
    ),
    (
        "1969-12-31 23:59:59.999999999",
        "1969-12-31 23:59:59.999999",
        "1969-12-31 23:59:59.999",
    ),
    ("2016-02-29 00:00:00", "2016-02-29 00:00:00", "2016-02-29 00:00:00"),
]

INVALID_TIMESTAMPS = [
    None,
    "",
    "0",
    "10:11:12",
    "2014-03-08",
    "2014-3-8 19:04:27",
    "2015-02-29 00:00:00",
    "2014-03-08 24:00:00",
    "2014-03-08 23:59:60",
    "2014-03-08 19:04:27.",
    "2014-03-08 19:04:27.0123456789",
    "2014-03-08 19:04:27+18:01",
    "2014-03-08 19:04:27 EST",
    "2014-03-08 19:04:27UTC",
    "2014-03-08 19:04:27\n",
    "0000-01-01 00:00:00",
]


def evaluate(df, column):
    return [value for (value,) in df.select(column).collect()]


def parse_timestamps(spark, texts):
    trips_df = parse_pickup_time(
        table(spark, [delivered(time=text) for text in texts], TRIP)
    )
    return [
        tuple(row) for row in trips_df.select("wall_clock", "pickup_datetime").collect()
    ]


def test_wall_clock_ignores_utc_offset_and_stored_time_applies_it(spark):
    expected = [(at(wall_clock), at(utc)) for _, wall_clock, utc in VALID_TIMESTAMPS]
    assert (
        parse_timestamps(spark, [text for text, _, _ in VALID_TIMESTAMPS]) == expected
    )


def test_invalid_timestamps_parse_to_null(spark):
    assert parse_timestamps(spark, INVALID_TIMESTAMPS) == [(None, None)] * len(
        INVALID_TIMESTAMPS
    )


def test_nanoseconds_are_floored_to_milliseconds(spark):
    nanos_df = table(
        spark, [{"n": n} for n in (-1, 1_999_999, None)], build_schema(n=LongType())
    )
    expected = [at("1969-12-31 23:59:59.999"), at("1970-01-01 00:00:00.001"), None]
    assert evaluate(nanos_df, times.nanos_to_millis("n")) == expected


def test_delivery_and_iso_timestamp_formats(spark):
    timestamps = [
        "2014-03-09 02:30:00",
        "2014-03-08 19:04:27.050900",
        "2014-03-08 19:04:27.000900",
    ]
    trips_df = table(spark, [make_stored_trip(time=ts) for ts in [*timestamps, None]])
    assert evaluate(trips_df, times.delivery_spelling("pickup_datetime")) == [
        "2014-03-09 02:30:00 UTC",
        "2014-03-08 19:04:27.050 UTC",
        "2014-03-08 19:04:27 UTC",
        None,
    ]
    assert evaluate(trips_df, times.iso_spelling("pickup_datetime")) == [
        "2014-03-09T02:30:00.000Z",
        "2014-03-08T19:04:27.050Z",
        "2014-03-08T19:04:27.000Z",
        None,
    ]


def test_local_hour_of_week_handles_daylight_saving(spark):
    starts = map(
        at, ["2014-03-09 05:59:59", "2014-11-02 03:59:59", "1969-12-28 23:00:00"]
    )
    timestamps = [
        start + timedelta(minutes=30 * step) for start in starts for step in range(60)
    ]
    trips_df = table(spark, [make_stored_trip(time=ts) for ts in timestamps])
    for zone in ("America/New_York", "Asia/Kathmandu"):
        local_times = [
            utc.replace(tzinfo=timezone.utc).astimezone(ZoneInfo(zone))
            for utc in timestamps
        ]
        expected = [24 * ts.weekday() + ts.hour for ts in local_times]
        assert (
            evaluate(trips_df, times.local_hour_of_week("pickup_datetime", zone))
            == expected
        )
