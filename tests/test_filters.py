"""Test trip filtering by the six ingest parameters (date range and bounding box)."""

from datetime import date

import pytest

from tests.support import NAN, delivered, table, values
from triplake.functions.geo import CITY_BOUNDS
from triplake.operators.filters import STANDARD_FILTER, STANDARD_PERIOD, TripFilter
from triplake.operators.summaries import daily_summary
from triplake.operators.trips import fill_missing, parse_pickup_time
from triplake.schema import TRIP


def make_trip(key, time, longitude, latitude, passenger_count):
    coordinates = {"pickup_longitude": longitude, "pickup_latitude": latitude}
    return delivered(key, time, passenger_count=passenger_count, **coordinates)


BOUNDARY_TRIPS = [
    make_trip("a", "2013-06-01 00:00:00 UTC", -74.0, 40.5, 1),
    make_trip("b", "2013-05-31 23:59:59 UTC", -73.0, 41.0, 2),
    make_trip("c", "2015-06-01 00:00:00 UTC", -72.99, 40.7, 3),
    make_trip("d", "2015-06-01 00:00:00.000001 UTC", -73.5, 41.01, 6),
    make_trip("e", "2015-05-31T23:30:00-05:00", -73.5, 40.7, 4),
    make_trip("f", "2013-06-01T12:00:00Z", None, NAN, None),
    make_trip("g", "2014-03-02 10:11:12.123456 UTC", -73.5, 40.49, 5),
]


@pytest.fixture
def trips(spark):
    return parse_pickup_time(fill_missing(table(spark, BOUNDARY_TRIPS, TRIP)))


@pytest.mark.parametrize(
    ("trip_filter", "accepted"),
    [
        pytest.param(TripFilter(), "abcdefg", id="nothing given"),
        pytest.param(TripFilter(*STANDARD_PERIOD), "acefg", id="dates"),
        pytest.param(TripFilter(None, None, *CITY_BOUNDS), "abe", id="box"),
        pytest.param(STANDARD_FILTER, "acefg", id="dates win over the box"),
        pytest.param(
            TripFilter(date(2015, 1, 1), None, *CITY_BOUNDS), "abe", id="one date"
        ),
        pytest.param(
            TripFilter(None, None, *CITY_BOUNDS[:3]), "abcdefg", id="three bounds"
        ),
        pytest.param(TripFilter(None, None, 0, 0, 0, 0), "f", id="zero is a bound"),
        pytest.param(TripFilter(*reversed(STANDARD_PERIOD)), "", id="reversed dates"),
        pytest.param(TripFilter(None, None, -74, NAN, 40, 41), "", id="NaN bound"),
    ],
)
def test_filter_accepts_expected_trips(trips, trip_filter, accepted):
    assert "".join(values(trip_filter.apply(trips), "key")) == accepted


def test_logs_incomplete_date_filter(trips, caplog):
    TripFilter(start_date=date(2015, 1, 1)).apply(trips)
    assert "incomplete date filter" in caplog.text


def test_summary_includes_zero_filled_values(trips):
    summary = daily_summary(STANDARD_FILTER.apply(trips))
    assert values(summary, *summary.columns) == [
        (date(2013, 6, 1), 0.5, 1, 0),
        (date(2014, 3, 2), 5.0, 5, 5),
        (date(2015, 6, 1), 3.5, 4, 3),
    ]
