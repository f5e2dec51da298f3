"""Filter trips by time and location."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from triplake.functions.geo import CITY_BOUNDS, DROPOFF, PICKUP, Box
from triplake.functions.times import midnight
from triplake.functions.values import ColumnOrName, as_column

log = logging.getLogger(__name__)

# Minimum and maximum plausible fare for a trip.
PLAUSIBLE_FARE = (1.0, 250.0)


class DateRange(NamedTuple):
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Match midnight on `start` through midnight on `end`, excluding later times on `end`."""
        return as_column(timestamp).between(midnight(self.start), midnight(self.end))

    def covers_day_of(self, timestamp: ColumnOrName) -> Column:
        """Match any time on a date in the range. Supports Parquet predicate pushdown."""
        timestamp = as_column(timestamp)
        return (timestamp >= midnight(self.start)) & (
            timestamp < midnight(self.end + timedelta(days=1))
        )

    def dates(self) -> list[date]:
        """Return every date in the range."""
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per `date` in the range."""
        days = spark.range(0, max((self.end - self.start).days + 1, 0), 1, 1)
        return days.select(
            date_add(lit(self.start), col("id").cast("int")).alias("date")
        )


@dataclass(frozen=True)
class TripFilter:
    """Optional date range and bounding box that determine which trips are ingested.

    If both dates are set, they take precedence and the box is ignored. Otherwise the box applies
    if it is complete. With neither, every trip is accepted. A bound of 0 counts as set.
    """

    start_date: date | None = None
    end_date: date | None = None
    longitude_min: float | None = None
    longitude_max: float | None = None
    latitude_min: float | None = None
    latitude_max: float | None = None

    def apply(self, trips: DataFrame) -> DataFrame:
        """Return the matching `trips`. Dates are compared with `wall_clock`, not with UTC."""
        date_range = DateRange(self.start_date, self.end_date)
        box = Box(
            self.longitude_min, self.longitude_max, self.latitude_min, self.latitude_max
        )
        has_dates = _is_complete("date", date_range)
        has_box = _is_complete("box", box)
        if has_dates:
            return trips.filter(date_range.contains("wall_clock"))
        return trips.filter(box.contains(PICKUP)) if has_box else trips


def _is_complete(name: str, bounds: DateRange | Box) -> bool:
    num_missing = bounds.count(None)
    if 0 < num_missing < len(bounds):
        log.warning("Ignoring the incomplete %s filter %s", name, bounds)
    return num_missing == 0


# Default settings for the daily job.
STANDARD_PERIOD = DateRange(date(2013, 6, 1), date(2015, 6, 1))
STANDARD_FILTER = TripFilter(*STANDARD_PERIOD, *CITY_BOUNDS)

# The 730 days that the standard filter fully covers.
STANDARD_HISTORY = DateRange(date(2013, 6, 1), date(2015, 5, 31))


def filter_city_pickups(trips: DataFrame) -> DataFrame:
    """Return the trips that start in the city."""
    return trips.filter(CITY_BOUNDS.contains(PICKUP))


def filter_city_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that start and end in the city."""
    return trips.filter(CITY_BOUNDS.contains(PICKUP) & CITY_BOUNDS.contains(DROPOFF))


def filter_priced_city_trips(trips: DataFrame) -> DataFrame:
    """Return the trips within the city that have a plausible fare."""
    return filter_city_trips(trips).filter(col("fare_amount").between(*PLAUSIBLE_FARE))
