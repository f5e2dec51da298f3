"""Trip aggregations by day, month, year and hour of the week."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnull,
    lag,
    lit,
    percentile,
    trunc,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from triplake.functions.geo import CITY_TIME_ZONE
from triplake.functions.times import local_hour_of_week, month_start, format_period
from triplake.functions.values import finite_or_null, is_valid_key, total
from triplake.operators.filters import STANDARD_PERIOD, DateRange
from triplake.operators.summaries import (
    daily_summary,
    filter_dated_trips,
    partial_mean_aggregates,
    trip_count,
)
from triplake.operators.trips import drop_null_pickup
from triplake.sources.tables import read_table
from triplake.workspace import materialize

_PARTY_SIZES = range(1, 7)
_DAYS_IN_52_WEEKS = 364
_BASELINE_WEEKS = 8


def roll_up_calendar(trips: DataFrame) -> DataFrame:
    """Roll up trips, exact distinct keys, passengers and fares by day, month, year and overall.

    Trips are pre-aggregated to one row per date, and every grain is derived from those rows.
    """
    fare_total = F.sum(finite_or_null("fare_amount")).alias("fare_total")
    daily_stats = daily_summary(
        trips, trip_count(), *partial_mean_aggregates(), fare_total
    )
    daily_partials = materialize(
        daily_stats.unionByName(_count_new_keys(trips), allowMissingColumns=True)
    )

    def aggregate_by_grain(grain: str) -> DataFrame:
        aggregates = (
            total("trips").alias("trips"),
            total(f"new_in_{grain}").alias("distinct_keys"),
            try_divide(F.sum("passengers"), F.sum("known_counts")).alias(
                "average_value"
            ),
            F.max("max_value").alias("max_value"),
            F.min("min_value").alias("min_value"),
            total("fare_total").alias("fare_total"),
        )
        label = lit(grain).alias("grain")
        if grain == "all":
            return daily_partials.agg(label, lit("all").alias("period"), *aggregates)
        return daily_partials.groupBy(
            label, format_period("date", grain).alias("period")
        ).agg(*aggregates)

    return reduce(
        DataFrame.union, map(aggregate_by_grain, ("day", "month", "year", "all"))
    )


def _count_new_keys(trips: DataFrame) -> DataFrame:
    """For each date, count first occurrences of valid keys within the day, month, year and overall.

    Unlike distinct counts, these are additive across days, which avoids shuffling the keys once
    per grain. Deduplication limits each key's window partition to one row per date.
    """
    key_dates = (
        filter_dated_trips(trips)
        .filter(is_valid_key())
        .select("key", "date")
        .distinct()
    )
    last_seen = lag("date").over(Window.partitionBy("key").orderBy("date"))

    def count_first_occurrences(period_start: Column) -> Column:
        return count_if(isnull("last_seen") | (col("last_seen") < period_start))

    return (
        key_dates.withColumn("last_seen", last_seen)
        .groupBy("date")
        .agg(
            count("*").alias("new_in_day"),
            count_first_occurrences(trunc("date", "month")).alias("new_in_month"),
            count_first_occurrences(trunc("date", "year")).alias("new_in_year"),
            count_if(isnull("last_seen")).alias("new_in_all"),
        )
    )


def profile_by_hour_of_week(
    trips: DataFrame, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Aggregate trips, party size and fare for all 168 local hours of the week (Monday = 1)."""
    hourly_stats = (
        drop_null_pickup(trips)
        .groupBy(local_hour_of_week("pickup_datetime", time_zone).alias("id"))
        .agg(
            trip_count(),
            avg("passenger_count").alias("average_passengers"),
            avg(finite_or_null("fare_amount")).alias("average_fare"),
        )
    )
    all_hours = trips.sparkSession.range(0, 7 * 24, 1, 1).join(
        hourly_stats, "id", "left"
    )
    share = try_divide("trips", F.sum("trips").over(Window.partitionBy()))
    return all_hours.select(
        (floor(col("id") / 24) + 1).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("hour"),
        zeroifnull("trips").alias("trips"),
        zeroifnull(share).alias("share"),
        "average_passengers",
        "average_fare",
    )


def build_daily_series(
    trips: DataFrame, period: DateRange, lookback_days: int = 0
) -> DataFrame:
    """Build a zero-filled daily series covering `period` and the preceding `lookback_days`.

    The row count depends only on the date range, so an unpartitioned window over it is safe.
    """
    date_range = DateRange(period.start - timedelta(days=lookback_days), period.end)
    daily_counts = (
        filter_dated_trips(trips.filter(date_range.covers_day_of("pickup_datetime")))
        .groupBy("date")
        .agg(trip_count(), *partial_mean_aggregates())
    )
    return (
        date_range.calendar(trips.sparkSession)
        .join(daily_counts, "date", "left")
        .na.fill(0)
    )


def compute_daily_trend(
    trips: DataFrame, period: DateRange = STANDARD_PERIOD
) -> DataFrame:
    """Return a gap-filled daily series with moving averages, running total and year-over-year ratio."""
    date_window = Window.orderBy("date")

    def trailing_sum(name: str, days: int) -> Column:
        return F.sum(name).over(date_window.rowsBetween(1 - days, 0))

    in_period = col("date") >= period.start
    avg_passengers = try_divide(
        trailing_sum("passengers", 28), trailing_sum("known_counts", 28)
    )
    return (
        build_daily_series(trips, period, _DAYS_IN_52_WEEKS)
        .select(
            "date",
            "trips",
            (trailing_sum("trips", 7) / 7).alias("trips_7d"),
            avg_passengers.alias("passengers_28d"),
            F.sum(when(in_period, col("trips")))
            .over(date_window)
            .alias("running_trips"),
            try_divide(
                "trips", lag("trips", _DAYS_IN_52_WEEKS).over(date_window)
            ).alias("year_ratio"),
        )
        .filter(in_period)
    )


def find_anomalous_days(
    trips: DataFrame, period: DateRange = STANDARD_PERIOD
) -> DataFrame:
    """Find dates whose trip count deviates from the same-weekday median of the prior eight weeks.

    The deviation must exceed both 50% of that baseline and three Poisson standard deviations.
    """
    weekday_window = Window.partitionBy(weekday("date")).orderBy("date")
    baseline_frame = weekday_window.rowsBetween(-_BASELINE_WEEKS, -1)
    baseline = col("baseline")
    deviation = col("trips") - baseline
    direction = when(deviation > 0, "high").otherwise("low")
    return (
        build_daily_series(trips, period, 7 * _BASELINE_WEEKS)
        .withColumn("baseline", percentile("trips", 0.5).over(baseline_frame))
        .filter(col("date") >= period.start)
        .filter(F.abs(deviation) > baseline / 2)
        .filter(deviation * deviation > 9 * greatest(baseline, lit(1)))
        .select("date", "trips", "baseline", direction.alias("direction"))
    )


def count_party_sizes(trips: DataFrame) -> DataFrame:
    """Count monthly trips by party size, with the solo share among parties of one to six."""
    party_size = col("passenger_count")
    monthly_counts = (
        drop_null_pickup(trips)
        .groupBy(month_start("pickup_datetime").alias("month_start"))
        .agg(
            trip_count(),
            *(
                count_if(party_size == size).alias(f"party_{size}")
                for size in _PARTY_SIZES
            ),
            count_if(zeroifnull(party_size) == 0).alias("party_unknown"),
            count_if(~party_size.between(0, max(_PARTY_SIZES))).alias("party_other"),
        )
    )
    in_range_count = sum(col(f"party_{size}") for size in _PARTY_SIZES)
    return monthly_counts.withColumn(
        "solo_share", try_divide("party_1", in_range_count)
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's totals at every calendar grain in a single table."""
    return roll_up_calendar(read_table(spark, data_dir, "lake_trips"))


def local_hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip statistics by weekday and hour in the city's time zone."""
    return profile_by_hour_of_week(read_table(spark, data_dir, "lake_trips"))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's daily trip trend over the standard period."""
    return compute_daily_trend(read_table(spark, data_dir, "lake_trips"))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days in the standard period with unusually high or low trip volume."""
    return find_anomalous_days(read_table(spark, data_dir, "lake_trips"))


def passenger_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly distribution of party sizes."""
    return count_party_sizes(read_table(spark, data_dir, "lake_trips"))
