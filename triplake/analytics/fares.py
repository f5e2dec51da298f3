"""Fare analytics by month, tariff, distance and route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    isnotnull,
    max_by,
    stddev_samp,
    to_date,
    try_divide,
    when,
    year,
)

from triplake.functions.geo import ROUTE_COLUMNS, distance_km, route_cells
from triplake.functions.times import month_start
from triplake.functions.values import is_finite, is_positive
from triplake.operators.filters import filter_city_trips, filter_priced_city_trips
from triplake.operators.lookups import join_lookup
from triplake.operators.ordering import exact_percentiles, with_next_time
from triplake.operators.range_joins import join_periods
from triplake.operators.summaries import trip_count
from triplake.operators.trips import drop_null_pickup
from triplake.sources.tables import read_table

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
DISTANCE_BANDS_KM = (0, 1, 2, 5, 10, 20)


def fare_percentiles_by_month(trips: DataFrame) -> DataFrame:
    """Compute exact percentiles of positive fares for each month."""
    fares = (
        drop_null_pickup(trips)
        .filter(is_positive("fare_amount"))
        .withColumn("month_start", month_start("pickup_datetime"))
    )
    monthly_percentiles = exact_percentiles(
        fares, ["month_start"], "fare_amount", PERCENTILES
    )
    return monthly_percentiles.withColumnRenamed("group_size", "trips")


def check_against_tariffs(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Compare charged and expected fares of city trips for each valid tariff.

    A tariff is effective until the next one starts; ties on start time resolve to the highest
    `tariff_id`. A trip is `overcharged` if its fare is more than twice the expected fare.
    """
    valid_tariffs = tariffs.filter(
        isnotnull("valid_from") & is_finite("base_fare") & is_finite("per_km")
    )
    deduplicated_tariffs = valid_tariffs.groupBy(
        col("valid_from").alias("starts_at")
    ).agg(
        *(
            max_by(name, "tariff_id").alias(name)
            for name in ("tariff_id", "base_fare", "per_km")
        )
    )
    paid_trips = drop_null_pickup(filter_city_trips(trips)).filter(
        is_positive("fare_amount")
    )
    expected_fare = col("base_fare") + col("per_km") * distance_km()
    tariff_totals = (
        join_periods(
            paid_trips,
            "pickup_datetime",
            with_next_time(deduplicated_tariffs, "starts_at", "ends_at"),
        )
        .withColumn("expected", expected_fare)
        .groupBy("tariff_id")
        .agg(
            trip_count(),
            F.sum("fare_amount").alias("charged_total"),
            F.sum("expected").alias("expected_total"),
            count_if(col("fare_amount") > 2 * col("expected")).alias("overcharged"),
        )
    )
    return (
        valid_tariffs.select("tariff_id")
        .join(tariff_totals, "tariff_id", "left")
        .na.fill(0)
    )


def fares_by_distance(trips: DataFrame) -> DataFrame:
    """Aggregate fare statistics for plausible city trips by year and distance band."""
    band = greatest(*(when(col("km") >= start, start) for start in DISTANCE_BANDS_KM))
    return (
        drop_null_pickup(filter_priced_city_trips(trips))
        .withColumn("km", distance_km())
        .groupBy(year(to_date("pickup_datetime")).alias("year"), band.alias("band_km"))
        .agg(
            trip_count(),
            avg("km").alias("average_km"),
            avg("fare_amount").alias("average_fare"),
            stddev_samp("fare_amount").alias("fare_stddev"),
            try_divide(F.sum("fare_amount"), F.sum("km")).alias("fare_per_km"),
        )
    )


def find_fare_outliers(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Return trips whose fare is over three times, or under a quarter of, their route's median.

    A route is a pair of 0.02-degree cells. Routes with fewer than `min_trips` trips are skipped.
    """
    fare = col("fare_amount")
    median = col("route_median")
    paid_trips = (
        filter_city_trips(trips)
        .filter(is_positive("fare_amount"))
        .select("key", "pickup_datetime", "fare_amount", *route_cells(50))
    )
    route_medians = (
        exact_percentiles(
            paid_trips, ROUTE_COLUMNS, "fare_amount", {"route_median": 0.5}
        )
        .withColumnRenamed("group_size", "route_trips")
        .filter(col("route_trips") >= min_trips)
    )
    with_median = join_lookup(paid_trips, route_medians, ROUTE_COLUMNS).drop(
        *ROUTE_COLUMNS
    )
    return with_median.filter((fare > 3 * median) | (fare < median / 4))


def monthly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact fare percentiles for each month in the lake."""
    return fare_percentiles_by_month(read_table(spark, data_dir, "lake_trips"))


def tariff_fare_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charged and expected fare totals for each tariff."""
    return check_against_tariffs(
        read_table(spark, data_dir, "lake_trips"),
        read_table(spark, data_dir, "fare_tariffs"),
    )


def fare_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's fare statistics by year and distance band."""
    return fares_by_distance(read_table(spark, data_dir, "lake_trips"))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips in the lake whose fare is an outlier for their route."""
    return find_fare_outliers(read_table(spark, data_dir, "lake_trips"))
