"""Sketch-based approximations for queries whose exact result would shuffle the whole lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    split,
)

from triplake.functions.geo import CELL_COLUMNS, PICKUP, grid_cell
from triplake.functions.times import month_start, format_period
from triplake.functions.values import is_finite, is_positive, is_valid_key, total
from triplake.operators.filters import filter_city_pickups
from triplake.operators.frequent import find_frequent_values
from triplake.operators.key_filter import probe_key_filter, write_key_filter
from triplake.operators.messages import select_trip_schema, valid_trips
from triplake.operators.summaries import trip_count
from triplake.operators.trips import drop_null_pickup
from triplake.sources.parquet import write_new_table
from triplake.sources.tables import read_table
from triplake.workspace import scratch_folder

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers: 16 KB per month, and a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000


def sketch_keys_by_month(trips: DataFrame) -> DataFrame:
    """Count rows with a valid key and build a HyperLogLog `sketch` of the keys per pickup month."""
    return (
        drop_null_pickup(trips)
        .filter(is_valid_key())
        .groupBy(month_start("pickup_datetime").alias("month_start"))
        .agg(
            count("*").alias("stored_rows"),
            hll_sketch_agg("key", _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys per month, per year and overall by merging the monthly `sketches`."""
    aggregates = (
        total("stored_rows").alias("stored_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_trips"),
    )
    periods = array(
        format_period("month_start", "month"), format_period("month_start", "year")
    )
    by_period = (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*aggregates)
    )
    return by_period.union(sketches.agg(lit("all"), *aggregates))


def estimate_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate fare quantiles per 0.01-degree pickup cell. Each is a fare observed in that cell."""
    probabilities = list(FARE_QUANTILES.values())
    estimates = percentile_approx("fare_amount", probabilities, _QUANTILE_ACCURACY)
    cell_stats = (
        filter_city_pickups(trips)
        .filter(is_positive("fare_amount"))
        .groupBy(*grid_cell(PICKUP, 100))
        .agg(trip_count(), estimates.alias("fares"))
    )
    quantile_cols = (
        col("fares")[index].alias(name) for index, name in enumerate(FARE_QUANTILES)
    )
    return cell_stats.select(*CELL_COLUMNS, "trips", *quantile_cols)


def find_frequent_points(trips: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find the exact pickup coordinates with at least `min_support` of the trips, in one pass.

    Counts are approximate, and points with support as low as `min_support` / 2 may be included.
    """
    located_trips = trips.filter(
        is_finite(PICKUP.longitude) & is_finite(PICKUP.latitude)
    )
    # Adding 0.0 normalizes -0.0 to 0.0. Doubles round-trip through strings without loss.
    point = concat_ws(",", *((col(name) + 0.0).cast("string") for name in PICKUP))
    coordinates = (split("item", ",")[index].cast("double") for index in (0, 1))
    frequent_points = find_frequent_values(located_trips, point, min_support)
    return frequent_points.select(*coordinates, "count").toDF(*PICKUP, "approx_trips")


def check_key_membership(messages: DataFrame, filter_path: str) -> DataFrame:
    """For each valid message with a valid key, flag whether the stored filter may contain the key."""
    keyed_trips = valid_trips(messages, select_trip_schema("key")).filter(
        is_valid_key()
    )
    return probe_key_filter(
        keyed_trips.select("topic_offset", "key"), "key", filter_path, "maybe_stored"
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly key sketches and use them to estimate distinct trips in the lake."""
    sketches = sketch_keys_by_month(read_table(spark, data_dir, "lake_trips"))
    return estimate_distinct_trips(
        write_new_table(sketches, scratch_folder(spark, "key-sketches"))
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate fare quantiles for each pickup cell."""
    return estimate_fare_quantiles(read_table(spark, data_dir, "lake_trips"))


def approx_frequent_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent pickup points, e.g. stands, depots, stuck GPS receivers and zero-filled gaps."""
    return find_frequent_points(read_table(spark, data_dir, "lake_trips"))


def approx_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages whose trip key is probably already in the lake."""
    filter_path = scratch_folder(spark, "key-filter")
    write_key_filter(
        read_table(spark, data_dir, "lake_trips").filter(is_valid_key()),
        "key",
        filter_path,
    )
    return check_key_membership(
        read_table(spark, data_dir, "trip_messages"), filter_path
    )
