"""Passenger summary aggregations: mean, maximum and minimum passenger count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from triplake.operators.trips import drop_null_pickup, with_pickup_date


def trip_count() -> Column:
    """Return the row count of a group, aliased as `trips`."""
    return count("*").alias("trips")


def passenger_stats() -> tuple[Column, Column, Column]:
    """Return `average_value`, `max_value` and `min_value` of a group's non-null passenger counts."""
    return (
        avg("passenger_count").alias("average_value"),
        F.max("passenger_count").alias("max_value"),
        F.min("passenger_count").alias("min_value"),
    )


def partial_mean_aggregates() -> tuple[Column, Column]:
    """Return the count (`known_counts`) and sum (`passengers`) of non-null passenger counts.

    Unlike the mean derived from them, these partial aggregates are additive.
    """
    return (
        count("passenger_count").alias("known_counts"),
        F.sum(col("passenger_count").cast("double")).alias("passengers"),
    )


def filter_dated_trips(trips: DataFrame) -> DataFrame:
    """Drop trips with a null pickup time and add the pickup `date`."""
    return with_pickup_date(drop_null_pickup(trips))


def daily_summary(trips: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute passenger statistics and any `extra_aggregates` for each pickup date with trips."""
    return (
        filter_dated_trips(trips)
        .groupBy("date")
        .agg(*passenger_stats(), *extra_aggregates)
    )
