"""Full and incremental aggregation of the lake into the daily passenger summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    greatest,
    least,
    size,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DateType, DoubleType, LongType, StringType

from triplake.functions.times import month_start
from triplake.operators.filters import STANDARD_FILTER
from triplake.operators.messages import select_trip_schema, valid_trips
from triplake.operators.summaries import (
    daily_summary,
    partial_mean_aggregates,
    trip_count,
)
from triplake.schema import build_schema
from triplake.sources.lake import read_lake, require_outside_lake
from triplake.sources.parquet import overwrite_table
from triplake.sources.partitioned import KeyedTable, upsert_by_keys
from triplake.sources.tables import read_table, table_path
from triplake.workspace import scratch_folder

# Means cannot be merged, so each date also stores the sum and count of its non-null passenger counts.
RUNNING_SUMMARY_SCHEMA = build_schema(
    date=DateType(),
    average_value=DoubleType(),
    max_value=LongType(),
    min_value=LongType(),
    trips=LongType(),
    known_counts=LongType(),
    passengers=DoubleType(),
    deliveries=ArrayType(StringType()),
)


def consolidate(spark: SparkSession, lake_path: str, summary_path: str) -> DataFrame:
    """Recompute and return the daily summary of the whole lake, overwriting `summary_path`."""
    require_outside_lake(spark, lake_path, summary_path)
    return overwrite_table(daily_summary(read_lake(spark, lake_path)), summary_path)


def merge_into_summary(
    trips: DataFrame, summary_path: str, delivery_id: str
) -> DataFrame:
    """Merge `trips` into the running summary without reading the lake, and return the result.

    The merge is idempotent: each date records the deliveries already applied, so a `delivery_id`
    is counted only once, even when retried after an interrupted attempt.
    """
    table = KeyedTable(
        trips.sparkSession,
        summary_path,
        RUNNING_SUMMARY_SCHEMA,
        upsert_by_keys("date"),
        month=month_start("date"),
    )
    table.recover()
    incoming = daily_summary(trips, trip_count(), *partial_mean_aggregates())
    joined = incoming.alias("new").join(table.read().alias("old"), "date", "left")
    applied_deliveries = coalesce("old.deliveries", array())

    def merge_totals(name: str) -> Column:
        return zeroifnull(f"old.{name}") + zeroifnull(f"new.{name}")

    changes = joined.filter(~array_contains(applied_deliveries, delivery_id)).select(
        "date",
        try_divide(merge_totals("passengers"), merge_totals("known_counts")).alias(
            "average_value"
        ),
        greatest("old.max_value", "new.max_value").alias("max_value"),
        least("old.min_value", "new.min_value").alias("min_value"),
        *(
            merge_totals(name).alias(name)
            for name in ("trips", "known_counts", "passengers")
        ),
        array_append(applied_deliveries, delivery_id).alias("deliveries"),
    )
    table.upsert(changes)
    return table.read()


def batch_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily passenger summary of the whole lake."""
    return consolidate(
        spark, table_path(data_dir, "lake_trips"), scratch_folder(spark, "summary")
    )


def summary_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's accepted trips into the lake's summary and label each date's change type."""
    summary_path = scratch_folder(spark, "summary")
    merge_into_summary(read_table(spark, data_dir, "lake_trips"), summary_path, "lake")
    incoming_trips = valid_trips(
        read_table(spark, data_dir, "trip_messages"),
        select_trip_schema("passenger_count"),
    )
    summary = merge_into_summary(
        STANDARD_FILTER.apply(incoming_trips), summary_path, "topic"
    )
    change_type = (
        when(~array_contains("deliveries", "topic"), "untouched")
        .when(size("deliveries") == 1, "inserted")
        .otherwise("updated")
    )
    return summary.withColumn("change", change_type).drop(
        "known_counts", "passengers", "deliveries"
    )
