"""Month-over-month distribution drift for numeric trip columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, expr, lit, max_by, struct

from triplake.functions.geo import DROPOFF, PICKUP
from triplake.functions.times import month_start
from triplake.functions.values import is_finite
from triplake.operators.lookups import join_lookup
from triplake.operators.ordering import with_range_bands, with_position
from triplake.operators.trips import drop_null_pickup
from triplake.sources.tables import read_table

NUMERIC_COLUMNS = ("fare_amount", *PICKUP, *DROPOFF, "passenger_count")

_COMPARISON_KEYS = ["month_start", "column_name"]


def distribution_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive months' finite values.

    `drift` is the maximum difference between the two empirical CDFs, and `at_value` is the
    smallest value at which it occurs. The difference is an integer running sum over the distinct
    values, computed in range bands, so it is exact and no month is sorted in a single task.
    """
    # Adding zero normalizes -0.0 to 0.0.
    numeric_cols = (expr(f"double({name}) + 0D AS {name}") for name in NUMERIC_COLUMNS)
    with_month = drop_null_pickup(trips).select(
        month_start("pickup_datetime").alias("month"), *numeric_cols
    )
    unpivoted = with_month.unpivot(
        "month", list(NUMERIC_COLUMNS), "column_name", "value"
    )
    counts = (
        unpivoted.filter(is_finite("value"))
        .groupBy("month", "column_name", "value")
        .count()
    )
    paired_counts = (
        counts.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            add_months("month", "ahead").alias("month_start"), "column_name", "value"
        )
        .agg(
            expr("sum(count * (1 - ahead)) AS now"),
            expr("sum(count * ahead) AS before"),
        )
    )
    banded = with_range_bands(paired_counts, *_COMPARISON_KEYS, "value")

    sample_sizes = banded.groupBy(*_COMPARISON_KEYS).agg(
        F.sum("now").alias("month_values"), F.sum("before").alias("previous_values")
    )
    sample_sizes = sample_sizes.filter("month_values > 0 AND previous_values > 0")
    with_sizes = join_lookup(banded, sample_sizes, _COMPARISON_KEYS)
    increment = expr(
        "now::DECIMAL(15) * previous_values - before::DECIMAL(15) * month_values"
    )
    cumulative = with_position(
        with_sizes, _COMPARISON_KEYS, col("band"), ["value"], increment
    )
    scaled_diff = F.abs(col("position") + increment)
    scale = expr("double(month_values) * previous_values")
    return cumulative.groupBy(*sample_sizes.columns).agg(
        (F.max(scaled_diff).cast("double") / scale).alias("drift"),
        max_by("value", struct(scaled_diff, -col("value"))).alias("at_value"),
    )


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month drift of each numeric column in the lake."""
    return distribution_drift(read_table(spark, data_dir, "lake_trips"))
