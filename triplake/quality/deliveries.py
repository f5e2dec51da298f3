"""Data quality checks for delivered trips before they are published."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    to_date,
    when,
    zeroifnull,
)

from triplake.functions.geo import PICKUP
from triplake.functions.times import offset_minutes, wall_clock
from triplake.functions.values import is_missing
from triplake.operators.summaries import filter_dated_trips, trip_count
from triplake.operators.trips import classify_lines, parse_pickup_time, with_pickup_date
from triplake.schema import TRIP_COLUMNS
from triplake.sources.tables import read_table


def check_csv_files(lines: DataFrame) -> DataFrame:
    """Summarise numbered `lines` per file, counting each kind and data lines with quality issues."""
    kind = col("kind")
    is_data = kind == "data"
    has_null = reduce(or_, map(isnull, TRIP_COLUMNS))
    kinds = ("header", "blank", "data", "malformed")
    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            *(count_if(kind == name).alias(f"{name}_lines") for name in kinds),
            count_if(is_data & has_null).alias("lines_with_gaps"),
            count_if(is_data & wall_clock("pickup_datetime").isNull()).alias(
                "unreadable_times"
            ),
            F.min(when(kind == "malformed", col("line_no"))).alias("first_malformed"),
        )
    )


def compare_filter_and_stored_times(records: DataFrame) -> DataFrame:
    """Compare each record's wall-clock time, used for filtering, with its stored UTC time.

    `date_differs` flags trips that are filtered by one date but partitioned by another.
    """
    with_raw_time = records.withColumn("pickup_text", col("pickup_datetime"))
    return with_pickup_date(parse_pickup_time(with_raw_time)).select(
        "key",
        "pickup_text",
        "wall_clock",
        when(isnotnull("wall_clock"), offset_minutes("pickup_text")).alias(
            "offset_minutes"
        ),
        col("pickup_datetime").alias("stored_time"),
        "date",
        (to_date("wall_clock") != col("date")).alias("date_differs"),
    )


def measure_zero_fill(records: DataFrame) -> DataFrame:
    """Return daily missing-value counts and passenger statistics with and without zero-filling."""
    is_pickup_missing = is_missing(PICKUP.longitude) | is_missing(PICKUP.latitude)
    filled_passenger_count = zeroifnull("passenger_count")
    return (
        filter_dated_trips(parse_pickup_time(records))
        .groupBy("date")
        .agg(
            trip_count(),
            count_if(isnull("passenger_count")).alias("missing_counts"),
            count_if(is_missing("fare_amount")).alias("missing_fares"),
            count_if(is_pickup_missing).alias("missing_pickups"),
            avg(filled_passenger_count).alias("average_filled"),
            F.min(filled_passenger_count).alias("min_filled"),
            avg("passenger_count").alias("average_known"),
            F.min("passenger_count").alias("min_known"),
        )
    )


def csv_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each delivered CSV file conforms to the trip schema."""
    return check_csv_files(read_table(spark, data_dir, "trip_csv_lines"))


def pickup_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered pickup time as both wall-clock time and UTC."""
    return compare_filter_and_stored_times(read_table(spark, data_dir, "trip_records"))


def zero_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how zero-filling missing values affects the daily passenger summary."""
    return measure_zero_fill(read_table(spark, data_dir, "trip_records"))
