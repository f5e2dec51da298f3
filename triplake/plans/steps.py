"""Run individual steps of the daily job against the tables in a data directory.

Use these to inspect intermediate results when debugging unexpected output.
"""

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.geo import CITY_BOUNDS, PICKUP
from triplake.functions.times import truncate_to_millis, parse_utc_time, wall_clock
from triplake.operators import messages, trips
from triplake.operators.filters import STANDARD_FILTER, STANDARD_PERIOD
from triplake.operators.summaries import daily_summary
from triplake.plans.extracts import WORKING_SET_TRIPS
from triplake.schema import TRIP_COLUMNS
from triplake.sources.deliveries import read_export, write_export
from triplake.sources.lake import append_to_lake, read_lake
from triplake.sources.tables import read_table
from triplake.workspace import scratch_folder


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unpartitioned archive file without transformations."""
    return read_table(spark, data_dir, "archive_trips")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered records with missing values zero-filled."""
    return trips.fill_missing(read_table(spark, data_dir, "trip_records"))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each delivered record as a JSON `payload` after filling missing values."""
    return messages.encode(fill_missing(spark, data_dir))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset and decoded trip fields of every message, including invalid ones."""
    decoded = messages.decode(read_table(spark, data_dir, "trip_messages"))
    return decoded.select("topic_offset", *TRIP_COLUMNS)


def parse_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's pickup time, ignoring the UTC offset as the date filter does."""
    records = read_table(spark, data_dir, "trip_records")
    wall_clock_time = wall_clock("pickup_datetime").alias("wall_clock")
    return records.select("key", "pickup_datetime", wall_clock_time)


def parse_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's pickup time and convert it to UTC using its offset."""
    records = read_table(spark, data_dir, "trip_records")
    return records.select(
        "key", "pickup_datetime", parse_utc_time("pickup_datetime").alias("utc_time")
    )


def timestamp_to_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's UTC pickup time before and after truncation to milliseconds."""
    utc_times = parse_instant(spark, data_dir)
    return utc_times.select(
        "key", "utc_time", truncate_to_millis("utc_time").alias("stored_time")
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose wall-clock pickup time is within the standard period."""
    records = read_table(spark, data_dir, "trip_records")
    return records.filter(STANDARD_PERIOD.contains(wall_clock("pickup_datetime")))


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose pickup location is within the city's bounding box."""
    return read_table(spark, data_dir, "trip_records").filter(
        CITY_BOUNDS.contains(PICKUP)
    )


def filter_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard filter, whose date range takes precedence over its bounding box."""
    records = read_table(spark, data_dir, "trip_records")
    with_wall_clock = records.withColumn("wall_clock", wall_clock("pickup_datetime"))
    return STANDARD_FILTER.apply(with_wall_clock).drop("wall_clock")


def lake_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project records to the lake schema. Unparseable times yield null timestamps and date parts."""
    return trips.to_lake_rows(
        trips.parse_pickup_time(read_table(spark, data_dir, "trip_records"))
    )


def lake_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records with a parseable pickup time to a new day-partitioned lake and read it back."""
    lake_path = scratch_folder(spark, "lake")
    append_to_lake(
        trips.parse_pickup_time(read_table(spark, data_dir, "trip_records")), lake_path
    )
    return read_lake(spark, lake_path)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day from each stored trip's pickup time."""
    lake = read_table(spark, data_dir, "lake_trips")
    return trips.with_date_parts(lake.select("key", "pickup_datetime"))


def drop_null_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trips with a non-null pickup time."""
    return trips.drop_null_pickup(read_table(spark, data_dir, "lake_trips"))


def pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date from each stored trip's pickup time."""
    lake = read_table(spark, data_dir, "lake_trips")
    return trips.with_pickup_date(lake.select("key", "pickup_datetime"))


def daily_passenger_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and minimum passenger count for each date in the lake."""
    return daily_summary(read_table(spark, data_dir, "lake_trips"))


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a working set of the first records by key, breaking ties on the other columns."""
    return trips.head(
        read_table(spark, data_dir, "trip_records"), WORKING_SET_TRIPS, TRIP_COLUMNS
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the delivered records to CSV with a header and read them back."""
    path = scratch_folder(spark, "export")
    write_export(read_table(spark, data_dir, "trip_records"), path)
    return read_export(spark, path)
