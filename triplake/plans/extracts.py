"""Trip extraction jobs: range scans, exports and working sets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.geo import CITY_BOUNDS, PICKUP, Box
from triplake.functions.times import delivery_spelling, month_start
from triplake.operators.filters import DateRange
from triplake.operators.sampling import stratified_sample
from triplake.operators.trips import (
    classify_lines,
    filter_data_lines,
    drop_null_pickup,
    head,
    to_delivery_format,
    to_lake_rows,
)
from triplake.schema import STORED_COLUMNS, TRIP_COLUMNS
from triplake.sources.deliveries import read_export, write_export
from triplake.sources.lake import read_lake, require_outside_lake
from triplake.sources.parquet import write_new_table
from triplake.sources.tables import read_table, table_path
from triplake.workspace import scratch_folder

WORKING_SET_TRIPS = 3_000


def scan_lake(
    spark: SparkSession, lake_path: str, date_range: DateRange, bounds: Box
) -> DataFrame:
    """Return stored trips picked up within `bounds` and `date_range`, whose endpoints are at midnight.

    Unlike in the ingest filter, both conditions must hold. Day partitions outside the range are
    pruned.
    """
    trips = read_lake(spark, lake_path, date_range)
    return to_lake_rows(
        trips.filter(date_range.contains("pickup_datetime") & bounds.contains(PICKUP))
    )


def export_lake(spark: SparkSession, lake_path: str, output_path: str) -> DataFrame:
    """Export the whole lake in the CSV delivery format and read the export back."""
    require_outside_lake(spark, lake_path, output_path)
    write_export(
        to_delivery_format(read_lake(spark, lake_path), delivery_spelling), output_path
    )
    return read_export(spark, output_path)


def export_first_trips(
    lines: DataFrame, output_path: str, count: int = WORKING_SET_TRIPS
) -> DataFrame:
    """Export the first `count` trips from numbered CSV `lines` and read the export back."""
    first_trips = head(
        filter_data_lines(classify_lines(lines)), count, ["file_name", "line_no"]
    )
    write_export(first_trips.select(*TRIP_COLUMNS), output_path)
    return read_export(lines.sparkSession, output_path)


def sample_working_set(
    spark: SparkSession,
    lake_path: str,
    output_path: str,
    fraction: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Write and return a random `fraction` of each month's trips, with the month's total trip count."""
    require_outside_lake(spark, lake_path, output_path)
    trips = drop_null_pickup(read_lake(spark, lake_path)).select(
        month_start("pickup_datetime").alias("month_start"), *STORED_COLUMNS
    )
    sampled = stratified_sample(
        trips, ["month_start"], fraction, seed, size_column="month_trips"
    )
    return write_new_table(
        sampled.select("month_start", "month_trips", *STORED_COLUMNS), output_path
    )


def lake_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips picked up within the city bounds from 2015-01-01 to the start of 2015-06-01."""
    date_range = DateRange(date(2015, 1, 1), date(2015, 6, 1))
    return scan_lake(spark, table_path(data_dir, "lake_trips"), date_range, CITY_BOUNDS)


def lake_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole lake to CSV and read it back."""
    return export_lake(
        spark, table_path(data_dir, "lake_trips"), scratch_folder(spark, "export")
    )


def working_set_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first 3,000 delivered trips to CSV and read them back."""
    lines = read_table(spark, data_dir, "trip_csv_lines")
    return export_first_trips(lines, scratch_folder(spark, "working-set"))


def stratified_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of trips, stratified by month."""
    lake_path = table_path(data_dir, "lake_trips")
    return sample_working_set(spark, lake_path, scratch_folder(spark, "working-set"))
