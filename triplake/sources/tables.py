"""Named tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from triplake import schema
from triplake.sources.lake import read_lake

TABLES = {
    "trip_csv_lines": schema.CSV_LINE,
    "trip_records": schema.TRIP,
    "trip_messages": schema.MESSAGE,
    "lake_trips": schema.LAKE_ROW_WITH_ORIGIN,
    "archive_trips": schema.nanosecond_trip_schema("pickup_nanos"),
    "archive_overlap": schema.nanosecond_trip_schema("pickup_nanos"),
    "erasure_requests": schema.ERASURE_REQUEST,
    "ingest_filters": schema.INGEST_FILTER,
    "service_zones": schema.SERVICE_ZONE,
    "city_events": schema.CITY_EVENT,
    "fare_tariffs": schema.FARE_TARIFF,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`. `lake_trips` is read as lake rows in any layout."""
    path = table_path(data_dir, name)
    if name == "lake_trips":
        return read_lake(spark, path)
    return spark.read.schema(TABLES[name]).parquet(path)
