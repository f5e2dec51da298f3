"""Compaction, deduplication and schema conversion jobs that leave their source data unchanged."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    countDistinct,
    count_if,
    isnull,
    length,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
)

from triplake.functions.geo import PICKUP, encode_cell_id, grid_cell
from triplake.functions.times import nanos_to_millis
from triplake.functions.values import is_valid_key, total
from triplake.operators.columns import conform_to_schema, union_all_columns
from triplake.operators.lookups import join_lookup
from triplake.operators.summaries import trip_count
from triplake.operators.trips import drop_null_pickup, to_lake_rows, with_pickup_date
from triplake.schema import (
    DAY_PARTITION_COLUMNS,
    LAKE_COLUMNS,
    STORED_COLUMNS,
    STORED_TRIP,
    nanosecond_trip_schema,
)
from triplake.sources.footers import read_by_file_schema
from triplake.sources.lake import (
    ORIGIN_COLUMNS,
    get_extra_columns,
    partition_date,
    read_lake_with_origin,
    read_lake_all_columns,
    require_outside_lake,
)
from triplake.sources.parquet import create_empty_df, write_new_table
from triplake.sources.tables import table_path
from triplake.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
    staged,
)

# Leave headroom because rows in a large partition are not spread perfectly evenly across its files.
_TARGET_FILL_RATIO = 0.9


def describe_day_files(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return `trips`, `passengers`, `files` and `largest_file` (in rows) per day partition."""
    file_stats = (
        read_lake_with_origin(spark, lake_path)
        .groupBy(*DAY_PARTITION_COLUMNS, "file_name")
        .agg(trip_count(), F.sum("passenger_count").alias("passengers"))
    )
    return file_stats.groupBy(partition_date().alias("date")).agg(
        F.sum("trips").alias("trips"),
        total("passengers").alias("passengers"),
        count("*").alias("files"),
        F.max("trips").alias("largest_file"),
    )


def compact_lake(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    null_time_path: str,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Write a compacted copy of the lake, repartitioned by each trip's pickup date.

    Each file is sorted by pickup grid cell so that bounding-box scans can skip Parquet pages.
    All stored columns are preserved. Rows with a null pickup time are written to `null_time_path`.
    Neither output may already exist.

    Returns `describe_day_files` for the new lake, plus the number of `source_files` per day.
    Raises `RuntimeError` if any day's row count has changed.
    """
    for output_path in (target_path, null_time_path):
        require_outside_lake(spark, source_path, output_path)
    source_rows = read_lake_with_origin(spark, source_path, whole=True)
    # Nest extra columns in a struct to avoid name collisions with the columns added here.
    extra_struct = struct(*get_extra_columns(source_rows))
    rows = with_pickup_date(
        source_rows.select(
            *LAKE_COLUMNS, *ORIGIN_COLUMNS, extra_struct.alias("further")
        )
    )
    source_files = countDistinct("folder", "file_name").alias("source_files")
    source_stats, metrics = materialize_with_metrics(
        rows.groupBy("date").agg(trip_count(), source_files),
        trips=total("trips"),
        timeless=count_if(isnull("date")),
    )

    # Assign each day's rows to files round-robin by row index, so identical rows cannot cause skew.
    num_files = ceil(col("trips") / (rows_per_file * _TARGET_FILL_RATIO)).alias("files")
    with_file_counts = join_lookup(
        drop_null_pickup(rows), source_stats.select("date", num_files), ["date"]
    )
    file_index = pmod(F.hash("folder", "file_name") + col("row_index"), "files")
    num_partitions = max(
        math.ceil(metrics["trips"] / rows_per_file),
        spark.sparkContext.defaultParallelism,
    )
    sorted_rows = (
        to_lake_rows(with_file_counts, "further", file_index.alias("file"))
        .repartition(num_partitions, *DAY_PARTITION_COLUMNS, "file")
        .select(*LAKE_COLUMNS, "further.*")
        .sortWithinPartitions(
            *DAY_PARTITION_COLUMNS, encode_cell_id(*grid_cell(PICKUP, 10))
        )
    )
    sorted_rows.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        *DAY_PARTITION_COLUMNS
    ).parquet(target_path)
    null_time_rows = (
        rows.filter(isnull("pickup_datetime")) if metrics["timeless"] else rows.limit(0)
    )
    null_time_rows.select(*STORED_COLUMNS, "further.*").write.parquet(null_time_path)

    target_stats = materialize(describe_day_files(spark, target_path))
    null_time_output = with_pickup_date(
        spark.read.schema(STORED_TRIP).parquet(null_time_path)
    )
    written_counts = target_stats.select("date", "trips").union(
        null_time_output.groupBy("date").agg(trip_count())
    )
    _require_same_counts(source_stats, written_counts)
    return target_stats.join(
        source_stats.select("date", "source_files"), "date"
    ).select("date", "trips", "passengers", "source_files", "files", "largest_file")


def _require_same_counts(expected: DataFrame, actual: DataFrame) -> None:
    signed_counts = actual.select("date", "trips").union(
        expected.select("date", -col("trips"))
    )
    count_diffs = signed_counts.groupBy("date").agg(F.sum("trips").alias("surplus"))
    if mismatch := count_diffs.filter(col("surplus") != 0).first():
        raise RuntimeError(
            f"The row count of {mismatch.date} changed by {mismatch.surplus:+d}"
        )


def deduplicate_lake(
    spark: SparkSession, lake_path: str, target_path: str
) -> DataFrame:
    """Write and return the deduplicated lake, with each row's occurrence count in `copies`.

    Duplicates have a valid key and match on all trip columns. Rows without a valid key are never
    merged. `conflict` flags rows whose key still has multiple versions. These keys are found with
    an aggregation and a join, because a window would send all versions of a key to one task.

    Extra columns come from the duplicate whose extra values are longest when serialized as JSON.
    Existing columns named `copies` or `conflict` are replaced.
    """
    require_outside_lake(spark, lake_path, target_path)
    trips = read_lake_all_columns(spark, lake_path).drop(
        *DAY_PARTITION_COLUMNS, "copies", "conflict"
    )
    keyless_trips = trips.filter(~is_valid_key()).withColumn("copies", lit(1))
    deduplicated = _merge_duplicates(trips.filter(is_valid_key()))
    with staged(deduplicated) as staging_path:
        versions = spark.read.schema(deduplicated.schema).parquet(staging_path)
        conflict_flags = versions.groupBy("key").agg((count("*") > 1).alias("conflict"))
        flagged_versions = join_lookup(
            versions, conflict_flags.filter("conflict"), ["key"], "left"
        )
        rows = flagged_versions.unionByName(keyless_trips, allowMissingColumns=True)
        return write_new_table(rows.na.fill({"conflict": False}), target_path)


def _merge_duplicates(trips: DataFrame) -> DataFrame:
    grouped = trips.groupBy(*STORED_COLUMNS)
    copy_count = count("*").alias("copies")
    if not (extra_columns := get_extra_columns(trips)):
        return grouped.agg(copy_count)
    extra_json = to_json(struct(*extra_columns))
    longest_extras = max_by(
        struct(*extra_columns), struct(length(extra_json), extra_json)
    ).alias("further")
    return grouped.agg(copy_count, longest_extras).select(
        *STORED_COLUMNS, "further.*", "copies"
    )


def convert_nanosecond_file(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    time_column: str = "pickup_nanos",
) -> DataFrame:
    """Write and return the trips at `source_path` with a millisecond timestamp as the last column.

    `time_column` may be a plain BIGINT or a Parquet nanosecond timestamp, which Spark can only
    read as BIGINT.
    """
    trips = spark.read.schema(nanosecond_trip_schema(time_column)).parquet(source_path)
    converted = trips.withColumn("pickup_datetime", nanos_to_millis(time_column))
    return write_new_table(converted.select(*STORED_COLUMNS), target_path)


def repair_mixed_types(
    spark: SparkSession, source_path: str, target_path: str
) -> DataFrame:
    """Rewrite Parquet files with conflicting column types to one schema and return the result.

    Spark cannot read a column that is BIGINT in one file and DOUBLE in another, so files are
    grouped by footer schema, and each group is read with its own schema and then cast.
    Extra columns are preserved. Files that contain no trips are skipped with a warning.
    """
    require_outside_lake(spark, source_path, target_path)
    schema_groups = read_by_file_schema(spark, source_path, STORED_COLUMNS)
    conformed_tables = (
        conform_to_schema(table, STORED_TRIP) for table in schema_groups.tables
    )
    trips = union_all_columns([create_empty_df(spark, STORED_TRIP), *conformed_tables])
    return write_new_table(
        trips.select(*STORED_COLUMNS, *get_extra_columns(trips)), target_path
    )


def lake_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the lake and return statistics for each day partition."""
    work_dir = scratch_folder(spark, "compaction")
    source_path = table_path(data_dir, "lake_trips")
    return compact_lake(spark, source_path, f"{work_dir}/lake", f"{work_dir}/timeless")


def lake_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the lake."""
    lake_path = table_path(data_dir, "lake_trips")
    deduplicated = deduplicate_lake(
        spark, lake_path, scratch_folder(spark, "deduplicated")
    )
    return deduplicated.select(*STORED_COLUMNS, "copies", "conflict")


def archive_to_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the legacy nanosecond archive with millisecond timestamps."""
    archive_path = table_path(data_dir, "archive_trips")
    return convert_nanosecond_file(
        spark, archive_path, scratch_folder(spark, "archive")
    )
