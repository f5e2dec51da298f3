"""Data quality checks for the stored trips and the lake's folder layout."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    countDistinct,
    count_if,
    datediff,
    dayofmonth,
    greatest,
    isnan,
    isnotnull,
    isnull,
    lit,
    month,
    posexplode,
    struct,
    to_date,
    when,
    year,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from triplake.functions.geo import DROPOFF, PICKUP, WORLD_BOUNDS, Point
from triplake.functions.times import (
    epoch_micros,
    floor_div,
    interval,
    timedelta_to_micros,
    seconds_between,
)
from triplake.functions.values import finite_or_null, is_valid_key, total
from triplake.operators.filters import PLAUSIBLE_FARE
from triplake.operators.ordering import with_next_time
from triplake.operators.summaries import trip_count
from triplake.operators.trips import drop_null_pickup, with_pickup_date
from triplake.schema import DAY_PARTITION_COLUMNS, STORED_COLUMNS, STORED_TRIP
from triplake.sources.lake import get_extra_columns, read_lake_with_origin
from triplake.sources.tables import read_table, table_path
from triplake.workspace import materialize, scratch_folder

VALID_PASSENGER_RANGE = (1, 6)


def _to_profile_value(field: StructField) -> Column:
    """Wrap a column in a common struct type so that one aggregation can profile all columns."""
    value = col(field.name)
    typed_values = {"number": lit(None).cast("double"), "whole": lit(None).cast("long")}
    typed_values["text"] = lit(None).cast("string")
    if field.dataType == StringType():
        typed_values["text"] = value
    elif field.dataType == DoubleType():
        typed_values["number"] = when(~isnan(value), value)
    elif field.dataType == LongType():
        typed_values.update(number=value.cast("double"), whole=value)
    else:
        typed_values["whole"] = epoch_micros(value)
    return struct(*(column.alias(name) for name, column in typed_values.items()))


def profile_columns(trips: DataFrame) -> DataFrame:
    """Profile each trip column: missing, zero and exact distinct counts, and finite range."""
    unpivoted = trips.select(posexplode(array(*map(_to_profile_value, STORED_TRIP))))
    value_counts = (
        unpivoted.select("pos", "col.*")
        .groupBy("pos", "number", "whole", "text")
        .count()
    )

    row_count = col("count")
    number = finite_or_null("number")
    is_missing = isnull("number") & isnull("whole") & isnull("text")
    is_zero = (col("number") == 0) | (col("text") == "0")
    profile = value_counts.groupBy("pos").agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(when(is_missing, row_count)).alias("missing"),
        F.sum(when(is_zero, row_count)).alias("zeros"),
        count_if(~is_missing).alias("distinct_values"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        (F.sum(number * row_count) / F.sum(when(number.isNotNull(), row_count))).alias(
            "mean_value"
        ),
    )
    column_names = trips.sparkSession.range(1).select(
        posexplode(lit(list(STORED_COLUMNS))).alias("pos", "column_name")
    )
    count_columns = ["total_rows", "missing", "zeros", "distinct_values"]
    return (
        column_names.join(profile, "pos", "left").drop("pos").na.fill(0, count_columns)
    )


def violated_rules() -> Column:
    """Return the comma-separated names of the validation rules that a trip violates."""

    def has_valid_coordinates(point: Point) -> Column:
        return (
            WORLD_BOUNDS.contains(point)
            & (col(point.longitude) != 0)
            & (col(point.latitude) != 0)
        )

    rules = {
        "time": isnotnull("pickup_datetime"),
        "pickup": has_valid_coordinates(PICKUP),
        "dropoff": has_valid_coordinates(DROPOFF),
        "fare": col("fare_amount").between(*PLAUSIBLE_FARE),
        "passengers": col("passenger_count").between(*VALID_PASSENGER_RANGE),
    }
    return concat_ws(
        ",", *(when(is_valid, None).otherwise(name) for name, is_valid in rules.items())
    )


def split_by_quality(trips: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the clean and quarantined `trips`, with violated rules listed in `broken`.

    Both are written in one pass to the `verdict=clean` and `verdict=quarantine` partitions of
    `target`, which must not exist. Extra columns are preserved unless named `broken` or `verdict`.
    """
    verdict = when(col("broken") == "", "clean").otherwise("quarantine")
    extra_columns = get_extra_columns(trips.drop("broken", "verdict"))
    validated = trips.select(
        *STORED_COLUMNS, *extra_columns, violated_rules().alias("broken")
    )
    validated = validated.withColumn("verdict", verdict)
    validated.write.partitionBy("verdict").parquet(target)

    stored = trips.sparkSession.read.schema(validated.schema).parquet(target)
    clean = stored.filter(col("verdict") == "clean").drop("broken", "verdict")
    return clean, stored.filter(col("verdict") == "quarantine").drop("verdict")


def audit_folders(lake: DataFrame) -> DataFrame:
    """Count files and mispartitioned rows per `folder`. `lake` must include its origin columns."""
    grouped = with_pickup_date(lake).groupBy(
        "folder", "file_name", "date", *DAY_PARTITION_COLUMNS
    )
    date_parts = (year("date"), month("date"), dayofmonth("date"))
    expected_folder = concat_ws("/", *date_parts)

    def count_trips_if(condition: Column) -> Column:
        return total(when(condition, col("trips")))

    has_time = isnotnull("date")
    return (
        grouped.agg(trip_count())
        .groupBy("folder")
        .agg(
            countDistinct("file_name").alias("files"),
            F.sum("trips").alias("trips"),
            count_trips_if(~has_time).alias("timeless"),
            count_trips_if(has_time & (col("folder") != expected_folder)).alias(
                "misfiled"
            ),
            count_trips_if(
                has_time & (concat_ws("/", *DAY_PARTITION_COLUMNS) != expected_folder)
            ).alias("wrong_parts"),
            countDistinct("date").alias("dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def find_outages(
    trips: DataFrame, min_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find gaps of at least `min_gap` between consecutive pickup times.

    Such a gap cannot fit within a time bucket of that length, so only the first and last pickup of
    each bucket are needed. This avoids sorting the trips.
    """
    bucket = floor_div(epoch_micros("pickup_datetime"), timedelta_to_micros(min_gap))
    bucket_bounds = (
        drop_null_pickup(trips)
        .groupBy(bucket.alias("slot"))
        .agg(
            F.min("pickup_datetime").alias("first"),
            F.max("pickup_datetime").alias("gap_start"),
        )
    )
    dates_between = datediff(to_date("gap_end"), to_date("gap_start")) - 1
    return (
        with_next_time(materialize(bucket_bounds), "first", "gap_end")
        .filter(col("gap_end") - col("gap_start") >= interval(min_gap))
        .select(
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
            greatest(dates_between, lit(0)).alias("empty_dates"),
        )
    )


def measure_duplicates(trips: DataFrame) -> DataFrame:
    """Return the daily row count and mean passenger count before and after deduplication.

    Rows are duplicates if they have a valid key and match on all trip columns.
    """
    versions = (
        drop_null_pickup(trips).groupBy(*STORED_COLUMNS).agg(count("*").alias("rows"))
    )
    weighted = versions.withColumn(
        "once", when(is_valid_key(), 1).otherwise(col("rows"))
    )

    def mean_passenger_count(weight_column: str) -> Column:
        total_weight = F.sum(when(isnotnull("passenger_count"), col(weight_column)))
        return (
            F.sum(col("passenger_count").cast("double") * col(weight_column))
            / total_weight
        )

    return (
        with_pickup_date(weighted)
        .groupBy("date")
        .agg(
            F.sum("rows").alias("stored_rows"),
            F.sum("once").alias("trips"),
            mean_passenger_count("rows").alias("average_stored"),
            mean_passenger_count("once").alias("average_once"),
        )
    )


def repeat_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates from republishing affect the daily passenger summary."""
    return measure_duplicates(read_table(spark, data_dir, "lake_trips"))


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every trip column in the lake."""
    return profile_columns(read_table(spark, data_dir, "lake_trips"))


def trip_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the stored trips that violate a validation rule."""
    lake = read_table(spark, data_dir, "lake_trips")
    _, quarantine = split_by_quality(lake, scratch_folder(spark, "quality"))
    return quarantine


def lake_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each lake folder for small files and mispartitioned trips."""
    return audit_folders(
        read_lake_with_origin(spark, table_path(data_dir, "lake_trips"))
    )


def pickup_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of two hours or more between stored pickups, which suggest data loss."""
    return find_outages(read_table(spark, data_dir, "lake_trips"))
