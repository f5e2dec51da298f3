"""Row-level transformations between the delivery and lake formats of a trip.

Except for `head`, all of them support both batch and streaming DataFrames and require no shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    dayofmonth,
    monotonically_increasing_id,
    month,
    row_number,
    spark_partition_id,
    struct,
    to_date,
    when,
    year,
)
from pyspark.sql.types import DoubleType

from triplake.functions.csv_text import HEADER, parse_csv_line, cells_to_trip
from triplake.functions.times import extract_datetime_text, parse_utc_time_millis
from triplake.functions.values import ColumnOrName, finite_or_null
from triplake.operators.columns import with_column_once
from triplake.schema import LAKE_COLUMNS, TRIP, TRIP_COLUMNS

_MERGE_GROUPS = 1024


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV `line_text`, adding its `kind` and the trip columns.

    The kind is `data`, `header`, `blank` or `malformed`. Only data lines have trip values.
    """
    line = col("line_text")
    kind = (
        when(col("trip").isNotNull(), "data")
        .when(line == HEADER, "header")
        .when(line == "", "blank")
        .otherwise("malformed")
    )
    tokenized = lines.withColumn("_cells", parse_csv_line("line_text"))
    parsed = with_column_once(tokenized, "trip", cells_to_trip("_cells"))
    return parsed.select(*lines.columns, kind.alias("kind"), "trip.*")


def filter_data_lines(classified: DataFrame) -> DataFrame:
    """Return the lines that `classify_lines` marked as `data`."""
    return classified.filter(col("kind") == "data").drop("kind", "line_text")


def fill_missing(trips: DataFrame) -> DataFrame:
    """Fill null and NaN with 0 ("0" in string columns). Downstream steps treat these as real values."""
    return trips.na.fill(0).na.fill("0")


def parse_pickup_time(trips: DataFrame) -> DataFrame:
    """Parse the `pickup_datetime` string into a UTC timestamp and add the `wall_clock` time.

    Filters use the wall-clock time, while the lake stores the UTC timestamp. Both are null if the
    string cannot be parsed.
    """
    extracted = with_column_once(
        trips, "_clock", extract_datetime_text("pickup_datetime")
    )
    timestamps = struct(
        col("_clock").try_cast("timestamp_ntz").alias("wall_clock"),
        parse_utc_time_millis("pickup_datetime", "_clock").alias("pickup_datetime"),
    )
    parsed = with_column_once(extracted, "_times", timestamps).drop(
        "_clock", "pickup_datetime"
    )
    return parsed.select("*", "_times.*").drop("_times")


def drop_null_pickup(trips: DataFrame) -> DataFrame:
    """Drop trips with a null pickup time."""
    return trips.filter(col("pickup_datetime").isNotNull())


def with_pickup_date(trips: DataFrame) -> DataFrame:
    """Add the pickup `date` column."""
    return trips.withColumn("date", to_date("pickup_datetime"))


def with_date_parts(trips: DataFrame) -> DataFrame:
    """Derive `year`, `month` and `day` from the pickup time, overwriting any existing values."""
    date = to_date("pickup_datetime")
    return trips.withColumns(
        {"year": year(date), "month": month(date), "day": dayofmonth(date)}
    )


def to_lake_rows(trips: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Project trips with a parsed pickup time to the lake schema, followed by any `extra_columns`."""
    return with_date_parts(trips).select(*LAKE_COLUMNS, *extra_columns)


def to_delivery_format(
    trips: DataFrame, format_time: Callable[[str], Column]
) -> DataFrame:
    """Format stored trips for delivery, applying `format_time` and nulling non-finite numbers."""
    doubles = {
        field.name: finite_or_null(field.name)
        for field in TRIP
        if field.dataType == DoubleType()
    }
    formatted = trips.withColumns(
        {**doubles, "pickup_datetime": format_time("pickup_datetime")}
    )
    return formatted.select(*TRIP_COLUMNS)


def head(df: DataFrame, count: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first `count` rows sorted by `order_by`, as a DataFrame has no inherent order.

    The scan stays fully parallel, and each partition emits only its local top N rows. These are
    first merged in a fixed number of groups, so the final merge does not grow with the input.
    """
    # The lower 33 bits of this ID are the row index within the partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    merge_group = spark_partition_id() % _MERGE_GROUPS
    ranked = df.sortWithinPartitions(*order_by).withColumn("_place", row_index)
    local_top_n = ranked.filter(col("_place") < count).withColumn("_group", merge_group)
    rank_in_group = row_number().over(Window.partitionBy("_group").orderBy(*order_by))
    merged = local_top_n.withColumn("_place", rank_in_group).filter(
        col("_place") <= count
    )
    return merged.drop("_place", "_group").orderBy(*order_by).limit(count)
