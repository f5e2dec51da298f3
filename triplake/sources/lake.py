"""Readers and writers for the trip lake and its supported storage layouts.

* Hive-style day partitions, `year=2014/month=9/day=20`, are what this library writes. Every row is
  stored under its own date, so scans can use partition pruning.
* Non-Hive folders, `2014/9/20`, come from writers that store a whole batch under the date of its
  first row. The other rows may have any date, so these folders are never pruned.
* A flat lake is a single Parquet file or an unpartitioned folder of Parquet files.

One root may contain all three. Any other folder under it, such as a summary, is not lake data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    make_date,
    regexp_replace,
    split,
    substring_index,
)
from pyspark.sql.types import StructType

from triplake.functions.values import name_sql
from triplake.operators.columns import conform_to_schema, union_all_columns
from triplake.operators.filters import DateRange
from triplake.operators.trips import drop_null_pickup, to_lake_rows
from triplake.schema import (
    DAY_PARTITION_COLUMNS,
    LAKE_ROW_WITH_ORIGIN,
    LAKE_COLUMNS,
    LAKE_ROW,
    STORED_COLUMNS,
)
from triplake.sources import files
from triplake.sources.footers import read_by_file_schema, with_row_origin
from triplake.sources.parquet import require_source_outside_target
from triplake.sources.partitioned import BATCH_COLUMN, PartitionedTable

ORIGIN_COLUMNS = ("folder", "file_name", "row_index")

_NON_HIVE_DAY_GLOB = "[0-9]*/[0-9]*/[0-9]*"


def open_lake(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the day-partitioned table for the lake at `root`."""
    return PartitionedTable(spark, root, LAKE_ROW, DAY_PARTITION_COLUMNS)


def open_lake_for_update(spark: SparkSession, root: str) -> PartitionedTable:
    """Open the lake at `root` for an in-place update. All rows must be in day partitions."""
    if _has_non_hive_partitions(spark, root) or files.list_data_files(spark, root):
        raise ValueError(
            f"{root} has rows outside day partitions. Compact it into a new lake."
        )
    lake = open_lake(spark, root)
    lake.recover()
    return lake


def day_partition(day: date) -> str:
    """Return the relative partition path for `day`."""
    return f"year={day.year}/month={day.month}/day={day.day}"


def partition_date() -> Column:
    """Build a date from the partition columns. Filters on it allow partition pruning."""
    return make_date(*DAY_PARTITION_COLUMNS)


def append_to_lake(trips: DataFrame, root: str) -> None:
    """Append the `trips` that have a pickup time to the lake at `root`, partitioned by date."""
    open_lake(trips.sparkSession, root).append(to_lake_rows(drop_null_pickup(trips)))


def read_lake(
    spark: SparkSession, root: str, period: DateRange | None = None
) -> DataFrame:
    """Read the lake at `root`, optionally filtered to pickup dates within `period`."""
    scans = _scan_layouts(spark, root, whole=False, period=period)
    lake = union_all_columns([scan.selectExpr(*LAKE_COLUMNS) for scan in scans])
    return lake.filter(period.covers_day_of("pickup_datetime")) if period else lake


def read_lake_with_origin(
    spark: SparkSession, root: str, whole: bool = False
) -> DataFrame:
    """Read the lake with `ORIGIN_COLUMNS`: `folder` (like `2014/9/20`), `file_name`, `row_index`.

    A flat copy of a lake may store each row's original folder and file in these columns, in which
    case the stored values take precedence. With `whole`, extra columns from all files are included.
    """
    folder_parts = F.slice(split("_file", "/"), -4, 3)
    origin = {
        "folder": regexp_replace(array_join(folder_parts, "/"), "[a-z]+=", ""),
        "file_name": substring_index("_file", "/", -1),
        "row_index": col("_row"),
    }

    def with_origin(df: DataFrame) -> DataFrame:
        df = df if "_file" in df.columns else with_row_origin(df)
        stored_origin = {
            name: coalesce(name, origin[name]) for name in origin if name in df.columns
        }
        df = df.withColumns(origin | stored_origin).drop("_file", "_row")
        return df if whole else df.select(*LAKE_COLUMNS, *ORIGIN_COLUMNS)

    return union_all_columns(
        [with_origin(scan) for scan in _scan_layouts(spark, root, whole)]
    )


def read_lake_all_columns(spark: SparkSession, root: str) -> DataFrame:
    """Read the lake at `root`, including extra columns from all files."""
    return read_lake_with_origin(spark, root, whole=True).drop(*ORIGIN_COLUMNS)


def get_extra_columns(trips: DataFrame) -> list[str]:
    """Return the quoted names of the columns that are neither lake columns nor storage metadata."""
    reserved_columns = (*LAKE_COLUMNS, *ORIGIN_COLUMNS, BATCH_COLUMN, "_file", "_row")
    return [name_sql(name) for name in trips.drop(*reserved_columns).columns]


def _has_non_hive_partitions(spark: SparkSession, root: str) -> bool:
    return bool(files.glob(spark, f"{root}/[0-9]*/[0-9]*"))


def _scan_layouts(
    spark: SparkSession, root: str, whole: bool, period: DateRange | None = None
) -> list[DataFrame]:
    """Return scans for the layouts at `root`. Only Hive-style partitions are pruned to `period`."""
    scans = []
    partitioned_table = open_lake(spark, root)
    if partitioned_table.has_partitions():
        df = partitioned_table.read(whole=whole)
        scans.append(df.filter(partition_date().between(*period)) if period else df)
    if _has_non_hive_partitions(spark, root):
        # The writer of these folders inferred types per file and omitted missing columns.
        groups = read_by_file_schema(
            spark, f"{root}/{_NON_HIVE_DAY_GLOB}", STORED_COLUMNS
        )
        scans.extend(conform_to_schema(table, LAKE_ROW) for table in groups.tables)
    if flat_paths := files.list_data_files(spark, root) if scans else [root]:
        schema = LAKE_ROW_WITH_ORIGIN
        if whole and (scans or files.list_data_files(spark, root)):
            extra_df = spark.read.parquet(*flat_paths, mergeSchema=True).drop(
                *schema.names
            )
            schema = StructType([*schema, *extra_df.schema])
        scans.append(spark.read.schema(schema).parquet(*flat_paths))
    return scans


def require_outside_lake(spark: SparkSession, root: str, target: str) -> None:
    """Raise ValueError if `target` would overwrite the lake at `root` or be read as part of it."""
    require_source_outside_target(spark, root, target)
    relative_path = files.relative_to(spark, target, root)
    if relative_path and (
        relative_path[0].isdigit() or relative_path.startswith("year=")
    ):
        raise ValueError(f"{target} lies among the day folders of the lake {root}")
