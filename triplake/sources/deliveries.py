"""Readers and writers for trip CSV files: incoming deliveries and outgoing exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    min_by,
    monotonically_increasing_id,
)

from triplake.functions.csv_text import (
    CSV_OPTIONS,
    cells_to_json,
    split_cells,
    split_records,
)
from triplake.operators.columns import with_column_once
from triplake.operators.lookups import join_lookup
from triplake.operators.trips import classify_lines, filter_data_lines
from triplake.schema import TRIP


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path` as raw lines in a `line_text` column.

    A delivery has one trip per line, so large files can be split across tasks and an unclosed quote
    corrupts only its own line.
    """
    return spark.read.text(path).select(col("value").alias("line_text"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path` as `file_name`, `line_no` (1-based) and `line_text`.

    A first pass counts the lines in each file split. Lines are then numbered within their input
    partition, which avoids shuffling a file or reading it in a single task.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_name",
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    split_stats = lines.groupBy(*split_keys).agg(
        F.max("serial").alias("last"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    split_offsets = split_stats.select(
        *split_keys, (cumulative_lines - col("last")).alias("shift")
    )
    return join_lookup(lines, split_offsets, split_keys).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def read_lines_by_header(
    spark: SparkSession, path: str, quoted_breaks: bool = False
) -> DataFrame:
    """Return each line's `kind` and, for `data` lines, a JSON `payload` keyed by the file's header.

    The first line of each file is its header. With `quoted_breaks`, quoted fields may span multiple
    lines, but files can no longer be split across tasks.
    """
    if quoted_breaks:
        records = split_records(col("value")).alias("records")
        records_by_file = spark.read.text(path, wholetext=True).select(records)
        lines = records_by_file.selectExpr("records[0] AS header", "records")
        lines = lines.select("header", explode("records").alias("line_text"))
    else:
        lines = spark.read.text(path).selectExpr(
            "_metadata.file_path", "_metadata.file_block_start", "value AS line_text"
        )
        first_splits = lines.filter("file_block_start = 0")
        numbered = first_splits.withColumn("serial", monotonically_increasing_id())
        headers = numbered.groupBy("file_path").agg(
            min_by("line_text", "serial").alias("header")
        )
        lines = join_lookup(lines, headers, ["file_path"])

    tokenized = lines.withColumns(
        {"names": split_cells("header"), "cells": split_cells("line_text")}
    )
    kind_sql = """CASE
        WHEN line_text = '' THEN 'blank'
        WHEN line_text = header THEN 'header'
        WHEN payload IS NULL THEN 'malformed'
        ELSE 'data'
    END AS kind"""
    parsed = with_column_once(tokenized, "payload", cells_to_json("names", "cells"))
    return parsed.selectExpr(kind_sql, "payload")


def read_delivered_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read trips from the CSV files at `path`, skipping headers and other non-data lines."""
    return filter_data_lines(classify_lines(read_lines(spark, path)))


def write_export(trips: DataFrame, path: str) -> None:
    """Overwrite `path` with UTF-8 CSV files, each with a header and no index column."""
    trips.write.mode("overwrite").options(**CSV_OPTIONS).csv(
        path, header=True, lineSep="\n"
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read trips written by `write_export`. Unlike deliveries, exports allow multiline fields."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, schema=TRIP, header=True, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
