"""Readers and writers for plain Parquet tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplake.sources import files


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few `rows`, using Arrow so that scans need no Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given `schema`."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns)


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path` with `schema`, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, which must not exist, and read the table back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back. Write errors are propagated."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_source_outside_target(
    spark: SparkSession, source: str, target: str
) -> None:
    """Raise ValueError if overwriting `target` would delete the job's `source`."""
    if files.relative_to(spark, source, target) is not None:
        raise ValueError(f"Writing to {target} would overwrite the input {source}")
