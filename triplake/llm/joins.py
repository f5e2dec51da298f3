"""Join per-key results back to rows whose keys may be heavily skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from triplake.operators.salting import find_hot_keys, salted_join


def join_spread(df: DataFrame, per_key_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join on `join_key`, salting the hot keys of `df`. Reads `df` twice."""
    return salted_join(df, per_key_df, [join_key], find_hot_keys(df, [join_key]), [])


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a `row` struct alongside the helper `columns` to avoid name collisions."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)
