"""Hot key salting for skewed joins that adaptive query execution (AQE) cannot split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from triplake.operators.frequent import find_frequent_values

SALTS = 32

# Approximate fraction of rows at which a key is hot. This also bounds the number of hot keys.
_HOT_SHARE = 0.005


def row_salt(df: DataFrame) -> Column:
    """Return a salt that varies across partitions for duplicate rows but is stable on task retry."""
    return pmod(F.hash(spark_partition_id(), *df.columns), lit(SALTS))


def explode_salts(condition: Column) -> Column:
    """Replicate rows matching `condition` once per salt, and assign salt 0 to all other rows."""
    return explode(sequence(lit(0), when(condition, SALTS - 1).otherwise(0)))


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of the join key values that are frequent enough to need salting."""
    frequent = find_frequent_values(df, xxhash64(*on), _HOT_SHARE).filter(
        col("count") >= SALTS
    )
    return sorted(key for key, _ in frequent.collect())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_hot_keys: Sequence[int],
    right_hot_keys: Sequence[int],
) -> DataFrame:
    """Inner join two DataFrames, salting the hot keys of each side.

    Each row with a hot key gets one salt, and matching rows on the other side are replicated
    across all salts. The choice of hot keys does not affect the result.
    """
    salt_columns = []
    if left_hot_keys:
        left, right = _salt_hot_keys(
            left, right, xxhash64(*on).isin(*left_hot_keys), "_left_salt"
        )
        salt_columns.append("_left_salt")
    if right_hot_keys:
        right, left = _salt_hot_keys(
            right, left, xxhash64(*on).isin(*right_hot_keys), "_right_salt"
        )
        salt_columns.append("_right_salt")
    return left.join(right, [*on, *salt_columns]).drop(*salt_columns)


def _salt_hot_keys(
    skewed: DataFrame, other: DataFrame, is_hot: Column, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    salt = when(is_hot, row_salt(skewed)).otherwise(0)
    return skewed.withColumn(salt_column, salt), other.withColumn(
        salt_column, explode_salts(is_hot)
    )
