"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def hash_sample(
    df: DataFrame, hash_col: Column, limit: int, row_count: int | None = None
) -> DataFrame:
    """Return at most `limit` rows with the smallest values of the 64-bit hash `hash_col`.

    Each task pre-filters on a hash cutoff derived from `row_count`, the total size of `df`. Only
    about twice `limit` rows then reach the final merge, regardless of the number of tasks.
    """
    row_count = df.count() if row_count is None else row_count
    cutoff = min(2**64 * (2 * limit + 100) // max(row_count, 1) - 2**63, 2**63 - 1)
    return df.filter(hash_col <= lit(cutoff)).orderBy(hash_col).limit(limit)
