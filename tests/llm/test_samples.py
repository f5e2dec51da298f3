"""Tests that hash sampling selects the rows with the smallest hash values."""

import pytest
from pyspark.sql.functions import xxhash64

from tests.support import values
from triplake.llm.samples import hash_sample


@pytest.mark.parametrize("count", [0, 5, 100_000])
def test_hash_cutoff_does_not_change_sample(spark, count):
    df = spark.range(count)
    hash_col = xxhash64("id")
    assert values(hash_sample(df, hash_col, 20), "id") == values(
        df.orderBy(hash_col).limit(20), "id"
    )
