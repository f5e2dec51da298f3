"""Shared vector search helpers: input preparation, block partitioning and top-k ranking."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from triplake.functions.values import is_finite_sql
from triplake.workspace import materialize_with_metrics

MATCH_SCHEMA_PREFIX = "query_id long, vec_id long, score"


class VectorTable:
    """Valid `vec_id` and `embedding` rows, materialized as a `table` of `vec_id` and `vector`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Ids are
    deduplicated by keeping the maximum vector. Other columns are ignored. `dimensions` is the
    maximum vector length; searches zero-pad shorter vectors.
    """

    def __init__(self, rows: DataFrame, without_zero: bool = False):
        # Keep single precision until a task needs the values, which halves the shuffle size.
        dtype = (
            "float" if dict(rows.dtypes)["embedding"] == "array<float>" else "double"
        )
        rows = rows.selectExpr(
            "bigint(vec_id)", f"cast(embedding AS array<{dtype}>) AS vector"
        )
        rows = rows.filter(
            f"vec_id IS NOT NULL AND forall(vector, x -> {is_finite_sql('x')})"
        )
        if without_zero:
            rows = rows.filter("exists(vector, x -> x <> 0)")
        self.table, metrics = materialize_with_metrics(
            rows.groupBy("vec_id").agg(F.max("vector").alias("vector")),
            count=count("*"),
            dimensions=F.max(size("vector")),
        )
        self.count = metrics["count"]
        self.dimensions = metrics["dimensions"] or 1


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to `dimensions`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def count_blocks(num_rows: int, block_size: int) -> int:
    """Return the number of blocks of about `block_size` needed for `num_rows`, at least one."""
    return max(1, math.ceil(num_rows / block_size))


def hash_block_id(num_blocks: Column) -> Column:
    """Hash `vec_id` into one of `num_blocks` blocks, so identical vectors do not cause skew."""
    return pmod(xxhash64("vec_id"), num_blocks).cast("int")


def search_block_pairs(
    indexed: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    num_index_blocks: Column,
    num_query_blocks: Column,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `search` to every pair of an `indexed` block and a query block with equal `keys`."""

    def explode_block_ids(num_blocks: Column) -> Column:
        return explode(sequence(lit(0), num_blocks.cast("int") - 1))

    group_keys = [*keys, "block", "query_block"]
    left = indexed.withColumn("query_block", explode_block_ids(num_query_blocks))
    right = queries.withColumn("block", explode_block_ids(num_index_blocks))
    right = right.withColumn("query_block", hash_block_id(num_query_blocks))
    return (
        left.groupBy(*group_keys)
        .cogroup(right.groupBy(*group_keys))
        .applyInArrow(search, schema)
    )


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` matches by score with their `rank`; lower `vec_id` wins ties."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), *matches.columns[1:])
    return ranked.filter(col("rank") <= k)
