"""Approximate nearest neighbour search by inner product, using learned partitions.

A router trained on a bounded sample assigns each row to its most probable partition and routes
each query to its top few partitions. Candidates in those partitions are reranked by exact score.
The number of partitions to probe depends on the data, so it is calibrated against an exhaustive
search.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, xxhash64

from triplake.llm.batches import apply_kernel, lengths_to_offsets, expand_run_indices
from triplake.llm.router import Router, train_router
from triplake.llm.samples import hash_sample
from triplake.llm.tables import read_corpus
from triplake.llm.vectors import (
    MATCH_SCHEMA_PREFIX,
    VectorTable,
    as_matrix,
    count_blocks,
    search_block_pairs,
    hash_block_id,
    top_k_matches,
)
from triplake.workspace import materialize, release

log = logging.getLogger(__name__)

# Minimum number of sampled vectors per partition.
_SAMPLE_PER_PARTITION = 24
# Number of scores or router outputs held in memory per batch.
_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PartitionIndex:
    """A `table` of all vectors with their `partition`, plus the partition `sizes` and the `router`."""

    table: DataFrame
    sizes: Sequence[int]
    dimensions: int
    router: Broadcast


class Calibration(NamedTuple):
    """A number of `probes` and the `recall` it achieved against an exhaustive search."""

    probes: int
    recall: float


def build_index(
    df: DataFrame, max_partitions: int | None = None, sample_size: int = 12_288
) -> PartitionIndex:
    """Index all valid, non-zero vectors in `df` (see `VectorTable`).

    The router is trained on the distinct vectors in a hash sample of `sample_size` rows.
    `max_partitions` defaults to sqrt(row count) / 4; fewer are used if the sample is too small.
    """
    vectors = VectorTable(df, without_zero=True)
    sample_df = hash_sample(
        vectors.table, xxhash64("vec_id"), sample_size, vectors.count
    )
    sample = np.unique(
        as_matrix(sample_df.toArrow()["vector"], vectors.dimensions), axis=0
    )
    num_partitions = min(
        max_partitions or math.isqrt(vectors.count) // 4,
        len(sample) // _SAMPLE_PER_PARTITION,
    )
    model = train_router(sample, max(num_partitions, 1))
    router = df.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    partition = _apply_router(
        router, lambda logits: pa.array(logits.argmax(axis=1), pa.int32()), "int"
    )
    index_df = materialize(vectors.table.withColumn("partition", partition))
    release(vectors.table)
    return PartitionIndex(
        index_df,
        _count_partition_rows(index_df, len(model.bias)),
        vectors.dimensions,
        router,
    )


def find_nearest_neighbours(
    index: PartitionIndex,
    queries_df: DataFrame,
    k: int,
    probes: int | None = None,
    recall: float = 0.95,
    block_size: int = 16_384,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's `k` approximate neighbours.

    Only valid, non-zero query vectors are used (see `VectorTable`), and a query never matches its
    own id. If `probes` is omitted, it is calibrated to the minimum that reaches `recall`. A query
    probes additional partitions until they hold `k` other rows, so it gets fewer matches only if
    the index has no more. Ties are broken by smallest id. If either input is empty, so is the
    result. Partitions with many rows or queries are processed in blocks of about `block_size` on
    each side.
    """
    valid_df = VectorTable(queries_df, without_zero=True).table
    probes = probes or _calibrate(index, valid_df, k, recall).probes
    return _search(index, _with_probes(index, valid_df, k, probes), k, block_size).drop(
        "probe"
    )


def calibrate(
    index: PartitionIndex, queries_df: DataFrame, k: int, recall: float
) -> Calibration:
    """Find the minimum number of probes that reaches `recall` on a sample of 256 queries."""
    return _calibrate(
        index, VectorTable(queries_df, without_zero=True).table, k, recall
    )


def _calibrate(
    index: PartitionIndex,
    queries_df: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> Calibration:
    # Use a different hash from `build_index` to avoid evaluating on the router's training sample.
    num_partitions = len(index.sizes)
    sample_hash = xxhash64(lit("recall"), "vec_id")
    sample_df = _with_probes(
        index, hash_sample(queries_df, sample_hash, sample_size), k, num_partitions
    )
    ground_truth_df = _search(index, sample_df, k, 16_384)
    cumulative_hits = np.cumsum(
        _count_partition_rows(
            ground_truth_df.select(col("probe").alias("partition")), num_partitions
        )
    )
    release(sample_df)
    recalls = (
        cumulative_hits / cumulative_hits[-1]
        if cumulative_hits[-1]
        else np.ones(num_partitions)
    )
    probe_idx = int(np.argmax(recalls >= min(recall, 1)))
    log.info(
        "%d of %d partitions give a recall of %.3f",
        probe_idx + 1,
        num_partitions,
        recalls[probe_idx],
    )
    return Calibration(probe_idx + 1, float(recalls[probe_idx]))


def _count_partition_rows(df: DataFrame, num_partitions: int) -> list[int]:
    counts = dict(df.groupBy("partition").count().collect())
    return [counts.get(partition, 0) for partition in range(num_partitions)]


def _apply_router(
    router: Broadcast,
    select_partitions: Callable[[np.ndarray], pa.Array],
    return_type: str,
) -> Column:
    """Apply `select_partitions` to the router's logits for each `vector`."""
    dimensions, num_partitions = router.value[0].shape

    def route(vectors: pa.Array) -> pa.Array:
        return select_partitions(
            Router(*router.value).logits(as_matrix(vectors, dimensions))
        )

    slice_size = _SCORES_PER_BATCH * dimensions // max(num_partitions, dimensions)
    return apply_kernel(col("vector"), lambda: route, return_type, slice_size)


def _with_probes(
    index: PartitionIndex, queries_df: DataFrame, k: int, probes: int
) -> DataFrame:
    """Add a `probes` column listing the partitions to search for each query, most probable first."""
    sizes = np.array(index.sizes)

    def select_partitions(logits: np.ndarray) -> pa.Array:
        order = np.argsort(-logits, axis=1, kind="stable").astype(np.int32)
        rows_before = sizes[order].cumsum(axis=1) - sizes[order]
        probe_mask = (np.arange(len(sizes)) < probes) | (rows_before <= k)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(probe_mask.sum(axis=1)), order[probe_mask]
        )

    return materialize(
        queries_df.withColumn(
            "probes", _apply_router(index.router, select_partitions, "array<int>")
        )
    )


def _search(
    index: PartitionIndex, queries_df: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return ranked matches, each with the zero-based index of the `probe` that found it."""
    probes_df = queries_df.select(
        "vec_id", "vector", posexplode("probes").alias("probe", "partition")
    )
    num_row_blocks, num_query_blocks = (
        lit(np.array([count_blocks(size, block_size) for size in sizes]))[
            col("partition")
        ]
        for sizes in (index.sizes, _count_partition_rows(probes_df, len(index.sizes)))
    )
    dimensions = index.dimensions

    def search(candidates: pa.Table, query_block: pa.Table) -> pa.Table:
        return _rerank(candidates.sort_by("vec_id"), query_block, dimensions, k)

    index_df = index.table.withColumn("block", hash_block_id(num_row_blocks))
    schema = f"{MATCH_SCHEMA_PREFIX} double, probe int"
    return top_k_matches(
        search_block_pairs(
            index_df,
            probes_df,
            ["partition"],
            num_row_blocks,
            num_query_blocks,
            search,
            schema,
        ),
        k,
    )


def _rerank(
    candidates: pa.Table, query_block: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the top `k` candidates for each query. `candidates` must be sorted by id."""
    matrix = as_matrix(candidates["vector"], dimensions)
    # Only the first k copies of a vector can be in the top k, or k + 1 if one is the query itself.
    _, group_ids, counts = np.unique(
        matrix, axis=0, return_inverse=True, return_counts=True
    )
    eligible_idx = np.sort(
        np.argsort(group_ids.reshape(-1), kind="stable")[
            expand_run_indices(counts)[1] <= k
        ]
    )
    ids = candidates["vec_id"].to_numpy()[eligible_idx]
    matrix = matrix[eligible_idx]
    query_ids = query_block["vec_id"].to_numpy()
    queries = as_matrix(query_block["vector"], dimensions)

    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    batch_size = max(1, _SCORES_PER_BATCH // max(len(ids), 1))
    for start in range(0, len(queries) if len(ids) else 0, batch_size):
        non_self_mask = query_ids[start : start + batch_size, None] != ids
        query_idx, row_idx, scores = _select_top_k(
            queries[start : start + batch_size], matrix, non_self_mask, k
        )
        matches.append((query_idx + start, row_idx, scores))
    query_idx, row_idx, scores = map(np.concatenate, zip(*matches))
    columns = [
        query_ids[query_idx],
        ids[row_idx],
        scores,
        query_block["probe"].to_numpy()[query_idx],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "probe"])


def _select_top_k(
    queries: np.ndarray, matrix: np.ndarray, candidate_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and scores of each query's top `k` rows in `candidate_mask`.

    Rounding in a matrix product varies by position, which would give tied rows different scores.
    The product is therefore only used to shortlist candidates, with a margin for floating-point
    error, and their scores are recomputed in a fixed summation order.
    """
    approx_scores = np.where(candidate_mask, queries @ matrix.T, -np.inf)
    kth = max(len(matrix) - k, 0)
    error_bound = (
        4
        * np.finfo(float).eps
        * matrix.shape[1]
        * np.abs(queries)
        @ np.abs(matrix).max(axis=0)
    )
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - error_bound
    query_idx, row_idx = np.nonzero(
        candidate_mask & ~(approx_scores < threshold[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_values, row_values in zip(queries.T, matrix.T):
        scores += query_values[query_idx] * row_values[row_idx]
    top_idx = np.lexsort((row_idx, -scores, query_idx))[
        expand_run_indices(np.bincount(query_idx))[1] < k
    ]
    return query_idx[top_idx], row_idx[top_idx], scores[top_idx]


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of every 20th embedding."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"), k=20
    )
