"""Exact top-k search by integer inner product, using a bit-sliced index.

Each block of rows is stored as bitmaps, one per bit of each quantised dimension. Shift-and-add
over those slices produces the bit slices of all scores in the block, 64 rows per machine word
(Rinfret, O'Neil and O'Neil, 2001). The top rows are then selected by scanning from the most
significant slice down, and only their scores are decoded to integers.

In this module, a bit-sliced integer is an array of 64-bit words whose first axis is the bit
position, least significant first.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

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

# Number of words per slice to add in one batch, across all dimensions and queries.
_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index with one `table` row per `block`: `ids`, per-dimension minimums (`least`), `slices`."""

    table: DataFrame
    blocks: int
    scale: float


def build_index(
    df: DataFrame, scale: float = 256, block_size: int = 8192
) -> BitSlicedIndex:
    """Index the valid vectors in `df` (see `VectorTable`), quantised as floor(`scale` * x).

    A component too large for a BIGINT raises an error instead of producing a wrong ranking.
    """
    vectors = VectorTable(df)
    num_blocks = count_blocks(vectors.count, block_size)
    dimensions = vectors.dimensions

    def encode_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        values = _quantise(block["vector"], dimensions, scale)
        min_values = values.min(axis=0)
        deltas = (values - min_values).T
        slices = [
            _pack_bits(deltas >> bit & 1)
            for bit in range(int(deltas.max() | 1).bit_length())
        ]
        return pa.table(
            {
                "block": block["block"][:1],
                "ids": [block["vec_id"].to_numpy()],
                "least": [min_values],
                "slices": [np.stack(slices).tobytes()],
            }
        )

    grouped = vectors.table.withColumn("block", hash_block_id(lit(num_blocks))).groupBy(
        "block"
    )
    schema = "block int, ids array<long>, least array<long>, slices binary"
    index_df = materialize(grouped.applyInArrow(encode_block, schema))
    release(vectors.table)
    return BitSlicedIndex(index_df, num_blocks, scale)


def top_k(
    index: BitSlicedIndex, queries_df: DataFrame, k: int, block_size: int = 1024
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the top `k` matches of each valid query.

    A query never matches its own id. Ties are broken by smallest id. If there are fewer than `k`
    candidates, all are returned; if either input is empty, so is the result. Each task holds one
    block from each side and emits at most `k` rows per query, regardless of ties. Intermediate sums
    never overflow, but a selected score outside the BIGINT range raises an error.
    """
    queries = VectorTable(queries_df)
    scale = index.scale

    def search(index_blocks: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = [np.zeros((3, 0), np.int64)]
        for block in index_blocks.to_pylist():
            matches.extend(_search_block(block, query_block, scale, k))
        return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])

    block_counts = lit(index.blocks), lit(count_blocks(queries.count, block_size))
    return top_k_matches(
        search_block_pairs(
            index.table,
            queries.table,
            [],
            *block_counts,
            search,
            f"{MATCH_SCHEMA_PREFIX} long",
        ),
        k,
    )


def _search_block(
    block: dict, query_block: pa.Table, scale: float, k: int
) -> Iterator[np.ndarray]:
    """Yield the query ids, row ids and scores of a block's top matches, per batch of queries."""
    ids = np.array(block["ids"])
    min_values = np.array(block["least"])
    slices = np.frombuffer(block["slices"], np.uint64).reshape(
        -1, len(min_values), -(-len(ids) // 64)
    )
    for batch in query_block.combine_chunks().to_batches(
        max(1, _WORDS_PER_BATCH // slices[0].size)
    ):
        query_ids = batch["vec_id"].to_numpy()
        weights = _quantise(batch["vector"], len(min_values), scale)
        sums = _weighted_sums(slices, weights)
        query_idx, row_idx = _select_top_k(
            sums, _pack_bits(ids != query_ids[:, None]), k
        )
        offsets = min_values.astype(object) + (weights < 0).astype(object) * (
            2 ** len(slices) - 1
        )
        scores = (
            _decode_sums(sums, query_idx, row_idx)
            + (weights * offsets).sum(axis=1)[query_idx]
        )
        yield np.stack([query_ids[query_idx], ids[row_idx], scores.astype(np.int64)])


def _quantise(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, scale: float
) -> np.ndarray:
    values = np.floor(scale * as_matrix(vectors, dimensions))
    if np.abs(values).max(initial=0) >= 2**62:
        raise OverflowError(
            f"At the scale {scale}, some components do not fit a BIGINT"
        )
    return values.astype(np.int64)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced integers with a ripple-carry adder."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = np.uint64(0)
    for bit, left_slice in enumerate(left):
        right_slice = right[bit] if bit < len(right) else np.uint64(0)
        half_sum = left_slice ^ right_slice
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry = left_slice & right_slice | half_sum & carry
    total[-1] = carry
    return total if carry.any() else total[:-1]


def _weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute bit-sliced scores of shape (bit, query, word), up to a constant offset per query.

    A negative weight uses the complement of its dimension, so all addends are non-negative.
    """
    dimensions = slices.shape[1]
    terms = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    term_idx = np.arange(dimensions) + dimensions * (weights < 0)
    zero_idx = 2 * dimensions
    total = zero = np.zeros((1, len(weights), slices.shape[2]), np.uint64)
    for bit in reversed(range(int(np.abs(weights).max(initial=0)).bit_length())):
        selected_idx = np.sort(
            np.where(np.abs(weights) >> bit & 1, term_idx, zero_idx), axis=1
        ).T
        addends = terms.take(
            selected_idx[(selected_idx != zero_idx).any(axis=1)], axis=1
        )
        total = np.concatenate([zero, total])
        while count := addends.shape[1]:
            if count % 2:
                total = _add(total, addends[:, -1])
            addends = _add(
                addends[:, : count // 2], addends[:, count // 2 : count // 2 * 2]
            )
    return total


def _select_top_k(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the `k` largest `sums` among each query's `candidates`."""
    selected, tied = np.zeros_like(candidates), candidates
    for bit_slice in sums[::-1]:
        tentative = selected | tied & bit_slice
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    # Tied rows match in every bit. Rows are sorted by id, so taking the first picks the smallest ids.
    selected, tied = (
        np.unpackbits(bitmap.view(np.uint8), axis=1, bitorder="little").view(bool)
        for bitmap in (selected, tied)
    )
    remaining = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining)
    )


def _decode_sums(
    sums: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the selected bit-sliced sums to arbitrary-precision integers."""
    bits = sums[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
    return (bits.astype(object) << np.arange(len(bits), dtype=object)[:, None]).sum(
        axis=0
    )


def embedding_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th embedding, after quantising to 1/256."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    return top_k(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 50 = 0"), k=5
    )
