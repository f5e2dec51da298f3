"""Connect 64-bit fingerprints within a Hamming distance using pigeonring filtering.

The bits form a ring of `distance + 1` segments. If two fingerprints are within that distance, there
is a starting segment from which every chain of n consecutive segments stays within its proportional
budget of differing bits, n * distance / (distance + 1) (Qin and Xiao, 2018). Rounded down, the
budgets are 0, 1, 2 and so on.

The first two segments of the chain determine the bucket: the first matches exactly, as does one
half of the second, which differs in at most one bit. Longer chains are checked within the bucket,
and only candidate pairs that pass get the full Hamming distance check.

Oversized buckets are split recursively by applying the same rule to their free bits. Fingerprints
are distinct, so a bucket with f free bits has at most 2^f members and splitting terminates. No
match is lost, and the size of the buckets that a task compares is bounded.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    inline,
    lit,
    size,
    struct,
)

from triplake.llm.batches import expand_run_indices
from triplake.operators.lookups import Lookup
from triplake.workspace import materialize, release

BUCKET_LIMIT = 256
MAX_DISTANCE = 8

# A bucket is keyed by its chain start, its split history, its fixed-bit mask and those bits' values.
_BUCKET_KEY = ["start", "path", "mask", "bits"]


def _split_mask(mask: int, parts: int) -> list[int]:
    """Split the set bits of `mask` into `parts` masks of consecutive bits, signed like BIGINT."""
    bits = [
        bit for bit in (*(1 << shift for shift in range(63)), -(1 << 63)) if mask & bit
    ]
    return [
        sum(bits[len(bits) * n // parts : len(bits) * (n + 1) // parts])
        for n in range(parts)
    ]


def _refine_masks(fixed_mask: int, distance: int) -> list[tuple[int, int]]:
    """Return `(start, mask)` pairs. Near duplicates equal on `fixed_mask` match on at least one."""
    ring = _split_mask(~fixed_mask, distance + 1)
    return [
        (start, fixed_mask | segment | half)
        for start, segment in enumerate(ring)
        for half in _split_mask(ring[(start + 1) % len(ring)], 2)
    ]


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all near-duplicate pairs.

    The `fingerprint` values must be distinct, and the input is scanned several times. Each bucket
    emits fewer edges than it has members, so a dense cluster never expands into all its pairs.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits")
    keys = [
        struct(lit(start).alias("start"), lit(mask).cast("long").alias("mask"))
        for start, mask in dict.fromkeys(_refine_masks(0, distance))
    ]
    members_df = fingerprints_df.select(
        "fingerprint", inline(array(*keys)), expr("0L AS path")
    )
    bounded_dfs, intermediate_dfs = [], []
    while True:
        members_df = members_df.withColumn("bits", expr("fingerprint & mask"))
        sizes_df = members_df.groupBy(*_BUCKET_KEY).count()
        oversized = Lookup(
            sizes_df.filter(col("count") > max(bucket_limit, 2**distance))
        )
        intermediate_dfs.append(oversized.table)
        if oversized.is_empty:
            break
        bounded_dfs.append(oversized.join_to(members_df, _BUCKET_KEY, "left_anti"))
        members_df = materialize(
            _split_oversized_buckets(
                oversized.join_to(members_df, _BUCKET_KEY, "left_semi"), distance
            )
        )
        intermediate_dfs.append(members_df)

    buckets_df = (
        reduce(DataFrame.unionByName, bounded_dfs, members_df)
        .groupBy(*_BUCKET_KEY)
        .agg(collect_set("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _link_buckets(batch["start"].to_numpy(), batch["members"], distance)

    edges_df = materialize(
        buckets_df.select("start", "members").mapInArrow(build_edges, "a long, b long")
    )
    release(*intermediate_dfs)
    return edges_df


def _split_oversized_buckets(members_df: DataFrame, distance: int) -> DataFrame:
    """Replicate the members of oversized buckets into sub-buckets that fix more bits."""

    def refine_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, mask_ids = np.unique(batch["mask"].to_numpy(), return_inverse=True)
            refined = np.array(
                [_refine_masks(mask, distance) for mask in masks.tolist()], np.int64
            )
            for split_index, child_masks in enumerate(refined[:, :, 1].T):
                path = batch["path"].to_numpy() ^ split_index
                yield pa.record_batch(
                    [*batch.columns[:2], child_masks[mask_ids], path],
                    batch.schema.names,
                )

    members_df = members_df.selectExpr(
        "fingerprint", "start", "mask", "xxhash64(path, mask) AS path"
    )
    return members_df.mapInArrow(
        refine_buckets, "fingerprint long, start int, mask long, path long"
    )


def filter_by_chain_budgets(
    diff_bits: np.ndarray, starts: np.ndarray, distance: int
) -> np.ndarray:
    """Return the indices of pairs whose `diff_bits` keep every proper chain within its budget."""
    ring = np.array(_split_mask(-1, distance + 1), np.int64).view(np.uint64)
    candidates = np.arange(len(diff_bits))
    diff_counts = np.zeros(len(diff_bits), np.uint8)
    for length in range(1, len(ring)):
        segments = ring[(starts[candidates] + length - 1) % len(ring)]
        diff_counts += np.bitwise_count(diff_bits[candidates] & segments)
        within_budget = diff_counts <= length * distance // len(ring)
        candidates = candidates[within_budget]
        diff_counts = diff_counts[within_budget]
    return candidates


def _link_buckets(
    starts: np.ndarray, buckets: pa.ListArray, distance: int
) -> pa.RecordBatch:
    """Link each member to the first member of its connected component within its bucket."""
    sizes = buckets.value_lengths().to_numpy()
    values = buckets.flatten().to_numpy()
    bucket_ids, positions = expand_run_indices(sizes)
    max_offsets = sizes[bucket_ids] - positions - 1
    indices = np.arange(len(values))
    left_indices = indices
    roots = indices.copy()
    offset = 1
    while len(left_indices := left_indices[max_offsets[left_indices] >= offset]):
        unlinked = left_indices[roots[left_indices] != roots[left_indices + offset]]
        diff_bits = (values[unlinked] ^ values[unlinked + offset]).view(np.uint64)
        candidates = filter_by_chain_budgets(
            diff_bits, starts[bucket_ids[unlinked]], distance
        )
        matches = unlinked[
            candidates[np.bitwise_count(diff_bits[candidates]) <= distance]
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            pair_roots = roots[matches], roots[matches + offset]
            np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
        offset += 1
    is_non_root = roots != indices
    return pa.record_batch({"a": values[is_non_root], "b": values[roots[is_non_root]]})
