"""Near-duplicate detection with SimHash fingerprints of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, isnull, lower, lpad, struct, xxhash64

from triplake.functions.values import ColumnOrName
from triplake.llm.batches import apply_kernel, sanitize_text
from triplake.llm.joins import join_spread, pack_rows
from triplake.llm.pigeonring import BUCKET_LIMIT, find_near_duplicate_edges
from triplake.llm.tables import read_corpus
from triplake.operators.components import connected_components, with_component
from triplake.workspace import materialize, release

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

_HASH_SEED = 42
# Number of hashes unpacked per batch, chosen so that the per-bit counts fit in a uint16.
_VOTES_PER_STEP = 65535


def simhash(text: ColumnOrName, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a BIGINT.

    Text is lowercased (A to Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, including duplicates. A text with fewer than
    `shingle_size` words forms a single shingle. Null text or text with no words has fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _compute_fingerprint(text, shingle_size) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(buffer, np.int64))

    return apply_kernel(
        sanitize_text(text).cast("binary"), lambda: fingerprint_batch, "long"
    )


def _compute_fingerprint(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_size, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def group_fingerprints(
    members_df: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Label each (`member`, `fingerprint`) row with `first`, its component's minimum member.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. They are
    deduplicated before the search, so a group of exact duplicates costs the same as one document.
    `members_df` is scanned several times and should be materialized.
    """
    distinct_df = materialize(
        members_df.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    edges_df = find_near_duplicate_edges(distinct_df, max_distance, bucket_limit)
    components_df = connected_components(edges_df)
    vertices_df = distinct_df.withColumn("component", col("fingerprint"))
    labelled_df = materialize(with_component(vertices_df, "component", components_df))
    min_members_df = labelled_df.groupBy("component").agg(F.min("first").alias("first"))
    groups_df = materialize(
        join_spread(labelled_df.drop("first"), min_members_df, "component").drop(
            "component"
        )
    )
    release(distinct_df, edges_df, components_df, labelled_df)
    return join_spread(members_df, groups_df, "fingerprint")


def _document_sort_key() -> Column:
    """Build a sort key that orders by `doc_id`, nulls last, with the text hash as a tiebreaker."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _group_documents(
    docs_df: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_size).alias("fingerprint")
    members_df = materialize(
        docs_df.select(_document_sort_key().alias("member"), fingerprint)
    )
    return group_fingerprints(members_df, max_distance)


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (its group's minimum ID).

    Null and empty texts are matched like any other. Duplicate rows and rows with null IDs are
    preserved, and a group with only null IDs has a null `component_id`. Extra columns are ignored.
    Empty input returns an empty DataFrame.
    """
    return _group_documents(docs_df, shingle_size, max_distance).select(
        "member.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the lowest `doc_id` is kept, with ties broken by text hash. Among rows with the
    same ID and text, the choice is arbitrary.
    """
    grouped_df = _group_documents(docs_df, shingle_size, max_distance)
    canonical_keys_df = materialize(
        grouped_df.select(col("first").alias("member")).distinct()
    )
    # Match the materialized key type exactly so the join needs no cast and reuses the text shuffle.
    join_key = _document_sort_key().cast(canonical_keys_df.schema["member"].dataType)
    deduped_df = (
        pack_rows(docs_df, member=join_key)
        .groupBy("member")
        .agg(first("row").alias("row"))
    )
    return deduped_df.join(canonical_keys_df, "member", "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
