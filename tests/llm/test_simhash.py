"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import read_table_rows, values
from triplake.llm import simhash
from triplake.llm.pigeonring import find_near_duplicate_edges, filter_by_chain_budgets


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def reference_components(fingerprints, max_distance):
    """Label each fingerprint with the smallest index in its connected component."""
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(bits)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def test_document_near_duplicates_match_brute_force(spark, small_data):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(small_data, "documents")
    )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    expected = [
        (doc_id, f"{fingerprint:016x}", rows[root][0])
        for (doc_id, _), fingerprint, root in zip(
            rows, fingerprints, reference_components(fingerprints, 2)
        )
    ]
    result_df = simhash.document_near_duplicates(spark, small_data)
    assert values(result_df, "doc_id", "fingerprint", "component_id") == expected


def test_groups_edge_case_long_and_heavily_duplicated_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d",
        generate_prose(1, 70_000),
        *["the same text again"] * 300,
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    result_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    expected = zip(
        range(len(texts)),
        map(signed, fingerprints),
        reference_components(fingerprints, 2),
    )
    assert values(result_df, "doc_id", "fingerprint", "component_id") == list(expected)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 256), (1, 4), (2, 8), (4, 256)]
)
def test_skewed_buckets_preserve_connected_components(spark, distance, bucket_limit):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(0, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice((3, 999))])
            ^ sum(1 << n for n in flipped_bits)
        )
    fingerprints_df = create_df(
        spark,
        list(enumerate(map(signed, fingerprints))),
        "member long, fingerprint long",
    )
    result_df = simhash.group_fingerprints(fingerprints_df, distance, bucket_limit)
    assert values(result_df, "member", "first") == list(
        enumerate(reference_components(fingerprints, distance))
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    hypercube_df = spark.range(256).toDF("fingerprint")
    assert (
        find_near_duplicate_edges(hypercube_df, 2).count()
        < 6 * 256
        < 256 * (8 + 28) / 2
    )


def test_chain_filter_keeps_near_duplicates_and_prunes_distant_pair():
    def get_passing_starts(bits):
        xor_masks = np.full(3, sum(1 << bit for bit in bits), np.uint64)
        return filter_by_chain_budgets(xor_masks, np.arange(3), 2).tolist()

    assert all(
        get_passing_starts(bits)
        for size in range(3)
        for bits in combinations(range(64), size)
    )
    assert get_passing_starts([30, 31, 50]) == []


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_prose(seed, 2000) for seed in range(3))
    rows = [(5, text_a + " more", "a"), *[(3, text_a, "b")] * 2, (None, text_a, "c")]
    rows += [(None, text_b, "d"), (3, text_c, "e")]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "source") == ["b", "d", "e"]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
