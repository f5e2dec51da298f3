"""Test bit-sliced and learned-partition vector search against a brute-force reference."""

import duckdb
import numpy as np
import pytest

from tests.llm.support import create_df, get_physical_plan, with_conflicting_columns
from tests.support import assert_same_rows, read_table_rows, values
from triplake.definitions import load_definition
from triplake.llm import bit_sliced, learned_partitions
from triplake.llm.router import balanced_partition, normalise_vectors, build_knn_graph
from triplake.sources.tables import table_path

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [np.nan]),
    (-4, [np.inf]),
    (None, [1.0]),
]


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: np.cumsum([0, *(x * y for x, y in zip(vectors[query_id], vector))])[
                -1
            ].item()
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.fixture(scope="module")
def awkward(spark):
    """Build vectors of mixed scale and length, a third equal, plus duplicate and invalid rows."""
    rng = np.random.default_rng(0)
    vectors = {
        n: (rng.normal(size=6) * rng.choice([0.01, 1, 300])).tolist()
        for n in range(400)
    }
    vectors |= dict.fromkeys(range(400, 600), [250.0] * 6) | {
        600: [1.5],
        601: [-2.0] * 9,
    }
    rows = [
        *vectors.items(),
        *list(vectors.items())[:30],
        *INVALID_VECTORS,
        (610, [0.0]),
        (620, []),
    ]
    return vectors, with_conflicting_columns(create_df(spark, rows, EMBEDDING_SCHEMA))


def test_top_scores_match_reference_sql(spark, small_data):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(small_data, "embeddings")).create(
            "embeddings"
        )
        expected = connection.sql(
            load_definition("embedding_top_scores")
        ).to_arrow_table()
    result_df = bit_sliced.embedding_top_scores(spark, small_data)
    assert_same_rows(result_df, expected)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_bit_sliced_search_is_exact_on_edge_case_vectors(awkward, k):
    vectors, embeddings = awkward
    quantised = {
        n: np.floor(256 * np.array(x)).astype(int).tolist() for n, x in vectors.items()
    }
    index = bit_sliced.build_index(embeddings, block_size=130)
    result_df = bit_sliced.top_k(
        index, embeddings.filter("vec_id % 10 <= 0"), k, block_size=25
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        quantised | {610: [0], 620: []}, range(0, 621, 10), k
    )


def test_large_scores_are_exact_or_raise_on_overflow(spark):
    embeddings = create_df(
        spark,
        [(0, [1.0, -1.0]), (1, [2.0**50, 2.0**50 - 1]), (2, [-1e15])],
        EMBEDDING_SCHEMA,
    )
    index = bit_sliced.build_index(embeddings)
    assert values(
        bit_sliced.top_k(index, embeddings.filter("vec_id = 0"), 1), "score"
    ) == [256 * 256]
    with pytest.raises(Exception, match="OverflowError"):
        bit_sliced.top_k(index, embeddings, 2).collect()
    with pytest.raises(Exception, match="do not fit a BIGINT"):
        bit_sliced.build_index(create_df(spark, [(1, [1e30])], EMBEDDING_SCHEMA))


def test_probing_all_partitions_is_exact_on_edge_case_vectors(awkward):
    vectors, embeddings = awkward
    index = learned_partitions.build_index(embeddings, sample_size=300)
    assert len(index.sizes) > 1 and sum(index.sizes) == len(vectors)
    queries = embeddings.filter("vec_id % 10 <= 0")
    result_df = learned_partitions.find_nearest_neighbours(
        index, queries, 7, probes=len(index.sizes), block_size=40
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        vectors, range(0, 601, 10), 7
    )
    assert (
        learned_partitions.find_nearest_neighbours(
            index, queries, 500, probes=1
        ).count()
        == 61 * 500
    )


def test_embedding_neighbours_meet_recall_threshold(spark, medium_data):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(medium_data, "embeddings")
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = values(
        learned_partitions.embedding_neighbours(spark, medium_data), *RESULT_COLUMNS
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    retrieved, ground_truth = (
        {(query_id, *match) for query_id, _, *match in rows}
        for rows in (actual, expected)
    )
    assert len(retrieved & ground_truth) >= 0.9 * len(expected)


def generate_clustered_vectors(num_vectors):
    rng = np.random.default_rng(1)
    centres = normalise_vectors(rng.normal(size=(32, 24)))
    return centres[np.arange(num_vectors) % 32] + rng.normal(0, 0.05, (num_vectors, 24))


def test_clustered_vectors_need_few_probes(spark):
    embeddings = create_df(
        spark,
        list(enumerate(generate_clustered_vectors(4096).tolist())),
        EMBEDDING_SCHEMA,
    )
    index = learned_partitions.build_index(embeddings, sample_size=2000)
    calibration = learned_partitions.calibrate(index, embeddings, 10, recall=0.95)
    assert (
        len(index.sizes) == 16
        and calibration.probes <= 3
        and calibration.recall >= 0.95
    )


def test_partitions_are_balanced_and_cut_few_edges():
    points = normalise_vectors(generate_clustered_vectors(1600))
    neighbours = build_knn_graph(points)
    labels = balanced_partition(points, neighbours, 8, np.random.default_rng(0))
    assert 180 <= np.bincount(labels).min() and np.bincount(labels).max() <= 221
    assert (labels[neighbours] != labels[:, None]).mean() < 0.1


@pytest.mark.parametrize(
    "rows", [[], INVALID_VECTORS, [(0, [1.0])]], ids=["none", "unusable", "one"]
)
def test_search_without_candidates_returns_no_rows(spark, rows):
    rows = create_df(spark, rows, EMBEDDING_SCHEMA)
    sliced_index = bit_sliced.build_index(rows)
    partitioned_index = learned_partitions.build_index(rows)
    for queries in (
        rows,
        create_df(spark, [(0, [1.0, 2.0])], EMBEDDING_SCHEMA),
        rows.limit(0),
    ):
        assert bit_sliced.top_k(sliced_index, queries, 3).collect() == []
        assert (
            learned_partitions.find_nearest_neighbours(
                partitioned_index, queries, 3
            ).collect()
            == []
        )
