"""Tests for PageRank, shortest paths, communities and components against in-memory references."""

import heapq
import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, permutations
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.types import LongType

from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    at,
    read_lake_as_pandas,
    run_sql,
    make_stored_trip,
    table,
    values,
    write_data_folder,
)
from triplake.analytics.network import (
    cell_flow_rank,
    cheapest_fare_paths,
    flow_communities,
)
from triplake.definitions import load_definition
from triplake.functions.geo import DROPOFF, PICKUP
from triplake.operators.communities import find_communities
from triplake.operators.components import connected_components
from triplake.operators.walks import find_shortest_paths, page_rank
from triplake.quality import double_records
from triplake.quality.double_records import (
    STANDARD_TOLERANCE,
    double_recorded_trips,
    group_double_records,
)
from triplake.schema import build_schema

EDGE_SCHEMA = build_schema(source=LongType(), target=LongType(), weight=LongType())


def create_edges_df(spark, edges):
    return table(
        spark, [dict(zip(EDGE_SCHEMA.names, edge)) for edge in edges], EDGE_SCHEMA
    )


def group_nodes_by_label(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return sorted(groups.values(), key=min)


def get_inter_cell_trips(data_dir, filter_expr="in_city"):
    trips_pdf = read_lake_as_pandas(data_dir).query(filter_expr)
    pickup_cells, dropoff_cells = (
        map(tuple, np.floor(200 * trips_pdf[[*coord_cols]]).astype(int).values)
        for coord_cols in (PICKUP, DROPOFF)
    )
    return [
        trip
        for trip in zip(pickup_cells, dropoff_cells, trips_pdf.fare_amount)
        if trip[0] != trip[1]
    ]


def reference_pagerank(edges):
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target in edges:
        adjacency[node_index[source], node_index[target]] += 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    teleport = np.full(len(node_index), 0.15 / len(node_index))
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(len(node_index)) - 0.85 * transition_matrix.T, teleport
            ),
        )
    )


def reference_shortest_paths(edge_costs, origin):
    distances, queue = {}, [(0, origin)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for (source, target), cost in edge_costs.items():
                if source == node:
                    heapq.heappush(queue, (distance + cost, target))
    return distances


def test_cell_flow_rank_matches_reference_pagerank(spark, small_data):
    edges = [trip[:2] for trip in get_inter_cell_trips(small_data)]
    departures, arrivals = map(Counter, zip(*edges))
    rows_by_cell = {row[:2]: row for row in cell_flow_rank(spark, small_data).collect()}
    scores = {cell: row.score for cell, row in rows_by_cell.items()}
    assert scores == pytest.approx(reference_pagerank(edges), rel=1e-7)
    assert all(
        row[2:4] == (departures[cell], arrivals[cell])
        for cell, row in rows_by_cell.items()
    )


def test_pagerank_handles_closed_cycle_and_dangling_node(spark):
    edges = [(1, 2, 1), (2, 1, 1), (3, 1, 5), (3, 4, 1), (5, 3, 2)]
    unit_edges = [
        (source, target) for source, target, weight in edges for _ in range(weight)
    ]
    scores = dict(values(page_rank(create_edges_df(spark, edges)), "node", "score"))
    assert scores == pytest.approx(reference_pagerank(unit_edges), rel=1e-7)


def test_pagerank_converges_on_star_graph(spark):
    leaves = range(1, 20_000)
    edges = [edge for leaf in leaves for edge in ((0, leaf, leaf), (leaf, 0, 1))]
    (hub_score,) = values(
        page_rank(create_edges_df(spark, edges)).where("node = 0"), "score"
    )
    assert hub_score == pytest.approx((0.85 + 0.15 / 20_000) / 1.85, rel=1e-7)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_fare_paths_match_dijkstra(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fares_by_leg = defaultdict(list)
    departures = Counter()
    for source, target, fare in get_inter_cell_trips(data_dir, "priced"):
        fares_by_leg[source, target].append(fare)
        departures[source] += 1
    origin = min(departures, key=lambda cell: (-departures[cell], cell))

    rows = cheapest_fare_paths(spark, data_dir).collect()
    expected_fares = reference_shortest_paths(
        {leg: np.mean(fares) for leg, fares in fares_by_leg.items()}, origin
    )
    expected_legs = reference_shortest_paths(dict.fromkeys(fares_by_leg, 1), origin)
    assert {row[:2]: row.least_fare for row in rows} == pytest.approx(expected_fares)
    assert {row[:2]: row.fewest_legs for row in rows} == expected_legs


def test_shortest_paths_prefer_cheap_chain_over_expensive_direct_edge(spark):
    chain = [(source, target, 1) for source, target in pairwise(range(21))]
    edges_df = create_edges_df(
        spark, [*chain, (0, 20, 99), (50, 0, 1)]
    ).withColumnRenamed("weight", "cost")
    paths_df = find_shortest_paths(edges_df, spark.range(1).toDF("node"))
    expected = [*((n, n, n) for n in range(20)), (20, 20, 1)]
    assert values(paths_df, "node", "least_cost", "fewest_legs") == expected


def test_flow_communities_have_higher_modularity_than_grid_baseline(spark, medium_data):
    edges = [trip[:2] for trip in get_inter_cell_trips(medium_data)]
    node_degrees = Counter(cell for edge in edges for cell in edge)

    def compute_modularity(community_by_cell):
        volumes = Counter(community_by_cell[cell] for edge in edges for cell in edge)
        internal_edge_count = sum(
            community_by_cell[source] == community_by_cell[target]
            for source, target in edges
        )
        return internal_edge_count / len(edges) - sum(
            (n / node_degrees.total()) ** 2 for n in volumes.values()
        )

    rows = flow_communities(spark, medium_data).collect()
    communities = {row[:2]: row[3:] for row in rows}
    assert {row[:2]: row.trip_ends for row in rows} == node_degrees
    assert {min(group) for group in group_nodes_by_label(communities.items())} == set(
        communities.values()
    )
    assert (
        compute_modularity(communities)
        >= compute_modularity({(x, y): (x // 20, y // 20) for x, y in node_degrees})
        + 0.03
    )


def test_find_communities_separates_loosely_connected_cliques(spark, configure):
    configure(NO_BROADCAST_CONF)
    cliques = [set(range(start, start + 5)) for start in (0, 10, 20)]
    edges = [(*pair, 3) for clique in cliques for pair in permutations(clique, 2)]
    communities_df = find_communities(
        create_edges_df(spark, [*edges, (4, 10, 1), (14, 20, 1)])
    )
    assert group_nodes_by_label(values(communities_df, "node", "community")) == cliques


@pytest.mark.parametrize("edges_per_task", [500, 500_000])
def test_connected_components_merge_across_partitions(spark, configure, edges_per_task):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = list(pairwise(range(3_000)))
    star = [(-1, leaf) for leaf in range(5_000, 7_000)]
    edges_df = (
        create_edges_df(spark, [*chain, *star, (9_000, 9_000)])
        .drop("weight")
        .repartition(7)
    )
    components = group_nodes_by_label(
        values(connected_components(edges_df, edges_per_task), "node", "component")
    )
    assert components == [{-1, *range(5_000, 7_000)}, set(range(3_000)), {9_000}]


def generate_random_trips(count, span_seconds, span_degrees):
    rng = Random(count)
    return [
        make_stored_trip(
            f"k{n}",
            at("2014-03-08 23:59:50") + timedelta(seconds=rng.randrange(span_seconds)),
        )
        | {
            name: make_stored_trip()[name] + rng.uniform(0, span_degrees)
            for name in (*PICKUP, *DROPOFF)
        }
        for n in range(count)
    ]


@pytest.mark.parametrize(("seconds", "degrees"), [(8_000, 0.0003), (30, 0.0022)])
def test_near_duplicates_in_dense_data_match_all_pairs_reference(
    spark, tmp_path, seconds, degrees
):
    data_dir = write_data_folder(
        tmp_path, lake_trips=generate_random_trips(3_000, seconds, degrees)
    )
    expected = run_sql(data_dir, load_definition("double_recorded_trips"))
    assert len(set(expected["group_key"])) > 50
    assert_same_rows(double_recorded_trips(spark, data_dir), expected)


def test_near_duplicates_match_across_cell_corners(spark):
    cell_sizes = STANDARD_TOLERANCE.cell_sides()

    def make_trip_at_offset(key, *cell_offsets):
        origins = (make_stored_trip()[name] // cell_sizes[name] for name in PICKUP)
        axes = zip(PICKUP, origins, cell_offsets)
        return make_stored_trip(key) | {
            name: (origin + offset) * cell_sizes[name] for name, origin, offset in axes
        }

    # Cells are 17.5 m wide. The only cross-cell pair within 25 m is (b, c), although d is closer
    # than c to the centroid of a and b.
    offsets_by_key = {
        "a": (0.05, 0.02),
        "b": (0.95, 0.98),
        "c": (2.35, 0.98),
        "d": (2.25, 0.02),
    }
    trips_df = table(
        spark,
        [make_trip_at_offset(key, *offsets) for key, offsets in offsets_by_key.items()],
    )
    assert values(group_double_records(trips_df), "group_key") == ["a"] * 4


def test_large_near_duplicate_group_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.delattr("triplake.quality.double_records._test_all_points")
    groups_df = group_double_records(
        table(spark, generate_random_trips(30_000, 20, 0.0001))
    )
    assert values(groups_df, "group_key", "group_size") == [("k0", 30_000)] * 30_000


@pytest.mark.parametrize(("metres_apart", "groups"), [(26, 2), (24.9, 1)])
def test_dense_clusters_avoid_full_pairwise_comparison(
    spark, monkeypatch, metres_apart, groups
):
    original_compare = double_records._compare_points
    compared_row_counts = []

    def count_and_compare(df, tolerance):
        compared_row_counts.append(df.count())
        return original_compare(df, tolerance)

    # Build two parallel diagonal lines whose bounding boxes are much closer than their points.
    def make_trip_on_line(key, along_metres, across_metres):
        degrees_per_step = math.degrees(1 / 6_371_000) / math.sqrt(2)
        longitude = -73.985 + (
            along_metres + across_metres
        ) * degrees_per_step / math.cos(math.radians(40.755))
        latitude = 40.755 + (along_metres - across_metres) * degrees_per_step
        return make_stored_trip(
            key, pickup_longitude=longitude, pickup_latitude=latitude
        )

    monkeypatch.setattr(double_records, "_compare_points", count_and_compare)
    trips = [
        make_trip_on_line(f"k{n}", n / 1_000, n % 2 * metres_apart)
        for n in range(8_000)
    ]
    group_sizes = values(group_double_records(table(spark, trips)), "group_size")
    assert group_sizes == [8_000 // groups] * 8_000
    assert sum(compared_row_counts) < 8_000


def test_iterative_algorithms_clean_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    edges = [(n, n // 2, 1) for n in range(99)]
    for algorithm in (find_communities, page_rank):
        checkpoints_before = set(checkpoint_dir.glob("*/step-*"))
        assert len(algorithm(create_edges_df(spark, edges)).collect()) == 99
        assert len(set(checkpoint_dir.glob("*/step-*")) - checkpoints_before) <= 2
