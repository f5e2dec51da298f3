"""Graph analytics with 0.005-degree city cells as nodes and the trips between them as edges."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from triplake.functions.geo import (
    DROPOFF,
    PICKUP,
    encode_cell_id,
    decode_cell_id,
    grid_cell,
)
from triplake.operators.communities import find_communities
from triplake.operators.filters import filter_city_trips, filter_priced_city_trips
from triplake.operators.walks import find_shortest_paths, node_weights, page_rank
from triplake.sources.tables import read_table
from triplake.workspace import materialize

_CELLS_PER_DEGREE = 200


def _build_edges(trips: DataFrame, *aggregates: Column) -> DataFrame:
    """Build one directed edge per pair of distinct cells, with the trip count as `weight`.

    This is the only scan of the trips. All downstream data is bounded by the grid size.
    """
    source, target = (
        encode_cell_id(*grid_cell(point, _CELLS_PER_DEGREE))
        for point in (PICKUP, DROPOFF)
    )
    return materialize(
        trips.groupBy(source.alias("source"), target.alias("target"))
        .agg(count("*").alias("weight"), *aggregates)
        .filter(col("source") != col("target"))
    )


def compute_cell_pagerank(trips: DataFrame) -> DataFrame:
    """Compute the PageRank of each cell, weighting edges by trip count."""
    return page_rank(_build_edges(filter_city_trips(trips))).select(
        *decode_cell_id("node"),
        col("outgoing").alias("departures"),
        col("incoming").alias("arrivals"),
        "score",
    )


def find_shortest_paths_from_busiest_cell(trips: DataFrame) -> DataFrame:
    """Find the minimum cost and hop count to each cell from the cell with the most departures.

    The cost of a path is the sum of its edges' mean fares.
    """
    edges = _build_edges(
        filter_priced_city_trips(trips), avg("fare_amount").alias("cost")
    )
    source_node = node_weights(edges).orderBy(desc("outgoing"), "node").limit(1)
    return find_shortest_paths(edges, source_node).select(
        *decode_cell_id("node"), col("least_cost").alias("least_fare"), "fewest_legs"
    )


def detect_service_areas(trips: DataFrame) -> DataFrame:
    """Detect communities of cells with mostly internal trips, labelled by their minimum cell ID."""
    edges = _build_edges(filter_city_trips(trips))
    min_cell_id = F.min("node").over(Window.partitionBy("community"))
    return (
        find_communities(edges)
        .join(node_weights(edges), "node")
        .select(
            *decode_cell_id("node"),
            (col("outgoing") + col("incoming")).alias("trip_ends"),
            *decode_cell_id(min_cell_id, "community"),
        )
    )


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's PageRank, an estimate of the long-run distribution of taxis."""
    return compute_cell_pagerank(read_table(spark, data_dir, "lake_trips"))


def cheapest_fare_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum total fare to reach each cell from the busiest one."""
    return find_shortest_paths_from_busiest_cell(
        read_table(spark, data_dir, "lake_trips")
    )


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service areas found by community detection on the lake's trips."""
    return detect_service_areas(read_table(spark, data_dir, "lake_trips"))
