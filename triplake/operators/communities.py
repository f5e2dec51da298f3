"""Modularity-based community detection using a parallel variant of the Louvain method.

See Blondel et al., "Fast unfolding of communities in large networks" (2008).
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from triplake.functions.values import total
from triplake.operators.lookups import join_hint, estimate_table_bytes
from triplake.workspace import (
    leaving_only_result,
    materialize,
    materialize_with_metrics,
)


class _CommunityAssignment(NamedTuple):
    """Node labels (`node`, `degree`, `community`, community `volume`) and their modularity."""

    labels: DataFrame
    modularity: float


@leaving_only_result
def find_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign a `community` to every `node` in `edges` (`source`, `target`, integer `weight`).

    Edges are treated as undirected. Nodes move to the neighbouring community with the highest
    modularity gain, then each community is contracted into a single node. This repeats until a
    level improves modularity by less than `min_gain`. The result is deterministic.
    """
    forward_edges = edges.select("source", "target", "weight")
    graph = forward_edges.union(edges.select("target", "source", "weight"))
    labels = _init_singleton_communities(graph)
    labels, metrics = materialize_with_metrics(
        labels, ends=total("degree"), size=estimate_table_bytes(labels)
    )
    hint = join_hint(edges.sparkSession, metrics["size"])

    membership = labels.select("node", "community")
    modularity = -1.0
    while metrics["ends"]:
        assignment = _move_nodes(graph, labels, metrics["ends"], hint, min_gain)
        membership = _relabel(membership, "community", assignment.labels.hint(hint))
        if assignment.modularity - modularity < min_gain:
            break
        modularity = assignment.modularity
        for endpoint in ("source", "target"):
            graph = _relabel(graph, endpoint, assignment.labels.hint(hint))
        graph = materialize(
            graph.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        )
        labels = materialize(_init_singleton_communities(graph))
    return membership


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    nodes = graph.groupBy("source").agg(F.sum("weight").alias("degree"))
    return nodes.selectExpr(
        "source AS node", "degree", "source AS community", "degree AS volume"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node ID in `column` with its community ID."""
    mapping = labels.selectExpr(f"node AS {column}", "community AS _label")
    return df.join(mapping, column).drop(column).withColumnRenamed("_label", column)


def _move_nodes(
    graph: DataFrame, labels: DataFrame, total_degree: int, hint: str, min_gain: float
) -> _CommunityAssignment:
    """Move nodes in parallel until two steps gain under `min_gain`; return the best assignment."""
    # A zero-weight self-loop lets a node stay in its community even if it has no neighbour there.
    graph = graph.union(
        labels.selectExpr("node AS source", "node AS target", "0L AS weight")
    )
    modularity_terms = {
        "inside": F.sum("inside"),
        "expected": expr("sum(cast(degree AS DECIMAL(18, 0)) * old_volume)"),
    }
    history = []
    for step in count():
        moves = _best_moves(
            graph, labels.hint(hint), total_degree, upwards=step % 2 == 0
        )
        moves, old_metrics = materialize_with_metrics(moves, **modularity_terms)
        modularity = (
            old_metrics["inside"] / total_degree
            - float(old_metrics["expected"]) / total_degree**2
        )
        history.append(_CommunityAssignment(labels, modularity))
        if step >= 2 and modularity - history[-3].modularity < min_gain:
            break
        labels = moves.drop("inside", "old_volume")
    return max(history, key=lambda assignment: assignment.modularity)


def _best_moves(
    graph: DataFrame, labels: DataFrame, total_degree: int, upwards: bool
) -> DataFrame:
    """Return new labels, with each node's weight `inside` its old community and the `old_volume`.

    Each step allows moves in only one direction of the communities' hash order, to prevent swaps.
    """
    source_labels = labels.toDF("source", "degree", "own", "own_volume")
    target_labels = labels.toDF("target", "target_degree", "option", "volume")
    candidates = (
        graph.join(source_labels, "source")
        .join(target_labels, "target")
        .filter(f"option = own OR (xxhash64(option) > xxhash64(own)) = {upwards}")
        .groupBy("source", "degree", "own", "own_volume", "option", "volume")
        .agg(
            expr("sum(weight) AS weight"),
            expr("sum(IF(source = target, 0, weight)) AS pull"),
        )
    )
    gain = f"pull - degree / {total_degree} * (volume - IF(option = own, degree, 0))"
    moves = candidates.groupBy("source", "degree", "own_volume").agg(
        expr(f"max_by(option, struct({gain}, option = own, option)) AS community"),
        expr("max(IF(option = own, weight, 0)) AS inside"),
    )
    return moves.selectExpr(
        "source AS node",
        "degree",
        "community",
        "sum(degree) OVER (PARTITION BY community) AS volume",
        "inside",
        "own_volume AS old_volume",
    )
