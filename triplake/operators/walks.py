"""PageRank and shortest paths on a directed edge list with `source` and `target` columns.

The iteration state has one row per `node`. Each step joins it to the edges and aggregates by
target, which leaves it partitioned for the next step: one shuffle per step, and no broadcast.
"""

import math
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, lit, when

from triplake.workspace import materialize, materialize_with_metrics, release

# Number of steps run as one query before the state is materialized and checked for convergence.
_STEPS_PER_PASS = 8
# Relative rounding error by which a long floating-point sum may keep fluctuating between steps.
_SUM_EPSILON = 1e-12


def node_weights(edges: DataFrame) -> DataFrame:
    """Return each `node` with the total `weight` of its `outgoing` and `incoming` edges."""
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    return endpoints.groupBy("node").agg(
        F.sum(when(col("end") == "source", col("weight")).otherwise(0)).alias(
            "outgoing"
        ),
        F.sum(when(col("end") == "target", col("weight")).otherwise(0)).alias(
            "incoming"
        ),
    )


def _with_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add self-loops, flagged by `stays`, to carry each node's state forward without an extra join."""
    self_loops = nodes.selectExpr("node AS source", "node AS target", "true AS stays")
    transitions = edges.withColumn("stays", lit(False))
    return materialize(
        transitions.unionByName(self_loops, allowMissingColumns=True).na.fill(0)
    )


def _propagate_state(
    transitions: DataFrame, state: DataFrame, *aggregates: Column
) -> DataFrame:
    """Send each node's state along its outgoing edges and aggregate the messages by target."""
    messages = transitions.join(
        state.withColumnRenamed("node", "source").hint("shuffle_hash"), "source"
    )
    return messages.groupBy(col("target").alias("node")).agg(*aggregates)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return `node_weights` with each node's PageRank `score`, its stationary visit probability.

    With probability `damping`, the random walk follows an edge chosen by `weight`. Otherwise, and
    always from a dangling node, it teleports to a uniformly random node.

    Teleportation adds the same amount to every node, so the scores are proportional to the solution
    of `visits = 1 + damping * incoming visits`. The largest delta in a step bounds the relative
    error of every node, and iteration stops when it falls below `tolerance`.
    """
    nodes = materialize(node_weights(edges))
    probabilities = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("chance")
    )
    transitions = _with_self_loops(probabilities, nodes)
    scores = _compute_stationary_distribution(transitions, nodes, tolerance)
    release(transitions)
    return nodes.join(scores, "node")


def _compute_stationary_distribution(
    transitions: DataFrame, nodes: DataFrame, tolerance: float
) -> DataFrame:
    """Iterate to convergence and return each `node` with its normalised visit count as `score`."""
    # The state holds a sliding window of iterates. Each step drops the oldest and appends a new one.
    iterates = [f"visits_{step}" for step in range(_STEPS_PER_PASS + 1)]
    updates = [
        expr(f"max(IF(stays, {new}, NULL)) AS {old}") for old, new in pairwise(iterates)
    ]
    updates.append(expr(f"1 + sum(chance * {iterates[-1]}) AS {iterates[-1]}"))
    deltas = [f"({new} - {old})" for old, new in pairwise(iterates)]
    inner_products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(deltas, 2)
    )

    state = nodes.select("node")
    estimate = lit(1.0)
    reference_delta = math.inf
    while True:
        previous_state = state
        state = state.withColumn("guess", estimate).select(
            "node", *["guess"] * len(iterates)
        )
        state = state.toDF("node", *iterates)
        for _ in range(_STEPS_PER_PASS):
            state = _propagate_state(transitions, state, *updates)
        state, metrics = materialize_with_metrics(
            state,
            visits=F.sum(iterates[-1]),
            change=expr(
                f"coalesce(max(abs{deltas[-1]} - {_SUM_EPSILON} * {iterates[-1]}), 0)"
            ),
            products=expr(f"array({inner_products})"),
        )
        release(previous_state)
        if metrics["change"] < tolerance:
            score = col(iterates[-1]) / lit(metrics["visits"])
            return state.select("node", score.alias("score"))
        # Plain iteration always converges. Extrapolation is much faster, so use it as long as the
        # delta keeps halving.
        estimate = col(iterates[-1])
        if metrics["change"] < reference_delta / 2:
            reference_delta = metrics["change"]
            weights = _extrapolation_weights(metrics["products"])
            estimate = sum(
                weight * col(name) for weight, name in zip(weights, iterates[1:])
            )


def _extrapolation_weights(inner_products: list[float]) -> list[float]:
    """Return weights for a pass's iterates that minimise the residual (reduced rank extrapolation).

    `inner_products` is the upper triangle of the Gram matrix of their deltas. See Sidi, "Vector
    extrapolation methods with applications to solution of large systems of equations and to
    PageRank computations" (2008).
    """
    gram = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
    gram[np.triu_indices_from(gram)] = inner_products
    gram += np.triu(gram, 1).T
    norms = np.sqrt(np.diag(gram))
    # The deltas are nearly collinear, so the system needs a small regularisation term.
    cosines = gram / np.outer(norms, norms) + 1e-13 * np.eye(_STEPS_PER_PASS)
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def find_shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `node` reachable from `origins` with its `least_cost` and `fewest_legs` (hops).

    Each edge must have a non-negative `cost`. The two minima may come from different paths.
    """
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    transitions = _with_self_loops(edges.select("source", "target", "cost"), nodes)

    is_self_loop = col("stays")
    cost = col("least_cost") + col("cost")
    hops = col("fewest_legs") + (~is_self_loop).cast("int")

    def has_improved(distance: Column) -> Column:
        return ~F.min(distance).eqNullSafe(F.min(when(is_self_loop, distance)))

    aggregates = (
        F.min(cost).alias("least_cost"),
        F.min(hops).alias("fewest_legs"),
        (has_improved(cost) | has_improved(hops)).alias("improved"),
    )
    state = origins.selectExpr("node", "0D AS least_cost", "0 AS fewest_legs")
    while True:
        previous_state = state
        for _ in range(_STEPS_PER_PASS):
            state = _propagate_state(transitions, state, *aggregates)
        state, metrics = materialize_with_metrics(state, improved=count_if("improved"))
        release(previous_state)
        if not metrics["improved"]:
            release(transitions)
            return state.drop("improved")
