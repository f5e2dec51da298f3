"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, xxhash64

from triplake.schema import build_schema
from triplake.workspace import materialize, materialize_with_metrics, release


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Assign a `component` to every `node` in `edges`, which has two columns of the same type.

    A component's ID is an arbitrary one of its nodes.

    Each task runs union-find on its own partition. Nodes that appear in several tasks link their
    local components, forming a contracted graph that is processed the same way. A long path
    shrinks by a constant fraction at each level, and the edges of a high-degree node need not
    fit in one task. A task holds at most about `edges_per_task` edges, and contraction stops
    once the whole graph is within that limit.
    """
    levels, stale_dfs = [], ()
    while True:
        level_edges, metrics = materialize_with_metrics(
            edges.toDF("a", "b"), edges=count("*")
        )
        release(*stale_dfs)
        if metrics["edges"] <= edges_per_task:
            labels = materialize(
                _find_local_components(level_edges.coalesce(1), edges_per_task)
            )
            release(level_edges)
            break
        local_components = materialize(
            _find_local_components(level_edges.hint("rebalance", "b"), edges_per_task)
        )
        stale_dfs = level_edges, local_components
        is_shared = (F.min("component") != F.max("component")).alias("shared")
        min_labels = materialize(
            local_components.groupBy("node").agg(
                F.min("component").alias("chosen"), is_shared
            )
        )
        levels.append(min_labels.selectExpr("node", "chosen AS component"))
        edges = local_components.join(min_labels.filter("shared"), "node").select(
            "component", "chosen"
        )
        edges = edges.filter("component <> chosen").distinct()

    for level in reversed(levels):
        labels = with_component(level, "component", labels)
    return labels


def with_component(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node ID in `column` with its component ID. Unmatched nodes keep their own ID."""
    joined = df.join(components.toDF(column, "_component"), column, "left")
    return joined.withColumn(column, coalesce("_component", column)).select(*df.columns)


def _find_local_components(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Find the components within each chunk of edges, using the lowest-hash node as the ID."""

    def chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        chunk, size = [], 0
        for batch in batches:
            chunk, size = [*chunk, batch], size + len(batch)
            if size > chunk_size:
                yield chunk
                chunk, size = [], 0
        if size:
            yield chunk

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            endpoints, hashes = (
                pa.concat_arrays([batch[name] for name in names for batch in chunk])
                for names in (("a", "b"), ("hash_a", "hash_b"))
            )
            # Index the nodes in hash order to avoid slow convergence on paths with sorted IDs.
            hash_order = np.argsort(hashes.to_numpy())
            encoded = endpoints.take(hash_order).dictionary_encode()
            node_indices = np.empty(len(endpoints), dtype=np.int64)
            node_indices[hash_order] = encoded.indices.to_numpy()
            pairs = node_indices.reshape(2, -1)

            parent = np.arange(len(encoded.dictionary))
            while (pairs[0] != pairs[1]).any():
                np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                pairs = parent[pairs]
            nodes = encoded.dictionary
            yield pa.record_batch({"node": nodes, "component": nodes.take(parent)})

    node_type = edges.schema["a"].dataType
    hashed = edges.withColumns({"hash_a": xxhash64("a"), "hash_b": xxhash64("b")})
    return hashed.mapInArrow(
        run_union_find, build_schema(node=node_type, component=node_type)
    )
