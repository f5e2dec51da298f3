"""Label the nodes of a small graph using a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the min cut with the smallest source side.

    A positive terminal is the capacity from the source to that node; a negative one is the capacity
    from the node to the sink. Edges are undirected `(node, node, capacity)` tuples.

    Each phase runs a breadth-first search from all nodes with residual source capacity, then
    augments along the shortest path to each reached node with residual sink capacity. If there is
    no such path, the flow is maximal and the visited nodes form the source side.
    """
    excess = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    while True:
        queue = [node for node, supply in enumerate(excess) if supply > 0]
        parents, sinks = dict.fromkeys(queue), []
        for node in queue:
            for neighbor, capacity in residual[node].items():
                if capacity and neighbor not in parents:
                    parents[neighbor] = node
                    (sinks if excess[neighbor] < 0 else queue).append(neighbor)
        if not sinks:
            return [node in parents for node in range(len(excess))]

        for sink in sinks:
            path, start = [], sink
            while parents[start] is not None:
                path.append((parents[start], start))
                start = parents[start]
            flow = min(excess[start], -excess[sink], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[sink] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
