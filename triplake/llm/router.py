"""Learned vector space partitioning for nearest-neighbour search (based on Dong et al., 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A softmax
classifier is then trained on the partition labels so that it can route any other vector.
"""

from dataclasses import dataclass

import numpy as np

from triplake.llm.batches import lengths_to_offsets
from triplake.llm.learning import Adam, softmax

_NEIGHBOURS = 10
_ROWS_PER_STEP = 256
# Maximum relative deviation of a partition's size from the mean.
_IMBALANCE = 0.1
_SWEEPS = 30
_TRAINING_STEPS = 600


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors without overflow or underflow. Zero vectors remain zero."""
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 5e-324)
    norms = np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    return (scaled / norms).astype(np.float32)


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier that maps normalised vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each partition for each vector."""
        return normalise_vectors(vectors) @ self.weights + self.bias


def train_router(sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
    """Train a router on `sample`, which must contain at least `num_partitions` vectors."""
    if num_partitions == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    points = normalise_vectors(sample)
    neighbours = build_knn_graph(points)
    labels = balanced_partition(points, neighbours, num_partitions, rng)

    mean = points.mean(axis=0)
    std = max(float((points - mean).std()), 1e-6)
    inputs = (points - mean) / std
    weights = np.zeros((points.shape[1], num_partitions))
    bias = np.zeros(num_partitions)
    optimiser = Adam({"weights": weights, "bias": bias}, rate=0.05)
    # Use soft targets that include the neighbours' partitions, since a query must probe those too.
    targets = labels[np.column_stack([np.arange(len(points)), neighbours])]
    for step in range(_TRAINING_STEPS):
        batch = rng.integers(len(points), size=_ROWS_PER_STEP)
        errors = softmax(inputs[batch] @ weights + bias, axis=1)
        np.subtract.at(
            errors,
            (np.arange(len(batch))[:, None], targets[batch]),
            1 / targets.shape[1],
        )
        optimiser.rate = 0.05 * (1 - step / _TRAINING_STEPS)
        optimiser.step(
            {"weights": inputs[batch].T @ errors, "bias": errors.sum(axis=0)}
        )
    return Router(weights / std, bias - mean @ weights / std)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours by inner product, excluding itself."""
    k, batches = min(_NEIGHBOURS, len(points) - 1), []
    for start in range(0, len(points), _ROWS_PER_STEP):
        scores = points[start : start + _ROWS_PER_STEP] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        batches.append(np.argpartition(scores, -k, axis=1)[:, -k:].copy())
    return np.concatenate(batches)


def balanced_partition(
    points: np.ndarray,
    neighbours: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign each point to a partition using size-constrained label propagation.

    Starts from an even split. Each iteration samples about a third of the points and proposes
    moving each to the most common partition among its neighbours. Moves are accepted in descending
    order of gain, subject to the partition size limits.
    """
    labels = np.empty(len(points), np.int64)
    for partition, indices in enumerate(
        _bisect_recursively(points, np.arange(len(points)), num_partitions)
    ):
        labels[indices] = partition
    point_ids = np.repeat(np.arange(len(points)), neighbours.shape[1])
    src = np.append(point_ids, neighbours)
    dst = np.append(neighbours, point_ids)
    mean_size = len(points) / num_partitions
    min_size = np.floor(mean_size * (1 - _IMBALANCE))
    max_size = np.ceil(mean_size * (1 + _IMBALANCE))

    for _ in range(_SWEEPS):
        edge_mask = (rng.random(len(points)) < 1 / 3)[src]
        pair_keys, votes = np.unique_counts(
            src[edge_mask] * num_partitions + labels[dst[edge_mask]]
        )
        by_votes = np.lexsort(
            (-votes - rng.random(len(votes)), pair_keys // num_partitions)
        )
        best = by_votes[
            np.flatnonzero(np.diff(pair_keys // num_partitions, prepend=-1))
        ]
        nodes, targets = np.divmod(pair_keys[best], num_partitions)
        gains = votes[best] - np.bincount(src, labels[src] == labels[dst])[nodes]
        order = np.argsort(-gains, kind="stable")[: np.count_nonzero(gains > 0)]
        nodes = nodes[order]
        targets = targets[order]
        sizes = np.bincount(labels, minlength=num_partitions)
        accepted = _cumcount(targets) < (max_size - sizes)[targets]
        nodes = nodes[accepted]
        targets = targets[accepted]
        accepted = _cumcount(labels[nodes]) < (sizes - min_size)[labels[nodes]]
        labels[nodes[accepted]] = targets[accepted]
    return labels


def _cumcount(keys: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each element in `keys`."""
    order = np.argsort(keys, kind="stable")
    ranks = np.empty_like(keys)
    ranks[order] = (
        np.arange(len(keys)) - lengths_to_offsets(np.bincount(keys))[keys[order]]
    )
    return ranks


def _bisect_recursively(
    points: np.ndarray, indices: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Split `indices` evenly by recursive bisection along the first principal component."""
    if num_partitions == 1:
        return [indices]
    centred = points[indices] - points[indices].mean(axis=0)
    projections = centred @ centred[np.argmax(np.square(centred).sum(axis=1))]
    for _ in range(10):
        projections = centred @ (
            projections / (np.abs(projections).max() + 1e-30) @ centred
        )
    lower, upper = np.split(
        indices[np.argsort(projections)],
        [len(indices) * (num_partitions // 2) // num_partitions],
    )
    return _bisect_recursively(
        points, lower, num_partitions // 2
    ) + _bisect_recursively(points, upper, num_partitions - num_partitions // 2)
