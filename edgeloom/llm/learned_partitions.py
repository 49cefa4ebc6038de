"""Learned partitioning of a vector space from a k-NN graph (Dong et al., 2020).

The k-NN graph of a sample is split into balanced partitions with few edges between them. A softmax
classifier is then trained to predict the partitions of a vector's neighbours, which extends the
partitioning to unseen vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 10
SAMPLE_ROWS_PER_PART = 16
MAX_IMBALANCE = 1.1

_REFINEMENT_SWEEPS = 20
_TRAINING_STEPS = 60
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier that assigns vectors to partitions by their direction."""

    weights: np.ndarray
    biases: np.ndarray

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return len(self.biases)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return np.argmax(self.appeals(vectors), axis=1)

    def appeals(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's log-odds for every partition, relative to the most probable one."""
        logits = normalize_vectors(vectors) @ self.weights + self.biases
        return logits - logits.max(axis=1, keepdims=True)

    def to_bytes(self) -> bytes:
        """Serialize the weights, followed by the biases, as float32."""
        return np.vstack([self.weights, self.biases]).astype(np.float32).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, dimensions: int) -> Router:
        """Deserialize the output of :meth:`to_bytes` for vectors with the given ``dimensions``."""
        values = np.frombuffer(data, np.float32).reshape(dimensions + 1, -1)
        return cls(values[:-1], values[-1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero ``vectors`` to unit length."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def fit_router(sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
    """Fit a router with ``num_partitions`` partitions to a non-empty ``sample``; fewer if it is small."""
    points = normalize_vectors(sample)
    num_partitions = max(1, min(num_partitions, len(points) // SAMPLE_ROWS_PER_PART))
    graph = build_knn_graph(points, GRAPH_NEIGHBOURS)
    labels = partition_graph(points, graph, num_partitions, seed)
    neighbourhood_labels = np.column_stack([labels, labels[graph]])
    rows = np.repeat(np.arange(len(points)), neighbourhood_labels.shape[1])
    soft_labels = (
        _count_pairs(rows, neighbourhood_labels.ravel(), len(points), num_partitions)
        / neighbourhood_labels.shape[1]
    )
    return _fit_softmax(points, soft_labels)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbours, or all if there are fewer."""
    degree = min(degree, len(points) - 1)
    neighbour_batches = []
    for start in range(0, len(points), _ROWS_PER_BATCH):
        distances = -points[start : start + _ROWS_PER_BATCH] @ points.T
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbour_batches.append(
            np.argpartition(distances, degree, axis=1)[:, :degree].copy()
        )
    return np.vstack(neighbour_batches)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int, seed: int = 0
) -> np.ndarray:
    """Return each point's partition, with sizes capped at ``MAX_IMBALANCE`` times the mean, rounded up.

    Starting from a balanced spatial split, points move to the partition that contains most of their
    graph neighbours, in descending order of gain, as long as that partition has spare capacity.
    """
    labels = _bisect_recursively(points, num_partitions)
    capacity = math.ceil(MAX_IMBALANCE * len(points) / num_partitions)
    point_ids = np.arange(len(points))
    sources = np.repeat(point_ids, graph.shape[1])
    edge_src = np.append(sources, graph)
    edge_dst = np.append(graph, sources)
    rng = np.random.default_rng(seed)
    for _ in range(_REFINEMENT_SWEEPS):
        votes = _count_pairs(edge_src, labels[edge_dst], len(points), num_partitions)
        best_labels = votes.argmax(axis=1)
        gain = votes[point_ids, best_labels] - votes[point_ids, labels]
        # Move a random half per sweep; if all moved at once, neighbours would just swap partitions.
        candidates = np.flatnonzero((gain > 0) & (rng.random(len(points)) < 0.5))
        sizes = np.bincount(labels, minlength=num_partitions)
        for point in candidates[np.argsort(-gain[candidates], kind="stable")]:
            if sizes[best_labels[point]] < capacity:
                sizes[labels[point]] -= 1
                sizes[best_labels[point]] += 1
                labels[point] = best_labels[point]
    return labels


def _bisect_recursively(points: np.ndarray, num_partitions: int) -> np.ndarray:
    """Split points into equal-sized partitions by recursive bisection along the principal axis."""
    labels = np.zeros(len(points), np.int64)
    if num_partitions > 1:
        centred = points - points.mean(axis=0)
        principal_axis = centred[0]
        for _ in range(8):
            principal_axis = (centred @ principal_axis) @ centred
            principal_axis /= np.linalg.norm(principal_axis) or 1
        half = num_partitions // 2
        low, high = np.split(
            np.argsort(centred @ principal_axis), [len(points) * half // num_partitions]
        )
        labels[low] = _bisect_recursively(points[low], half)
        labels[high] = half + _bisect_recursively(points[high], num_partitions - half)
    return labels


def _count_pairs(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, num_cols: int
) -> np.ndarray:
    return np.bincount(
        rows * num_cols + columns, minlength=num_rows * num_cols
    ).reshape(num_rows, num_cols)


def _fit_softmax(points: np.ndarray, targets: np.ndarray) -> Router:
    """Minimise the cross-entropy against ``targets`` using gradient descent with momentum."""
    centre = points.mean(axis=0)
    # Scale so that no direction has variance above 1, which keeps a learning rate of 1 stable.
    scale = np.linalg.norm(points - centre, 2) / math.sqrt(len(points)) or 1.0
    inputs = np.column_stack(
        [(points - centre) / scale, np.ones(len(points), np.float32)]
    )
    weights, velocity = np.zeros((2, inputs.shape[1], targets.shape[1]), np.float32)
    targets = targets.astype(np.float32)
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        probabilities = np.exp(logits - logits.max(axis=1, keepdims=True))
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        velocity = 0.9 * velocity + inputs.T @ (targets - probabilities) / len(points)
        weights = weights + velocity
    coefficients = weights[:-1] / scale
    return Router(coefficients, weights[-1] - centre @ coefficients)
