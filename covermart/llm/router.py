"""Learned vector space partitioning from a bounded sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax classifier
trained on those partitions then routes all other vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from covermart.llm.vectors import l2_normalize

GRAPH_NEIGHBOURS = 10
# Maximum partition size, as a multiple of the mean partition size.
MAX_IMBALANCE = 1.1
REFINEMENT_PASSES = 3
TRAINING_STEPS = 60

_BATCH_SIZE = 512
_STEP_SIZE = 2.0
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class Router:
    """A linear classifier over L2-normalized vectors, with one column of ``weights`` per partition."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return l2_normalize(vectors) @ self.weights + self.bias

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, num_partitions: int) -> Router:
    points = l2_normalize(sample).astype(np.float32)
    graph = neighbour_graph(points)
    labels = balanced_partition(points, graph, num_partitions)
    # Use the neighbours' partitions as soft labels, so the ranking predicts where to find neighbours.
    targets = np.zeros((len(points), num_partitions), np.float32)
    np.add.at(
        targets, (np.arange(len(points))[:, None], labels[graph]), 1 / graph.shape[1]
    )
    return _train(points, targets)


def neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    k = min(GRAPH_NEIGHBOURS + 1, len(points))
    graph = np.empty((len(points), k), np.intp)
    for start in range(0, len(points), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        graph[batch] = np.argpartition(points[batch] @ points.T, -k, axis=1)[:, -k:]
    return graph


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Partition the graph by recursive PCA bisection of neighbourhood means, then greedily reduce the edge cut."""
    labels = np.zeros(len(points), np.intp)
    local_means = points[graph].mean(axis=1)
    stack = [(np.arange(len(points)), num_partitions)]
    while stack:
        nodes, count = stack.pop()
        if count > 1:
            centred = local_means[nodes] - local_means[nodes].mean(axis=0)
            axis = np.linalg.svd(centred, full_matrices=False).Vh[0]
            lower, upper = np.split(
                nodes[np.argsort(centred @ axis)], [len(nodes) * (count // 2) // count]
            )
            labels[upper] += count // 2
            stack += [(lower, count // 2), (upper, count - count // 2)]

    sizes = np.bincount(labels, minlength=num_partitions)
    mean_size = len(points) / num_partitions
    for _ in range(REFINEMENT_PASSES):
        for node, neighbours in enumerate(graph):
            current = labels[node]
            edge_counts = np.bincount(labels[neighbours], minlength=num_partitions)
            best = np.argmax(
                edge_counts * (sizes < math.ceil(mean_size * MAX_IMBALANCE))
            )
            stays_balanced = (
                sizes[best] < mean_size * MAX_IMBALANCE
                and sizes[current] > mean_size / MAX_IMBALANCE
            )
            if edge_counts[best] > edge_counts[current] and stays_balanced:
                labels[node] = best
                sizes[current], sizes[best] = sizes[current] - 1, sizes[best] + 1
    return labels


def _train(points: np.ndarray, targets: np.ndarray) -> Router:
    """Fit softmax regression by gradient descent, scaling the inputs to keep the fixed step size stable."""
    mean = points.mean(axis=0)
    scale = max(float(np.linalg.norm(points - mean, 2)) / math.sqrt(len(points)), 1e-6)
    inputs = np.column_stack(
        ((points - mean) / scale, np.ones(len(points), np.float32))
    )
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(TRAINING_STEPS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        velocity = (
            _MOMENTUM * velocity
            + inputs.T @ errors / len(inputs)
            + _WEIGHT_DECAY * weights
        )
        weights -= _STEP_SIZE * velocity
    coefficients = weights[:-1].astype(np.float64) / scale
    return Router(coefficients, weights[-1] - mean @ coefficients)
