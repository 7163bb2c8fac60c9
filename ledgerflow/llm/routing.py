"""Learned space partitions, based on Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions".

The k-NN graph of a sample is split into balanced partitions that cut few edges. A softmax classifier is then
trained to predict the partitions of a vector's neighbours, which extends the partitioning to the whole space.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from ledgerflow.llm.arrays import is_run_start, position_in_run
from ledgerflow.llm.training import log_softmax, minimize

_GRAPH_NEIGHBOURS = 10
_SAMPLE_ROWS_PER_PARTITION = 48
_HOLDOUT_FRACTION = 1 / 6


@dataclass(frozen=True)
class Router:
    """A partition classifier and the number of top-ranked partitions to probe per query."""

    centre: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def ranked_partitions(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's partitions in descending order of probability.

        Vectors whose dimension differs from the router's go to one fallback partition per dimension.
        """
        if vectors.shape[1] != len(self.centre):
            return np.full((len(vectors), 1), -vectors.shape[1])
        return np.argsort(
            -((vectors - self.centre) @ self.weights + self.bias), axis=1, kind="stable"
        )


def fit_router(sample: np.ndarray, recall: float) -> Router:
    """Fit a router on randomly ordered vectors, tuning the probe count to reach `recall` on a holdout set."""
    n_holdout = int(len(sample) * _HOLDOUT_FRACTION)
    train_vectors = sample[n_holdout:]
    depth = (len(train_vectors) // _SAMPLE_ROWS_PER_PARTITION).bit_length() - 1
    if depth < 1:
        return Router(
            np.zeros(sample.shape[1]),
            np.zeros((sample.shape[1], 1)),
            np.zeros(1),
            probes=1,
        )
    graph = _build_knn_graph(train_vectors, len(train_vectors))
    router = _fit_classifier(train_vectors, graph, partition_graph(graph, depth))

    partition_ids = router.ranked_partitions(sample)[:, 0]
    partition_ranks = np.argsort(router.ranked_partitions(sample[:n_holdout]), axis=1)
    probes_needed = (
        np.take_along_axis(
            partition_ranks, partition_ids[_build_knn_graph(sample, n_holdout)], axis=1
        )
        + 1
    )
    return replace(
        router, probes=int(np.quantile(probes_needed, recall, method="higher"))
    )


def partition_graph(graph: np.ndarray, depth: int) -> np.ndarray:
    """Recursively bisect the graph `depth` times into partitions whose sizes differ by at most one.

    Row i of `graph` lists the neighbours of node i. Each partition is split at the median of its Fiedler vector,
    and the cut is then refined by moving nodes to their neighbours' side.
    """
    n_nodes = len(graph)
    nodes = np.repeat(np.arange(n_nodes), graph.shape[1])
    src = np.concatenate([nodes, graph.ravel()])
    dst = np.concatenate([graph.ravel(), nodes])
    partition_ids = np.zeros(n_nodes, np.int64)
    rng = np.random.default_rng(0)
    for _ in range(depth):
        is_internal_edge = partition_ids[src] == partition_ids[dst]
        src = src[is_internal_edge]
        dst = dst[is_internal_edge]
        degree = np.bincount(src, minlength=n_nodes) + 1
        partition_sizes = np.bincount(partition_ids)
        scores = rng.normal(size=n_nodes)
        for _ in range(80):
            scores = (scores + np.bincount(src, scores[dst], n_nodes)) / degree
            scores -= (np.bincount(partition_ids, scores) / partition_sizes)[
                partition_ids
            ]
            scores /= (
                np.sqrt(np.bincount(partition_ids, scores**2) / partition_sizes)[
                    partition_ids
                ]
                + 1e-12
            )
        for _ in range(12):
            scores = scores / 2 + np.bincount(
                src, _upper_half_mask(partition_ids, scores)[dst] - 0.5, n_nodes
            )
        partition_ids = 2 * partition_ids + _upper_half_mask(partition_ids, scores)
    return partition_ids


def _upper_half_mask(partition_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.lexsort([values, partition_ids])
    mask = np.empty(len(partition_ids), np.int64)
    mask[order] = (
        position_in_run(is_run_start(partition_ids[order]))
        >= np.bincount(partition_ids)[partition_ids[order]] // 2
    )
    return mask


def _build_knn_graph(vectors: np.ndarray, n_queries: int) -> np.ndarray:
    """Return the nearest neighbour indices of the first `n_queries` vectors, excluding self-matches."""
    vectors = vectors - vectors.mean(axis=0)
    half_sq_norms = np.sum(vectors**2, axis=1) / 2
    neighbours = []
    for rows in np.array_split(np.arange(n_queries), n_queries // 256 + 1):
        distances = half_sq_norms - vectors[rows] @ vectors.T
        distances[np.arange(len(rows)), rows] = np.inf
        neighbours.append(
            np.argpartition(distances, _GRAPH_NEIGHBOURS, axis=1)[
                :, :_GRAPH_NEIGHBOURS
            ].copy()
        )
    return np.concatenate(neighbours)


def _fit_classifier(
    vectors: np.ndarray, graph: np.ndarray, partition_ids: np.ndarray
) -> Router:
    n_partitions = partition_ids.max() + 1
    centre = vectors.mean(axis=0)
    scale = np.std(vectors - centre) + 1e-300
    inputs = (vectors - centre) / scale
    targets = np.zeros((len(vectors), n_partitions))
    np.add.at(
        targets,
        (
            np.arange(len(vectors))[:, None],
            np.column_stack([partition_ids, partition_ids[graph]]),
        ),
        1,
    )
    targets /= targets.sum()

    def objective(weights: np.ndarray, bias: np.ndarray) -> tuple:
        log_probabilities = log_softmax(inputs @ weights + bias)
        errors = np.exp(log_probabilities) / len(inputs) - targets
        loss = 1e-4 * np.sum(weights**2) - np.sum(targets * log_probabilities)
        return loss, inputs.T @ errors + 2e-4 * weights, errors.sum(axis=0)

    weights, bias = minimize(
        objective,
        [np.zeros((vectors.shape[1], n_partitions)), np.zeros(n_partitions)],
        steps=30,
    )
    return Router(centre, weights / scale, bias, probes=n_partitions)
