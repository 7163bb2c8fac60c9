"""Python kernels that each run on a bounded input within a Spark task.

This module imports nothing from the package, so it can be pickled by value and need not be installed on executors.
"""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to `node_count - 1`."""
    parent = np.arange(node_count)
    while not np.array_equal(left_roots := parent[left], right_roots := parent[right]):
        np.minimum.at(
            parent,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def kosaraju_scc(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to a representative of its strongly connected component using Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
        predecessors[target].append(source)

    postorder, visited = [], set()
    for start in list(successors):
        path = [] if start in visited else [start]
        visited.add(start)
        while path:
            if not successors[path[-1]]:
                postorder.append(path.pop())
            elif (node := successors[path[-1]].pop()) not in visited:
                visited.add(node)
                path.append(node)

    component_by_node = {}
    for root in reversed(postorder):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack.extend(predecessors[node])
    return component_by_node


def earliest_arrivals(
    edges: Iterable[tuple[str, str, int]], starts: Iterable[tuple[int, str]]
) -> dict[str, int]:
    """Return the earliest arrival time per node from `(time, node)` starts over `(source, target, time)` edges.

    Uses Dijkstra's algorithm. An edge can be traversed if its source is reached no later than the edge's time.
    """
    outgoing_edges = defaultdict(list)
    for source, target, time in edges:
        outgoing_edges[source].append((time, target))
    heap, arrival_times = sorted(starts), {}
    while heap:
        current_time, node = heapq.heappop(heap)
        arrival_times.setdefault(node, current_time)
        for time, target in outgoing_edges.pop(node, ()):
            if time >= current_time and target not in arrival_times:
                heapq.heappush(heap, (time, target))
    return arrival_times


def minhash_bands(texts: Sequence[str], bands: int, hashes_per_band: int) -> np.ndarray:
    """Return a `(len(texts), bands)` matrix of LSH buckets from the MinHashes of each text's trigrams.

    Every text must have at least three characters. The hash functions are identical across tasks.
    """
    ends = np.cumsum([len(text) for text in texts])
    code_points = np.frombuffer(
        "".join(texts).encode("utf-32-le") + bytes(8), "<u4"
    ).astype(np.uint64)
    trigrams = np.delete(
        code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:],
        np.concatenate([ends - 2, ends - 1]),
    )
    starts = np.concatenate([[0], ends[:-1]]) - 2 * np.arange(len(texts))

    multipliers = np.random.PCG64(0).random_raw((bands + 1, hashes_per_band + 2)) | 1
    for multiplier in multipliers[-1, :2]:
        trigrams *= multiplier
        trigrams ^= trigrams >> 32
    buckets = np.empty((bands, len(texts)), np.uint64)
    for band in range(bands):
        buckets[band] = band
        for multiplier in multipliers[band, :hashes_per_band]:
            buckets[band] = buckets[band] * multipliers[band, -1] + np.minimum.reduceat(
                trigrams * multiplier, starts
            )
    return buckets.T.astype(np.int64)
