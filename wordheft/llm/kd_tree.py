"""A k-d tree for incremental nearest-neighbor search."""

import heapq
from collections.abc import Iterator

import numpy as np


def squared_distances_to_boxes(
    point: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from a point to each bounding box, or 0 if the box contains it."""
    deltas = np.minimum(np.maximum(point, low), high) - point
    return (deltas * deltas).sum(axis=1)


class KdTree:
    """A complete k-d tree with median splits on the widest axis, stored in binary heap layout.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 512):
        self._first_leaf = 1 << ((len(points) - 1) // max(leaf_size, 2)).bit_length()
        self._low, self._high = np.zeros((2, 2 * self._first_leaf, points.shape[1]))
        self._split_side = np.zeros(self._first_leaf, np.int64)
        self._rows = {1: np.arange(len(points))}
        for node in range(1, 2 * self._first_leaf):
            node_points = points[self._rows[node]]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._first_leaf:
                split_axis = self._split_side[node] = np.argmax(
                    self._high[node] - self._low[node]
                )
                sorted_rows = self._rows.pop(node)[
                    np.argsort(node_points[:, split_axis], kind="stable")
                ]
                self._rows[2 * node], self._rows[2 * node + 1] = np.array_split(
                    sorted_rows, 2
                )
        self._points = {leaf: points[rows] for leaf, rows in self._rows.items()}

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point falls into. The points need not be in the tree."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._first_leaf.bit_length() - 1):
            split_axis = self._split_side[nodes]
            nodes = 2 * nodes + (
                points[np.arange(len(points)), split_axis]
                > self._high[2 * nodes, split_axis]
            )
        return nodes

    def browse(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and squared distances for all points, nearest first.

        Nodes are visited best-first, and a point is yielded once no unvisited node can contain a
        closer one (Hjaltason and Samet, "Distance browsing in spatial databases", TODS 1999).
        The number of leaves visited doubles with each batch.
        """
        heap = [(0.0, 1)]
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        leaves_per_batch = 1
        while heap:
            leaves = self._open_leaves(heap, query, leaves_per_batch)
            deltas = np.concatenate([self._points[leaf] for leaf in leaves]) - query
            rows = np.concatenate([rows, *(self._rows[leaf] for leaf in leaves)])
            distances = np.concatenate(
                (distances, np.einsum("ij,ij->i", deltas, deltas))
            )
            is_ready = distances <= (heap[0][0] if heap else np.inf)
            ready_indices = np.flatnonzero(is_ready)
            if len(ready_indices):
                ready_indices = ready_indices[np.argsort(distances[ready_indices])]
                yield rows[ready_indices], distances[ready_indices]
                rows = rows[~is_ready]
                distances = distances[~is_ready]
            leaves_per_batch *= 2

    def _open_leaves(
        self, heap: list[tuple[float, int]], query: np.ndarray, max_leaves: int
    ) -> list[int]:
        leaves: list[int] = []
        while heap and len(leaves) < max_leaves:
            _, node = heapq.heappop(heap)
            if node >= self._first_leaf:
                leaves.append(node)
                continue
            children = slice(2 * node, 2 * node + 2)
            distances = squared_distances_to_boxes(
                query, self._low[children], self._high[children]
            )
            for child, distance in enumerate(distances.tolist(), 2 * node):
                heapq.heappush(heap, (distance, child))
        return leaves
