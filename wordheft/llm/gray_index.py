"""A hierarchical index over 64-bit fingerprints for finding all pairs within a Hamming distance.

Fingerprints are sorted by Gray code rank, so adjacent ones share many bits. Consecutive
fingerprints are grouped into nodes, and consecutive nodes into parent nodes. A bit shared by an
entire subtree is stored only in the highest such node. A search accumulates the Hamming distance
as it descends and prunes a subtree once the threshold is exceeded (Tang et al., "Efficient
processing of Hamming-distance-based similarity-search queries over MapReduce", EDBT 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from wordheft.llm.ragged import ragged_arange
from wordheft.operators.graphs import union_roots

_FANOUT = 4
# Maximum number of (fingerprint, node) pairs processed in one search step.
_FRONTIER = 128 * 1024


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


@dataclass(frozen=True)
class _Level:
    """One tree level.

    The leaves under node ``i`` end at index ``last[i]`` and match ``pattern[i]`` on ``mask[i]``.
    """

    bucket: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray
    last: np.ndarray
    first_child: np.ndarray | None = None

    def parents(self) -> "_Level":
        """Build the parent level, in which each node holds the bits shared by its children."""
        index_in_bucket = np.arange(len(self.bucket)) - np.searchsorted(
            self.bucket, self.bucket
        )
        group_starts = np.flatnonzero(index_in_bucket % _FANOUT == 0)
        set_in_any = np.bitwise_or.reduceat(self.pattern, group_starts)
        set_in_all = np.bitwise_and.reduceat(self.pattern, group_starts)
        shared_mask = np.bitwise_and.reduceat(self.mask, group_starts) & ~(
            set_in_any ^ set_in_all
        )
        bounds = np.append(group_starts, len(self.bucket))
        return _Level(
            self.bucket[group_starts],
            shared_mask,
            set_in_all,
            self.last[bounds[1:] - 1],
            bounds,
        )


class GrayIndex:
    """An index with one tree per bucket. Fingerprints in different buckets are never compared."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        self._rows = np.lexsort((gray_rank(fingerprints), buckets))
        self._leaves = fingerprints[self._rows]
        full_mask = ~np.zeros_like(self._leaves)
        level = _Level(
            buckets[self._rows], full_mask, self._leaves, np.arange(len(self._rows))
        )
        unique_buckets, self._tree_of_leaf = np.unique(
            level.bucket, return_inverse=True
        )
        self._levels: list[_Level] = []
        while len(level.bucket) > len(unique_buckets):
            parent_level = level.parents()
            parent_mask = np.repeat(
                parent_level.mask, np.diff(parent_level.first_child)
            )
            self._levels.append(replace(level, mask=level.mask & ~parent_mask))
            level = parent_level
        self._levels.append(level)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of same-bucket row pairs within Hamming distance ``max_distance``."""
        leaves = np.arange(len(self._leaves))
        # Every leaf matches its own root, so distances start at zero.
        nodes, distances = self._tree_of_leaf, np.zeros_like(leaves, np.uint8)
        stack = [(len(self._levels) - 1, leaves, nodes, distances)]
        while stack:
            height, leaves, nodes, distances = stack.pop()
            if len(leaves) > _FRONTIER:
                halves = (
                    np.array_split(column, 2) for column in (leaves, nodes, distances)
                )
                stack.extend((height, *half) for half in zip(*halves))
            elif height == 0:
                is_pair = leaves != nodes
                yield self._rows[leaves[is_pair]], self._rows[nodes[is_pair]]
            else:
                first_child = self._levels[height].first_child
                child_level = self._levels[height - 1]
                child_offsets = ragged_arange(
                    first_child[nodes + 1] - first_child[nodes]
                )
                parents = child_offsets.owners()
                leaves, nodes = (
                    leaves[parents],
                    first_child[nodes[parents]] + child_offsets.values,
                )
                diff_bits = (
                    self._leaves[leaves] ^ child_level.pattern[nodes]
                ) & child_level.mask[nodes]
                distances = distances[parents] + np.bitwise_count(diff_bits)
                # Compare each leaf only with later leaves so that each pair is emitted once.
                is_candidate = (distances <= max_distance) & (
                    child_level.last[nodes] > leaves
                )
                stack.append(
                    (
                        height - 1,
                        leaves[is_candidate],
                        nodes[is_candidate],
                        distances[is_candidate],
                    )
                )


def find_spanning_edges(
    fingerprints: np.ndarray, buckets: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint, preserving the close pairs' connected components."""
    unique_fingerprints, node_of_row = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    for left, right in GrayIndex(fingerprints, buckets).close_pairs(max_distance):
        roots = union_roots(roots, node_of_row[left], node_of_row[right])
    is_non_root = roots != np.arange(len(unique_fingerprints))
    return unique_fingerprints[is_non_root], unique_fingerprints[roots[is_non_root]]
