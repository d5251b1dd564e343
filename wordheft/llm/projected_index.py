"""Search one shard of vectors using a k-d tree over their Gaussian random projections.

The squared distance between two projections, divided by that between their unit vectors, follows a
chi-square distribution. A query verifies candidates in order of projected distance and terminates
early once the remaining ones are unlikely to be closer than its k-th best match (Sun et al.,
"SRS: solving c-approximate nearest neighbor queries in high dimensional Euclidean space with a
tiny index", VLDB 2014).
"""

import math

import numpy as np
import pyarrow as pa

from wordheft.llm.kd_tree import KdTree

_INITIAL_BATCH_SIZE = 64
# Squared distances below this are rounding error between vectors with the same direction.
_SAME_DIRECTION_TOLERANCE = 1e-12


class RandomProjection:
    """A Gaussian random projection and its early termination radius for a given ``confidence``."""

    def __init__(self, dimensions: int, confidence: float, seed: int):
        self.dimensions, self._seed = dimensions, seed
        self._stop_ratio = chi_square_quantile(confidence, dimensions)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Return the projections of the L2-normalized rows."""
        rng = np.random.default_rng(self._seed)
        directions = rng.normal(size=(vectors.shape[1], self.dimensions))
        return vectors @ directions / np.linalg.norm(vectors, axis=1, keepdims=True)

    def radius(self, cosine: float) -> float:
        """Return the squared projected radius likely to contain a vector with this similarity."""
        return self._stop_ratio * max(2 - 2 * cosine, _SAME_DIRECTION_TOLERANCE)


class ProjectedIndex:
    """An in-memory vector index. ``verified`` counts the exact similarities computed by searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: RandomProjection
    ):
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._norms = np.linalg.norm(vectors, axis=1)
        self._tree = KdTree(projection.points(vectors))
        self.verified = 0

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        point: np.ndarray,
        min_score: float,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and cosine similarities of the top ``k`` found before early termination.

        ``point`` is the query's projection. ``min_score`` is the k-th best similarity known so
        far; candidates that score below it are discarded.
        """
        norm = np.linalg.norm(query)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        radius = self._projection.radius(min_score)
        batch_size = _INITIAL_BATCH_SIZE
        for rows, distances in self._tree.browse(point):
            while len(rows):
                if distances[0] > radius:
                    return ids, scores
                count = min(batch_size, np.searchsorted(distances, radius, "right"))
                batch = rows[:count]
                rows = rows[count:]
                distances = distances[count:]
                # Unlike a matrix product, einsum gives bit-identical results for identical rows.
                dots = np.einsum("ij,j->i", self._vectors[batch], query)
                cosines = dots / (self._norms[batch] * norm)
                self.verified += count
                is_candidate = (cosines >= min_score) & (self._ids[batch] != query_id)
                ids = np.concatenate((ids, self._ids[batch[is_candidate]]))
                scores = np.concatenate((scores, cosines[is_candidate]))
                top_indices = np.lexsort((ids, -scores))[:k]
                ids = ids[top_indices]
                scores = scores[top_indices]
                batch_size = batch_size + 3 * count
                if len(ids) == k:
                    min_score = scores[-1]
                    radius = self._projection.radius(scores[-1])
        return ids, scores


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix.

    Each row is scaled by a power of two to avoid overflow or underflow when squaring.
    """
    matrix = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""
    if not 0 < probability <= 1:
        raise ValueError("the probability must be above 0 and at most 1")
    if probability == 1:
        return math.inf
    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        # Series expansion of the regularized lower incomplete gamma function.
        shapes = (degrees_of_freedom / 2 + term for term in range(int(middle) + 100))
        log_terms = (
            shape * math.log(middle / 2) - math.lgamma(shape + 1) for shape in shapes
        )
        cdf = sum(math.exp(log_term - middle / 2) for log_term in log_terms)
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high
