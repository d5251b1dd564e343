"""Spherical k-means on sparse vectors, with distributed centroids.

Centroids have one dimension per vocabulary term, so they are never collected or broadcast. Each
iteration sums the member vectors per term and joins the sums back to the documents.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from wordheft.functions.rounding import COSINE_DECIMALS, to_fixed_point
from wordheft.operators.joins import skew_aware_join, size_aware_join
from wordheft.operators.ordering import top_k
from wordheft.operators.piles import held
from wordheft.operators.products import BLOCK_COL, CentroidProducts, centre_products
from wordheft.sources.scratch import LoopState, Snapshot, parquet_snapshot


@dataclass(frozen=True)
class SphericalKMeans:
    """Deterministically groups documents into ``k`` clusters by cosine similarity.

    The rare words of a short text occur in no other document, so its own contribution to the
    centroid would keep it in its initial cluster. The first ``free_steps`` iterations therefore
    compare each document with leave-one-out centroids. Standard iterations follow until the
    fraction of documents closer to another centroid is at most ``tolerance``; they are skipped
    if ``tolerance`` is None.
    """

    k: int
    free_steps: int = 6
    tolerance: float | None = 0.02
    max_steps: int = 100
    seed: int = 0

    def fit(
        self, vectors: Snapshot, docs: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``cluster_no`` to ``docs``, and the ``cosine`` to its centroid if a tolerance is set.

        ``vectors`` has ``doc_id``, ``term`` and L2-normalized ``weight``. ``docs`` lists the
        documents to cluster, with the number of identical documents each represents in ``twins``.
        Each ``by`` group is clustered independently and uses all clusters where possible.
        """
        assignments = self._deal(docs.select(*by, "doc_id", "twins"), by)
        columns = assignments.columns
        with centre_products(
            vectors, assignments, by
        ) as products, ExitStack() as cache:
            iteration, assignments = (
                _KMeansIteration(self.k, by, products, cache),
                products.docs,
            )
            for step in range(self.free_steps):
                assignments = iteration.move(
                    iteration.measure(assignments, step), iteration.best_without
                )
            if self.tolerance is None:
                return assignments.select(*columns)
            for step in range(self.free_steps, self.max_steps):
                scored = iteration.measure(assignments, step)
                if iteration.restless_share(scored) <= self.tolerance:
                    converged = scored.select(
                        *columns, iteration.own_cosine.alias("cosine")
                    )
                    return parquet_snapshot(converged).frame
                assignments = iteration.move(scored, iteration.best)
        raise RuntimeError(f"k-means did not settle within {self.max_steps} iterations")

    def _deal(self, docs: DataFrame, by: Sequence[str]) -> DataFrame:
        """Assign initial clusters by hash, with ``k`` seed documents so that none is empty."""
        doc_hash = xxhash64(lit(self.seed), "doc_id")
        seed_docs = top_k(docs, by, [doc_hash], self.k).select("doc_id", "rank_no")
        cluster_no = coalesce(
            col("rank_no") - 1, pmod(doc_hash, lit(self.k)).cast("int")
        )
        ranked = size_aware_join(docs, seed_docs, ["doc_id"], "left")
        return ranked.withColumn("cluster_no", cluster_no).drop("rank_no")


class _KMeansIteration:
    """The steps of a k-means iteration, with column expressions built once and reused."""

    def __init__(
        self, k: int, by: Sequence[str], products: CentroidProducts, cache: ExitStack
    ):
        self._clusters = range(k)
        self._by = by
        self._products = products
        self._cache = cache
        self._state = LoopState()

    def measure(self, assignments: DataFrame, step: int) -> DataFrame:
        """Add the dot product with each centroid, plus ``squared_norms`` and ``keepers`` arrays."""
        scored = self._products.with_dots(assignments, len(self._clusters))
        self._cache.close()
        self._cache.enter_context(held(scored))
        scored = scored.withColumn("lot", xxhash64("doc_id", lit(str(step))))
        totals = scored.groupBy(*self._by).agg(
            *(v.alias(name) for name, v in self._totals.items())
        )
        if self._by:
            return skew_aware_join(scored, totals, self._by)
        return scored.crossJoin(broadcast(totals))

    def move(self, scored: DataFrame, new_cluster: Column) -> DataFrame:
        """Reassign documents, pinning the lowest hash in each cluster so none becomes empty."""
        pinned_cluster = when(expr("lot = keepers[cluster_no]"), col("cluster_no"))
        cluster_no = pinned_cluster.otherwise(new_cluster).alias("cluster_no")
        reassigned = scored.select(*self._by, "doc_id", "twins", cluster_no, BLOCK_COL)
        return self._state.advance(reassigned).frame

    def restless_share(self, scored: DataFrame) -> float:
        """Return the fraction of documents closer to another centroid than to their own."""
        misassigned = when(self.best != col("cluster_no"), col("twins"))
        return scored.select(F.sum(misassigned) / F.sum("twins")).first()[0] or 0.0

    @cached_property
    def best(self) -> Column:
        """The cluster with the nearest centroid."""
        return self._closest([self._cosine(i, lit(0)) for i in self._clusters])

    @cached_property
    def best_without(self) -> Column:
        """The cluster with the nearest centroid, excluding the document from its own cluster."""
        return self._closest(
            [self._cosine(i, self._twins_in(i)) for i in self._clusters]
        )

    @cached_property
    def own_cosine(self) -> Column:
        """The cosine similarity between the document and its cluster's centroid."""
        return array(*(self._cosine(i, lit(0)) for i in self._clusters))[
            col("cluster_no")
        ]

    @cached_property
    def _totals(self) -> dict[str, Column]:
        # A centroid's dot products with its members sum to its squared norm.
        squared_norms = [
            F.sum(col(f"dot_{i}") * self._twins_in(i)) for i in self._clusters
        ]
        min_hashes = [
            F.min(when(col("cluster_no") == i, col("lot"))) for i in self._clusters
        ]
        return {"squared_norms": array(squared_norms), "keepers": array(min_hashes)}

    @staticmethod
    def _twins_in(cluster_no: int) -> Column:
        return when(col("cluster_no") == cluster_no, col("twins")).otherwise(0)

    @staticmethod
    def _cosine(cluster_no: int, num_excluded: Column) -> Column:
        dot = col(f"dot_{cluster_no}")
        squared_norm = col("squared_norms")[cluster_no] - num_excluded * (
            2 * dot - num_excluded
        )
        # The centroid of a non-empty cluster has a norm of at least 1.
        return (dot - num_excluded) / sqrt(greatest(squared_norm, lit(1.0)))

    @staticmethod
    def _closest(cosines: list[Column]) -> Column:
        candidates = (
            struct(
                to_fixed_point(cosine, COSINE_DECIMALS).alias("cosine"),
                (col("cluster_no") == i).alias("is_own"),
                lit(i).alias("cluster_no"),
            )
            for i, cosine in enumerate(cosines)
        )
        return array_max(array(*candidates))["cluster_no"]
