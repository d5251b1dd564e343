"""Graph algorithms on edge tables with endpoint columns ``x`` and ``y``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from wordheft.operators.joins import skew_aware_join, union_by_name
from wordheft.settings import rows_per_task
from wordheft.sources.scratch import LoopState, snapshot
from wordheft.workers import ship_package

# Union-find uses about as much memory per edge as this many ordinary rows.
_ROWS_PER_EDGE = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving its other columns."""
    other_cols = [name for name in edges.columns if name not in ("x", "y")]
    reversed_edge = struct(col("y").alias("x"), col("x").alias("y"))
    return edges.select(inline(array(struct("x", "y"), reversed_edge)), *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge with a representative node as its ``component``.

    Each iteration contracts the nodes that choose the same neighbour under a newly seeded hash.
    The graph shrinks by a constant factor in expectation, so even a long chain takes O(log n)
    iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    The final iterations would launch many jobs for few rows, so a single task finishes the work
    once the measured edge count is small enough.
    """
    loop = LoopState()
    remaining_edges = loop.advance(edges.select("x", "y"))
    contractions = []
    while remaining_edges.rows * _ROWS_PER_EDGE > rows_per_task(edges.sparkSession):
        neighbours = symmetrize_edges(remaining_edges.frame).select(
            col("x").alias("node"), explode(array("x", "y")).alias("choice")
        )
        representative = min_by(
            "choice", _random_priority(col("choice"), len(contractions))
        ).alias("component")
        contraction = snapshot(neighbours.groupBy("node").agg(representative))
        contractions.append(contraction.frame)

        contracted = remaining_edges.frame
        for endpoint in ("x", "y"):
            endpoint_mapping = contraction.select(
                col("node").alias(endpoint), "component"
            )
            contracted = skew_aware_join(contracted, endpoint_mapping, [endpoint]).drop(
                endpoint
            )
            contracted = contracted.withColumnRenamed("component", endpoint)
        contracted = contracted.select(
            least("x", "y").alias("x"), greatest("x", "y").alias("y")
        )
        remaining_edges = loop.advance(contracted.where("x != y").distinct())

    components = snapshot(
        _connected_components_single_task(remaining_edges.frame)
    ).frame
    for contraction in reversed(contractions):
        final_labels = loop.advance(components.toDF("component", "final"))
        joined = skew_aware_join(contraction, final_labels, ["component"], "left")
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the given pairs, starting from ``roots``, and return each node's root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def assign_leaders(edges: DataFrame) -> DataFrame:
    """Select a maximal independent set of leaders and link every other node to an adjacent one.

    Returns edges from a leader ``x`` to a follower ``y``, at least one per follower; all other
    nodes are leaders. A node becomes a leader once no undecided neighbour precedes it in hash
    order, which takes O(log n) iterations (Blelloch, Fineman and Shun, SPAA 2012).
    """
    oriented_edges = symmetrize_edges(edges).where(
        _random_priority(col("x")) < _random_priority(col("y"))
    )
    loop = LoopState()
    undecided = loop.advance(oriented_edges)
    assignments = undecided.frame.limit(0)
    while undecided.rows:
        blocked_nodes = undecided.frame.select(col("y").alias("x")).distinct()
        leader_edges = snapshot(
            skew_aware_join(undecided.frame, blocked_nodes, ["x"], "left_anti")
        ).frame
        assignments = union_by_name(assignments, leader_edges)

        followers = snapshot(leader_edges.select("y").distinct())
        remaining_edges = undecided.frame
        for endpoint in ("x", "y"):
            assigned_nodes = followers.select(col("y").alias(endpoint))
            remaining_edges = skew_aware_join(
                remaining_edges, assigned_nodes, [endpoint], "left_anti"
            )
        undecided = loop.advance(remaining_edges)
    return assignments


def _connected_components_single_task(edges: DataFrame) -> DataFrame:
    ship_package(edges.sparkSession)

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [batch.to_tensor().to_numpy() for batch in batches]:
            nodes, node_indices = np.unique(
                np.concatenate(edge_arrays).ravel(), return_inverse=True
            )
            roots = union_roots(
                np.arange(len(nodes)), node_indices[::2], node_indices[1::2]
            )
            yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    endpoints = edges.select(col("x").cast("long"), col("y").cast("long"))
    return endpoints.coalesce(1).mapInArrow(
        label_components, "node long, component long"
    )


def _random_priority(node: Column, seed: int = 0) -> Column:
    """Hash 64-bit ids to pseudorandom priorities. The hash is a bijection, so there are no ties."""
    return xxhash64(lit(seed), node)
