"""Approximate nearest neighbour search by cosine similarity, with a probabilistic recall guarantee.

A single k-d tree indexes low-dimensional projections of all vectors. Its top levels, fitted on a
bounded sample, partition the vectors into cells, and tasks build the subtrees one cell shard at a
time. A query first searches its own cell, as described in ``projected_index``. The k-th best
similarity found there sets the search radius, and the query then probes only the cells within it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from wordheft.llm.kd_tree import KdTree, squared_distances_to_boxes
from wordheft.llm.projected_index import ProjectedIndex, RandomProjection, as_matrix
from wordheft.operators.joins import skew_aware_join, size_aware_join, union_by_name
from wordheft.operators.ordering import first_row, top_k
from wordheft.sources.scratch import parquet_snapshot, snapshot
from wordheft.workers import ship_package

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SAMPLES_PER_CELL = 32


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    confidence: float = 0.98,
    projection_dims: int = 16,
    block_rows: int = 16_384,
    sample_rows: int = 131_072,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the
    double-precision cosine similarity of the original vectors, with ties broken by the smaller id.
    Each true neighbour is found with probability at least ``confidence``; at 1 the search is exact.
    A task holds about ``block_rows`` vectors and as many queries. The top-level tree is fitted on
    at most ``sample_rows`` projections, which also bounds the number of cells.

    Self-matches are excluded, and a query gets fewer than ``k`` rows if there are too few
    candidates. Rows are dropped if the id is null, or the vector is null, zero, or contains a null
    or non-finite value. Only vectors of equal length are compared. Duplicate ids are resolved by
    keeping the vector that sorts first. Empty input returns no rows.
    """
    ship_package(vectors.sparkSession)
    search = _NeighbourSearch(
        RandomProjection(projection_dims, confidence, seed), k, block_rows
    )
    top_tree = search.top_of_tree(vectors, sample_rows)
    # Ties are broken by the smaller id, so only the first k + 1 identical vectors are needed.
    candidates = top_k(
        _deduplicate_vectors(vectors), ["embedding"], ["vec_id"], k + 1
    ).drop("rank_no")
    index_df = search.place(candidates, top_tree)
    query_df = search.place(_deduplicate_vectors(queries), top_tree)

    cells = search.measure_cells(index_df)
    shard_counts = broadcast(cells.select("cell", "shards"))
    home_shard = pmod(xxhash64("vec_id"), "shards")
    index_df = index_df.join(shard_counts, "cell").withColumn("shard", home_shard)
    home_probes = query_df.join(shard_counts, "cell").withColumn("shard", home_shard)
    first_pass = parquet_snapshot(
        search.run(index_df, home_probes.withColumn("floor", lit(-math.inf)))
    )

    scores_by_query = first_pass.frame.groupBy(col("query_id").alias("vec_id"))
    min_scores = scores_by_query.agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries = size_aware_join(
        query_df.withColumnRenamed("cell", "home"), min_scores, ["vec_id"], "left"
    )
    probes = search.route(bounded_queries.fillna(-math.inf, "floor"), cells).join(
        shard_counts, "cell"
    )
    probes = probes.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
    remaining_probes = probes.where(
        (col("cell") != col("home")) | (col("shard") != home_shard)
    )

    matches = union_by_name(first_pass.frame, search.run(index_df, remaining_probes))
    neighbours = top_k(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return neighbours.select(
        "query_id", col("rank_no").alias("rank"), "vec_id", "score"
    )


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``retrieved``, or 1 if it has none."""
    hits = ground_truth.join(
        retrieved.withColumn("hit", lit(1)), ["query_id", "vec_id"], "left"
    )
    return hits.agg(coalesce(try_divide(count("hit"), count("*")), lit(1.0))).first()[0]


@dataclass(frozen=True)
class _NeighbourSearch:
    """The stages of a nearest neighbour search and their shared configuration."""

    projection: RandomProjection
    k: int
    block_rows: int

    def top_of_tree(self, vectors: DataFrame, sample_rows: int) -> KdTree:
        """Fit the top-level tree with about one block of vectors per leaf, sample size permitting."""
        row_count = max(vectors.count(), 1)
        sample_size = min(_SAMPLES_PER_CELL * row_count / self.block_rows, sample_rows)
        sampled_df = _filter_valid_vectors(vectors).where(
            pmod(xxhash64("vec_id"), lit(row_count)) < sample_size
        )
        sample = sampled_df.select("vec_id", self._point()).limit(sample_rows).toArrow()
        points = self._points(sample.sort_by("vec_id")["point"].combine_chunks())
        origin = np.zeros((1, self.projection.dimensions))
        return KdTree(points if len(points) else origin, _SAMPLES_PER_CELL)

    def place(self, vectors: DataFrame, top_tree: KdTree) -> DataFrame:
        """Materialize the vectors with their projected ``point`` and assigned ``cell``."""

        @arrow_udf("long")
        def assign_cell(points: pa.Array) -> pa.Array:
            return pa.array(top_tree.leaves_of(self._points(points)))

        projected = vectors.select("*", self._point())
        return parquet_snapshot(
            projected.withColumn("cell", assign_cell("point"))
        ).frame

    def measure_cells(self, index_df: DataFrame) -> DataFrame:
        """Compute each cell's bounding box (``low``, ``high``) and required number of ``shards``."""
        coordinates = [col("point")[dim] for dim in range(self.projection.dimensions)]
        cells = index_df.groupBy("cell").agg(
            array(*map(F.min, coordinates)).alias("low"),
            array(*map(F.max, coordinates)).alias("high"),
            ceil(count("*") / self.block_rows).alias("shards"),
        )
        return snapshot(cells).frame

    def route(self, queries: DataFrame, cells: DataFrame) -> DataFrame:
        """Return a row per query and ``cell`` whose bounding box is within the ``floor`` radius."""
        boxes = cells.toArrow()
        cell_ids = boxes["cell"].to_numpy()
        low, high = (
            self._points(boxes[corner].combine_chunks()) for corner in ("low", "high")
        )

        @arrow_udf("array<long>")
        def find_cells_in_radius(points: pa.Array, min_scores: pa.Array) -> pa.Array:
            matching_cells = [
                cell_ids[
                    squared_distances_to_boxes(point, low, high)
                    <= self.projection.radius(min_score)
                ]
                for point, min_score in zip(
                    self._points(points), min_scores.to_pylist()
                )
            ]
            return pa.array(matching_cells, pa.list_(pa.int64()))

        routed = parquet_snapshot(
            queries.withColumn("cell", find_cells_in_radius("point", "floor"))
        )
        return routed.frame.withColumn("cell", explode("cell"))

    def run(self, index_df: DataFrame, probes: DataFrame) -> DataFrame:
        """Return the top matches for each shard probe. Hot shards are replicated across tasks."""

        def search_shard(vectors: pa.Table, queries: pa.Table) -> pa.Table:
            if vectors.num_rows == 0 or queries.num_rows == 0:
                return _NEIGHBOUR_SCHEMA.empty_table()
            index = ProjectedIndex(
                *_to_ids_and_matrix(vectors.sort_by("vec_id")), self.projection
            )
            query_ids, matrix = _to_ids_and_matrix(queries)
            search_args = (
                query_ids,
                matrix,
                self.projection.points(matrix),
                queries["floor"].to_numpy(),
            )
            ids, scores = zip(
                *(index.search(*query, self.k) for query in zip(*search_args))
            )
            result_query_ids = np.repeat(query_ids, list(map(len, ids)))
            return pa.table(
                [result_query_ids, np.concatenate(ids), np.concatenate(scores)],
                schema=_NEIGHBOUR_SCHEMA,
            )

        shard_keys = ["cell", "shard"]
        num_blocks = ceil(count("*") / self.block_rows).alias("blocks")
        block_counts = snapshot(probes.groupBy(*shard_keys).agg(num_blocks))

        def group_by_block(df: DataFrame, block: Column, *extra_columns: str):
            joined = skew_aware_join(df, block_counts, shard_keys)
            keyed = joined.withColumns({"length": size("embedding"), "block": block})
            columns = [
                *shard_keys,
                "length",
                "block",
                "vec_id",
                "embedding",
                *extra_columns,
            ]
            # Alias the columns to avoid ambiguous references, since both sides share lineage.
            return keyed.select([col(name).alias(name) for name in columns]).groupBy(
                *columns[:4]
            )

        vector_groups = group_by_block(
            index_df, explode(sequence(lit(0), col("blocks") - 1))
        )
        query_groups = group_by_block(probes, pmod(F.hash("vec_id"), "blocks"), "floor")
        schema = "query_id long, vec_id long, score double"
        return vector_groups.cogroup(query_groups).applyInArrow(search_shard, schema)

    def _point(self) -> Column:
        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            lengths = vectors.value_lengths().to_numpy()
            points = np.empty((len(vectors), self.projection.dimensions))
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                points[rows] = self.projection.points(as_matrix(vectors.take(rows)))
            return pa.array(list(points), pa.list_(pa.float64()))

        return project("embedding").alias("point")

    def _points(self, lists: pa.Array) -> np.ndarray:
        return lists.flatten().to_numpy().reshape(-1, self.projection.dimensions)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = exists("embedding", lambda x: x != 0)
    df = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return df.where(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return first_row(_filter_valid_vectors(vectors), ["vec_id"], ["embedding"])


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), as_matrix(table["embedding"].combine_chunks())
