"""Dot products of documents with cluster sums, for assignments that change on every iteration.

Vectors stay cached in blocks, each belonging to one group. A block computes partial sums per term
and cluster. Only for terms shared with another block of the group, it sends those sums to a reducer
block (``keeper``) and receives the other blocks' contributions. Both sides know the order of the
shared terms, so a message contains only the non-zero sums and a bitmap with one bit per cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    floor,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from wordheft.operators.joins import skew_aware_join, size_aware_join
from wordheft.operators.ordering import with_running_totals
from wordheft.operators.piles import PARTITION_ID_COL, PartitionedFrame, held
from wordheft.settings import rows_per_task
from wordheft.sources.scratch import Snapshot, parquet_snapshot
from wordheft.workers import ship_package

BLOCK_COL = "_block"

# Packed entries that fit in the space of one row, and the minimum count that justifies a block.
_ENTRIES_PER_ROW, _LEAST_ENTRIES = 4, 20_000
_MESSAGE_SCHEMA = f"{BLOCK_COL} int, keeper int, filled binary, sums binary"


@dataclass(frozen=True)
class CentroidProducts:
    """Cached state from :func:`centre_products`. ``docs`` has each document's :data:`BLOCK_COL`."""

    docs: DataFrame
    _vectors: PartitionedFrame
    _sent: DataFrame
    _kept: DataFrame
    _shares_terms: bool

    def with_dots(self, assignments: DataFrame, k: int) -> DataFrame:
        """Add ``dot_0``, ``dot_1``, etc. to all ``docs``, given their ``cluster_no`` and ``twins``."""
        partitioned = self._vectors
        input_cols = assignments.columns

        def emit_partial_sums(runs: pa.Table, routes: pa.Table) -> pa.Table:
            block = _SparseBlock(runs) if len(routes) else None
            sums = block and block.sums(k)
            return _encode_messages(
                routes, [sums[block.find(terms)] for terms in routes["shared"]]
            )

        def reduce_partial_sums(messages: pa.Table) -> pa.Table:
            slots = [_unpack_array(packed, np.int32) for packed in messages["slots"]]
            partials = list(
                _decode_messages(messages, [len(indices) for indices in slots], k)
            )
            total = np.zeros((max(indices.max() for indices in slots) + 1, k))
            for indices, partial in zip(slots, partials):
                total[indices] += partial
            return _encode_messages(
                messages,
                [total[indices] - partial for indices, partial in zip(slots, partials)],
            )

        def compute_dot_products(runs: pa.Table, responses: pa.Table) -> pa.Table:
            block = _SparseBlock(runs)
            sums = block.sums(k)
            if len(responses):
                term_indices = [block.find(terms) for terms in responses["shared"]]
                for indices, partial in zip(
                    term_indices,
                    _decode_messages(
                        responses, [len(indices) for indices in term_indices], k
                    ),
                ):
                    sums[indices] += partial
            _, first_rows, doc_indices = np.unique(
                runs["doc_id"], return_index=True, return_inverse=True
            )
            result = runs.select(input_cols).take(first_rows)
            for cluster_no, centroid in enumerate(sums.T.copy()):
                result = result.append_column(
                    f"dot_{cluster_no}", [np.bincount(doc_indices, block.dot(centroid))]
                )
            return result

        route_keys = [BLOCK_COL, "keeper"]
        blocks = _join_vectors(partitioned, assignments).groupBy(
            PARTITION_ID_COL, BLOCK_COL
        )
        fields = [
            *assignments.dtypes,
            *((f"dot_{cluster_no}", "double") for cluster_no in range(k)),
        ]
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in fields)
        if not self._shares_terms:
            # Spark loses the partitioning of an empty table, so a cogroup would shuffle the vectors.
            return blocks.applyInArrow(
                lambda runs: compute_dot_products(runs, pa.table({})), schema
            )
        partial_sums = blocks.cogroup(
            self._sent.groupBy(PARTITION_ID_COL, BLOCK_COL)
        ).applyInArrow(emit_partial_sums, _MESSAGE_SCHEMA)
        reducer_inputs = partitioned.join(
            _partition_by_block(partitioned, partial_sums, "keeper"),
            self._kept,
            route_keys,
        )
        responses = reducer_inputs.groupBy(PARTITION_ID_COL, "keeper").applyInArrow(
            reduce_partial_sums, _MESSAGE_SCHEMA
        )
        routed_responses = partitioned.join(
            _partition_by_block(partitioned, responses, BLOCK_COL),
            self._sent,
            route_keys,
        )
        return blocks.cogroup(
            routed_responses.groupBy(PARTITION_ID_COL, BLOCK_COL)
        ).applyInArrow(compute_dot_products, schema)


@contextmanager
def centre_products(
    vectors: Snapshot, docs: DataFrame, by: Sequence[str] = ()
) -> Iterator[CentroidProducts]:
    """Cache the ``term`` and ``weight`` of ``docs`` in blocks. Each ``by`` group has its own centroids.

    Snapshot the results before the ``with`` block ends.
    """
    spark = docs.sparkSession
    ship_package(spark)
    num_cores = spark.sparkContext.defaultParallelism
    max_entries = max(_ENTRIES_PER_ROW * rows_per_task(spark), _LEAST_ENTRIES)
    # Each extra block in a group adds shuffle traffic, so size blocks to use only half the cores.
    target_entries = max(2 * vectors.rows / num_cores, _LEAST_ENTRIES)
    runs = vectors.frame.selectExpr("bigint(doc_id)", "bigint(term)", "double(weight)")
    runs = runs.mapInArrow(_runs, "doc_id long, terms binary, weights binary")
    if by:
        doc_lengths = docs.join(vectors.frame.groupBy("doc_id").count(), "doc_id")
        group_entries = F.sum("count")
        blocks_per_group = greatest(
            ceil(group_entries / max_entries),
            floor(group_entries / target_entries + 0.5),
        )
        block_ranges = doc_lengths.groupBy(*by).agg(blocks_per_group.alias("_pieces"))
        block_ranges = with_running_totals(block_ranges, [], by, _end=col("_pieces"))
        block_id = (col("_end") - 1 - pmod(xxhash64("doc_id"), "_pieces")).cast("int")
        assigned_docs = skew_aware_join(docs, block_ranges, by).select(
            *docs.columns, block_id.alias(BLOCK_COL)
        )
        assigned_docs = parquet_snapshot(
            assigned_docs.dropna(subset=BLOCK_COL), last=F.max(BLOCK_COL)
        )
        docs = assigned_docs.frame
        num_blocks = (assigned_docs.totals["last"] or 0) + 1
        runs = size_aware_join(runs, docs.select("doc_id", BLOCK_COL), ["doc_id"])
    else:
        num_blocks = max(
            math.ceil(vectors.rows / max_entries),
            round(vectors.rows / target_entries),
            1,
        )
        block_id = pmod(xxhash64(col("doc_id").cast("long")), lit(num_blocks)).cast(
            "int"
        )
        docs = docs.withColumn(BLOCK_COL, block_id)
        runs = runs.withColumn(BLOCK_COL, block_id)

    num_partitions = max(
        min(num_blocks, num_cores + 2 * math.ceil(vectors.rows / max_entries)), 2
    )
    sorted_runs = PartitionedFrame.numbered(
        runs, num_partitions, col(BLOCK_COL)
    ).frame.sortWithinPartitions(PARTITION_ID_COL, BLOCK_COL)
    with held(sorted_runs):
        partitioned = PartitionedFrame(sorted_runs, num_partitions)
        routes = parquet_snapshot(_build_routes(partitioned, docs, by))
        with (
            held(
                _partition_by_block(partitioned, routes.frame.drop("slots"), BLOCK_COL)
            ) as sender_routes,
            held(
                _partition_by_block(partitioned, routes.frame.drop("shared"), "keeper")
            ) as reducer_routes,
        ):
            yield CentroidProducts(
                docs, partitioned, sender_routes, reducer_routes, routes.rows > 0
            )
        routes.release()


def _partition_by_block(
    partitioned: PartitionedFrame, df: DataFrame, block_col: str
) -> DataFrame:
    return PartitionedFrame.numbered(df, partitioned.count, col(block_col)).frame


def _join_vectors(partitioned: PartitionedFrame, docs: DataFrame) -> DataFrame:
    return partitioned.join(
        partitioned.frame,
        _partition_by_block(partitioned, docs, BLOCK_COL),
        ["doc_id", BLOCK_COL],
    )


def _build_routes(
    partitioned: PartitionedFrame, docs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the ``shared`` terms each block sends to each reducer, and their ``slots`` there."""

    def assign_terms_to_reducers(runs: pa.Table) -> pa.Table:
        terms = np.sort(_SparseBlock(runs).terms.to_numpy())
        first_block = runs["_first"][0].as_py()
        # Reduce modulo a prime first so that a term's high bits also affect the assignment.
        reducer_ids = first_block + terms % 1_000_003 % (
            runs["_last"][0].as_py() - first_block + 1
        )
        distinct_reducers = np.unique(reducer_ids).astype(np.int32)
        packed_terms = [
            terms[reducer_ids == reducer_id].tobytes()
            for reducer_id in distinct_reducers
        ]
        block_ids = np.full_like(distinct_reducers, runs[BLOCK_COL][0].as_py())
        return pa.table(
            {BLOCK_COL: block_ids, "keeper": distinct_reducers, "terms": packed_terms}
        )

    def index_shared_terms(term_assignments: pa.Table) -> pa.Table:
        terms_by_block = [
            _unpack_array(terms, np.int64) for terms in term_assignments["terms"]
        ]
        terms, block_counts = np.unique(
            np.concatenate(terms_by_block), return_counts=True
        )
        shared = [
            block_terms[block_counts[np.searchsorted(terms, block_terms)] > 1]
            for block_terms in terms_by_block
        ]
        all_shared = terms[block_counts > 1]
        slots = [
            np.searchsorted(all_shared, block_terms).astype(np.int32)
            for block_terms in shared
        ]
        return _build_routed_table(term_assignments, shared=shared, slots=slots).filter(
            [len(block_terms) > 0 for block_terms in shared]
        )

    block_ranges = docs.groupBy(*by).agg(
        F.min(BLOCK_COL).alias("_first"), F.max(BLOCK_COL).alias("_last")
    )
    docs_with_ranges = (
        skew_aware_join(docs, block_ranges, by)
        if by
        else docs.crossJoin(broadcast(block_ranges))
    )
    blocks = _join_vectors(
        partitioned, docs_with_ranges.select("doc_id", BLOCK_COL, "_first", "_last")
    )
    route_schema = f"{BLOCK_COL} int, keeper int"
    term_assignments = blocks.groupBy(PARTITION_ID_COL, BLOCK_COL).applyInArrow(
        assign_terms_to_reducers, f"{route_schema}, terms binary"
    )
    reducer_groups = _partition_by_block(
        partitioned, term_assignments, "keeper"
    ).groupBy(PARTITION_ID_COL, "keeper")
    return reducer_groups.applyInArrow(
        index_shared_terms, f"{route_schema}, shared binary, slots binary"
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each run of consecutive entries for a document into one row. A document may have several."""
    for batch in filter(len, batches):
        doc_ids, terms, weights = (column.to_numpy() for column in batch.columns)
        starts = np.flatnonzero(np.r_[True, doc_ids[1:] != doc_ids[:-1]])
        offsets = pa.py_buffer((8 * np.r_[starts, len(doc_ids)]).astype(np.int32))
        packed = (
            pa.Array.from_buffers(
                pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)]
            )
            for values in (terms, weights)
        )
        yield pa.record_batch(
            [pa.array(doc_ids[starts]), *packed], ["doc_id", "terms", "weights"]
        )


class _SparseBlock:
    """The sparse entries of a block's runs, dictionary-encoded as indices into ``terms``."""

    def __init__(self, runs: pa.Table):
        self._runs = runs
        self._lengths = pc.binary_length(runs["terms"]).to_numpy() // 8
        self._weights = np.frombuffer(b"".join(runs["weights"].to_pylist()), np.float64)
        terms = np.frombuffer(b"".join(runs["terms"].to_pylist()), np.int64)
        encoded = pa.array(terms).dictionary_encode()
        self.terms = encoded.dictionary
        self._places = encoded.indices.to_numpy()

    @cached_property
    def _in_order(self) -> tuple[np.ndarray, np.ndarray]:
        sort_indices = np.argsort(self.terms.to_numpy())
        return self.terms.to_numpy()[sort_indices], sort_indices

    def find(self, terms: pa.BinaryScalar) -> np.ndarray:
        """Return the dictionary indices of ``terms``, which must all occur in this block."""
        sorted_terms, sort_indices = self._in_order
        return sort_indices[
            np.searchsorted(sorted_terms, _unpack_array(terms, np.int64))
        ]

    def sums(self, k: int) -> np.ndarray:
        """Return this block's partial sums for each centroid, with one row per term."""
        cell_indices = self._places * np.intp(k)
        cell_indices += np.repeat(self._runs["cluster_no"].to_numpy(), self._lengths)
        contributions = np.repeat(
            self._runs["twins"].to_numpy().astype(np.float64), self._lengths
        )
        contributions *= self._weights
        return np.bincount(cell_indices, contributions, k * len(self.terms)).reshape(
            -1, k
        )

    def dot(self, centroid: np.ndarray) -> np.ndarray:
        """Return the dot product of each run with a centroid."""
        products = centroid[self._places]
        products *= self._weights
        return np.add.reduceat(products, np.cumsum(self._lengths) - self._lengths)


def _unpack_array(packed: pa.BinaryScalar, dtype: type) -> np.ndarray:
    return np.frombuffer(packed.as_py(), dtype)


def _build_routed_table(routes: pa.Table, **columns: list[np.ndarray]) -> pa.Table:
    table = routes.select([BLOCK_COL, "keeper"])
    for name, arrays in columns.items():
        table = table.append_column(
            name, pa.array([array.tobytes() for array in arrays], pa.binary())
        )
    return table


def _encode_messages(routes: pa.Table, partials: list[np.ndarray]) -> pa.Table:
    bitmaps = [np.packbits(partial != 0) for partial in partials]
    return _build_routed_table(
        routes, filled=bitmaps, sums=[partial[partial != 0] for partial in partials]
    )


def _decode_messages(
    messages: pa.Table, term_counts: list[int], k: int
) -> Iterator[np.ndarray]:
    for bitmap, sums, num_terms in zip(
        messages["filled"], messages["sums"], term_counts
    ):
        partial = np.zeros(num_terms * k)
        partial[
            np.unpackbits(_unpack_array(bitmap, np.uint8), count=num_terms * k) > 0
        ] = _unpack_array(sums, np.float64)
        yield partial.reshape(num_terms, k)
