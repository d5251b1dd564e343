"""Pack tokenized documents into fixed-length training sequences with minimal padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    struct,
    xxhash64,
)

from wordheft.llm.bin_completion import complete_bins
from wordheft.llm.chunk_cache import TOKEN_ID_DTYPE
from wordheft.llm.ragged import Ragged, ragged_arange
from wordheft.llm.tables import select_id_and_text
from wordheft.llm.tokenizer import Tokenizer
from wordheft.operators.joins import union_by_name
from wordheft.settings import shuffle_partitions
from wordheft.sources.scratch import snapshot
from wordheft.sources.tables import repartition_small_input
from wordheft.workers import ship_package

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# A sequence id has the partition id in its high bits and a counter in this many low bits.
_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    eos_id: int = 0,
    group_pieces: int = 8192,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and pack into sequences of up to ``capacity`` ids.

    Only documents longer than ``capacity`` are split; every piece but the first is full length.
    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` within the document,
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``
    within the sequence.

    Pieces are materialized once. A full piece forms its own sequence and stays in its partition.
    A single shuffle distributes the short pieces evenly, so each task sees the full range of
    lengths regardless of input order. A task packs ``group_pieces`` short pieces at a time using
    best fit, then refines the result with up to ``steps_per_piece`` bin completion steps per piece.
    These two limits can increase padding but never drop a piece.

    A null or empty text yields the piece ``[eos_id]``. Every row is packed, even if its ``doc_id``
    is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    shuffle_dtype = np.min_scalar_type(max(tokenizer.largest_id, eos_id))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Ragged.from_binary(batch["text"]).slabs():
                ids = broadcast_tokenizer.value.encode(texts).terminated(eos_id)
                downcast_ids = ids.with_values(ids.values.astype(shuffle_dtype))
                yield _split_into_pieces(batch["doc_id"][rows], downcast_ids, capacity)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for group in _group_pieces(batches, capacity, group_pieces):
            sequence_indices, offsets = _places(
                group["length"].to_numpy(), capacity, steps_per_piece
            )
            packed = group.append_column(
                "sequence_id", pa.array(next_sequence_id + sequence_indices)
            )
            for batch in packed.append_column("offset", pa.array(offsets)).to_batches(
                1024
            ):
                yield _upcast_ids(batch, shuffle_dtype)
            next_sequence_id += int(sequence_indices.max()) + 1

    is_short = col("length") < capacity
    pieces = repartition_small_input(select_id_and_text(docs)).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )
    stored = snapshot(pieces, short=count_if(is_short))
    # Each group can end in an underfilled sequence, so use few partitions for few short pieces.
    num_partitions = min(
        stored.totals["short"] // group_pieces + 1, shuffle_partitions(spark)
    )
    partitioned = union_by_name(
        stored.frame.where(is_short).repartition(num_partitions),
        stored.frame.where(~is_short),
    )
    # Sort deterministically so that a retried task reproduces the same packing.
    ordered = partitioned.sortWithinPartitions(
        xxhash64("doc_id", "piece"), "doc_id", "start", "ids"
    )
    return ordered.mapInArrow(
        pack_partition, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``boundaries`` where attention resets."""
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.withColumns({"ids": ids, "boundaries": col("parts.offset")}).drop(
        "parts"
    )


def _split_into_pieces(doc_ids: pa.Array, ids: Ragged, capacity: int) -> pa.RecordBatch:
    extra_piece_counts, first_piece_last_index = np.divmod(ids.lengths() - 1, capacity)
    piece_indices = ragged_arange(extra_piece_counts + 1)
    stops = (
        first_piece_last_index[piece_indices.owners()]
        + 1
        + piece_indices.values * capacity
    )
    starts = np.maximum(stops - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(piece_indices.owners()),
            "piece": piece_indices.values.astype(np.int32),
            "start": starts,
            "length": stops - starts,
            "ids": Ragged.from_lengths(ids.values, stops - starts)
            .to_binary()
            .cast(pa.binary()),
        }
    )


def _group_pieces(
    batches: Iterator[pa.RecordBatch], capacity: int, group_size: int
) -> Iterator[pa.Table]:
    """Yield full pieces immediately and buffer short ones into groups of up to ``group_size``."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        is_full = pc.equal(batch["length"], capacity)
        if is_full.true_count:
            yield pa.table(batch.filter(is_full))
        short_pieces = pa.Table.from_batches(
            [*buffered, batch.filter(pc.invert(is_full))]
        )
        while short_pieces.num_rows >= group_size:
            yield short_pieces[:group_size]
            short_pieces = short_pieces[group_size:]
        buffered = short_pieces.to_batches() if short_pieces.num_rows else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _places(
    lengths: np.ndarray, capacity: int, steps_per_piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the pieces and return each one's sequence index and offset within that sequence."""
    bins = complete_bins(lengths.tolist(), capacity, steps_per_piece * len(lengths))
    slots = Ragged.from_rows(bins, np.int64)
    global_offsets = slots.values.cumsum() - slots.values
    offsets = global_offsets - global_offsets[slots.offsets[slots.owners()]]
    # Pieces of equal length are interchangeable, so sorting both sides matches them to slots.
    piece_to_slot = np.empty(len(lengths), np.int64)
    piece_to_slot[np.argsort(lengths, kind="stable")] = np.argsort(
        slots.values, kind="stable"
    )
    return slots.owners()[piece_to_slot], offsets[piece_to_slot]


def _upcast_ids(batch: pa.RecordBatch, shuffle_dtype: np.dtype) -> pa.RecordBatch:
    ids = Ragged.from_binary(batch["ids"], shuffle_dtype)
    upcast_ids = (
        ids.with_values(ids.values.astype(TOKEN_ID_DTYPE)).to_binary().cast(pa.binary())
    )
    return batch.set_column(batch.schema.get_field_index("ids"), "ids", upcast_ids)
