"""SimHash near-duplicate detection: link documents whose fingerprints are close in Hamming distance.

The search is exact and never shuffles candidate pairs. Fingerprints are deduplicated first, then
assigned to buckets so that any two close ones share at least one bucket. Each task indexes its
buckets in Gray code order and reduces their close pairs to a spanning forest, and Spark merges the
forests into connected components.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
forms a single shingle. A null, empty or blank text has fingerprint zero, which is matched like any
other. Long texts are not truncated. Each row is treated as a separate document, even if its
``doc_id`` is null or duplicated, and empty input produces an empty result.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    lpad,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wordheft.llm.gray_index import find_spanning_edges
from wordheft.llm.ragged import Ragged, ragged_arange, split_texts
from wordheft.llm.tables import select_id_and_text, text_hash
from wordheft.operators.graphs import connected_components
from wordheft.operators.joins import skew_aware_join, size_aware_join, union_by_name
from wordheft.operators.ordering import first_row
from wordheft.sources.scratch import parquet_snapshot, snapshot
from wordheft.sources.tables import repartition_small_input
from wordheft.workers import ship_package

MAX_BUCKET_ROWS = 100_000

_SEED = 42
_WHITESPACE = b" \t\n\v\f\r"
_SHINGLES_PER_BATCH = 128 * 1024
_BYTE_LSB_MASK = 0x0101010101010101


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, or null if all of
    them are null. Other columns are ignored. ``bucket_rows`` limits the size of a task's index and
    does not affect the result.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    component_id = col("winner.doc_id").alias("component_id")
    return _with_component_winners(fingerprints, max_distance, bucket_rows).select(
        "doc_id", hex_fingerprint, component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest ``doc_id``, with all its columns."""
    with_winners = _with_component_winners(
        _materialize_fingerprints(docs, shingle_words), max_distance, bucket_rows
    )
    is_winner = (_dedup_priority() == col("winner")).alias("wins")
    duplicate_counts = (
        with_winners.groupBy("doc_id", "text_key", is_winner)
        .count()
        .where("NOT wins OR count > 1")
    )
    duplicates = snapshot(duplicate_counts, repeated_winners=count_if("wins"))

    join_keys = ["doc_id", "text_key"]
    doc_id = col("doc_id").cast("long").alias("doc_id")
    rows = docs.select(struct("*").alias("row"), doc_id, text_hash().alias("text_key"))
    deduplicated = skew_aware_join(
        rows, duplicates, join_keys, "left_anti", load="count"
    )
    if duplicates.totals["repeated_winners"]:
        tied_winners = skew_aware_join(
            rows, duplicates.where("wins"), join_keys, "left_semi", load="count"
        )
        deduplicated = union_by_name(
            deduplicated, first_row(tied_winners, join_keys, [col("row.text").isNull()])
        )
    return deduplicated.select("row.*")


def compute_fingerprints(texts: Ragged, shingle_words: int) -> np.ndarray:
    """Return each UTF-8 text's SimHash: the bits set in over half of its shingles' XXH64 hashes."""
    words, word_offsets = split_texts(texts, _WHITESPACE)
    # With one space after every word, each shingle is a slice of the same string.
    spaced_words = words.terminated(ord(" "))
    joined_text = spaced_words.values.tobytes().lower()
    n_words = np.diff(word_offsets)
    shingles = ragged_arange(
        np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    )
    text_indices = shingles.owners()
    start_words = word_offsets[text_indices] + shingles.values
    starts = spaced_words.offsets[start_words]
    stops = (
        spaced_words.offsets[
            np.minimum(start_words + shingle_words, word_offsets[text_indices + 1])
        ]
        - 1
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(text_indices), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        strings = [
            joined_text[i:j]
            for i, j in zip(starts[batch].tolist(), stops[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, strings, repeat(_SEED)), "<u8", len(strings)
        )
        _accumulate_bit_counts(bit_counts, text_indices[batch], hashes)
    majority = 2 * bit_counts > shingles.lengths()[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges ``x``, ``y`` that connect all ``fingerprint`` values within ``max_distance``."""
    ship_package(distinct_fingerprints.sparkSession)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, fingerprints in _iter_complete_buckets(batches):
            x, y = find_spanning_edges(
                fingerprints.view(np.uint64), buckets, max_distance
            )
            yield pa.record_batch({"x": x.view(np.int64), "y": y.view(np.int64)})

    bucketed = union_by_name(
        *_build_bounded_buckets(distinct_fingerprints, max_distance, bucket_rows)
    )
    partitioned = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(find_edges, "x long, y long")


def _accumulate_bit_counts(
    bit_counts: np.ndarray, text_indices: np.ndarray, hashes: np.ndarray
) -> None:
    """Add each text's set bits to ``bit_counts``, using eight byte lanes that each count up to 255."""
    is_run_start = np.diff(text_indices, prepend=-1) != 0
    is_run_start[::255] = True
    run_starts = np.flatnonzero(is_run_start)
    packed_sums = [
        np.add.reduceat((hashes >> bit) & _BYTE_LSB_MASK, run_starts)
        for bit in range(8)
    ]
    by_byte_and_bit = np.stack(
        [packed.view(np.uint8).reshape(-1, 8) for packed in packed_sums], axis=2
    )
    unique_indices, first_runs = np.unique(text_indices[run_starts], return_index=True)
    bit_counts[unique_indices] += np.add.reduceat(
        by_byte_and_bit.reshape(-1, 64), first_runs, dtype=np.int64
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    ship_package(docs.sparkSession)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in Ragged.from_binary(batch["text"]).slabs():
                fingerprints = pa.array(
                    compute_fingerprints(texts, shingle_words).view(np.int64)
                )
                yield batch[row_slice].drop_columns("text").append_column(
                    "fingerprint", fingerprints
                )

    keyed = repartition_small_input(select_id_and_text(docs)).withColumn(
        "text_key", text_hash()
    )
    fingerprinted = keyed.mapInArrow(
        fingerprint_batches, "doc_id long, text_key long, fingerprint long"
    )
    return parquet_snapshot(fingerprinted).frame


def _dedup_priority() -> Column:
    """Return the deduplication sort key; the row with the smallest key in a group is kept."""
    return struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_key")


def _with_component_winners(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Add ``winner``, the smallest ``_dedup_priority`` in the row's connected component."""
    aggregates = [F.min(_dedup_priority()).alias("winner"), count("*").alias("copies")]
    distinct_fingerprints = parquet_snapshot(
        fingerprints.groupBy("fingerprint").agg(*aggregates)
    ).frame
    edges = build_fingerprint_edges(distinct_fingerprints, max_distance, bucket_rows)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    with_components = size_aware_join(
        distinct_fingerprints, components, ["fingerprint"], "left"
    )
    duplicates = parquet_snapshot(
        with_components.where("copies > 1 OR component IS NOT NULL")
    ).frame
    connected = duplicates.where("component IS NOT NULL")
    isolated = duplicates.where("component IS NULL")
    component_winners = connected.groupBy("component").agg(
        F.min("winner").alias("winner"), count("*").alias("n")
    )
    resolved = skew_aware_join(
        connected.drop("winner"), component_winners, ["component"], load="n"
    )
    winners = union_by_name(resolved, isolated).select(
        "fingerprint", "winner", "copies"
    )
    joined = skew_aware_join(
        fingerprints, winners, ["fingerprint"], "left", load="copies"
    )
    return joined.withColumn("winner", coalesce("winner", _dedup_priority()))


def _build_bounded_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, max_rows: int
) -> Iterator[DataFrame]:
    """Yield ``bucket``, ``fingerprint`` DataFrames in which any close pair shares a bucket.

    The bits are split into ``max_distance + 1`` disjoint masks, so by the pigeonhole principle a
    close pair matches on at least one. A bucket larger than ``max_rows`` is split again in the same
    way, using the bits that still vary within it.
    """
    # More distinct fingerprints than this must vary in enough bits to give every mask at least one.
    max_rows = max(max_rows, 2**max_distance)
    initial_masks = distinct_fingerprints.sparkSession.range(-1, 0).select(
        _split_bits_into_masks(col("id"), max_distance + 1)
    )
    members = distinct_fingerprints.withColumns(
        {"bucket": lit(0), "masks": initial_masks.scalar()}
    )
    while True:
        bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
        members = members.withColumn("mask", explode("masks"))
        members = members.select(bucket.alias("bucket"), "fingerprint")

        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        bucket_stats = members.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits
        )
        masks = _split_bits_into_masks(col("varying"), max_distance + 1)
        oversized = parquet_snapshot(
            bucket_stats.where(f"size > {max_rows}").select("bucket", "size", masks)
        )
        if oversized.rows == 0:
            yield members
            return
        yield skew_aware_join(members, oversized, ["bucket"], "left_anti", load="size")
        members = parquet_snapshot(
            skew_aware_join(members, oversized, ["bucket"], load="size")
        ).frame


def _split_bits_into_masks(bits: Column, num_masks: int) -> Column:
    """Return ``masks``: the set bits distributed round-robin over ``num_masks`` disjoint masks."""
    single_bit_masks = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bit_masks, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return aggregate(
            assigned_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_masks - 1)), build_mask).alias("masks")


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket into (buckets, fingerprints) arrays without splitting a bucket."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            (pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()])
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending
