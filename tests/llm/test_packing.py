"""Tests that bin completion is optimal on small inputs and that packing preserves every token."""

import random
from collections import Counter
from functools import cache
from itertools import chain

import numpy as np
from pyspark.sql.functions import spark_partition_id

from tests.llm.brute_force import assert_valid_packing
from tests.llm.odd_rows import make_edge_case_documents, generate_prose
from wordheft.llm.bin_completion import best_fit_decreasing, complete_bins
from wordheft.llm.packing import assemble_sequences, pack_documents
from wordheft.llm.queries import packed_sequences


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def solve(items: frozenset[int]) -> tuple[int, int]:
        """Return the minimum (bin count, load of the last bin) over all orderings of ``items``."""
        candidates = []
        for item in items:
            num_bins, load = solve(items - {item})
            fits = load + sizes[item] <= capacity
            candidates.append(
                (num_bins, load + sizes[item]) if fits else (num_bins + 1, sizes[item])
            )
        return min(candidates, default=(0, capacity))

    return solve(frozenset(range(len(sizes))))[0]


def test_bin_completion_finds_optimum_where_best_fit_does_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(300):
        capacity = rng.randint(10, 60)
        max_size = rng.choice([capacity // 2, capacity // 2, capacity])
        sizes = [
            rng.randint(capacity // 6, max_size) for _ in range(rng.randint(0, 10))
        ]
        bins = complete_bins(sizes, capacity, steps=10**6)
        assert sorted(chain(*bins)) == sorted(sizes)
        assert all(sum(bin_items) <= capacity for bin_items in bins)
        assert len(bins) == optimal_bin_count(sizes, capacity)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert num_improved >= 3


def test_zero_step_budget_falls_back_to_best_fit():
    sizes = [5, 4, 3, 3, 3, 2]
    assert complete_bins(sizes, 10, steps=0) == [(5, 4), (3, 3, 3), (2,)]
    assert complete_bins(sizes, 10, steps=100) == [(5, 3, 2), (4, 3, 3)]


def test_bin_completion_beats_best_fit_on_many_medium_items():
    rng = random.Random(1)
    sizes = [rng.randint(300, 900) for _ in range(3000)]
    bins = complete_bins(sizes, 2048, steps=20 * len(sizes))
    assert sorted(chain(*bins)) == sorted(sizes)
    assert max(map(sum, bins)) <= 2048
    assert len(bins) <= 1.01 * sum(sizes) / 2048 < len(best_fit_decreasing(sizes, 2048))


def test_packs_thousands_of_tiny_items():
    sizes = [2] * 2000 + [3] * 2129
    assert len(complete_bins(sizes, 2048, steps=10**5)) == 6


def test_packs_edge_case_rows_across_multiple_groups(odd_docs, tokenizer, library_ids):
    packed_df = pack_documents(
        odd_docs, tokenizer, capacity=64, group_pieces=12
    ).cache()
    pieces = packed_df.collect()
    documents = [
        (doc_id, library_ids(text)) for doc_id, text in make_edge_case_documents()
    ]
    num_sequences = assert_valid_packing(pieces, documents, 64)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == num_sequences
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert piece.offset in sequence.boundaries


def test_document_at_exact_capacity_is_not_split(spark, tokenizer):
    docs = spark.createDataFrame([(1, " a" * 7), (2, " a" * 8)], ["doc_id", "text"])
    pieces = pack_documents(docs, tokenizer, capacity=8).select(
        "doc_id", "start", "length"
    )
    assert sorted(pieces.collect()) == [(1, 0, 8), (2, 0, 1), (2, 1, 8)]


def test_long_documents_are_spread_across_partitions(spark, tokenizer, library_ids):
    long_docs = [(n, generate_prose(n, 1500)) for n in range(40)]
    docs = spark.createDataFrame(long_docs, "doc_id long, text string").repartition(10)
    packed_df = pack_documents(docs, tokenizer, capacity=64).cache()
    assert_valid_packing(
        packed_df.collect(), [(n, library_ids(text)) for n, text in long_docs], 64
    )
    partition_sizes = Counter(packed_df.select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_empty_input(no_docs, tokenizer):
    assert pack_documents(no_docs, tokenizer).collect() == []


def test_sample_documents_pack_within_one_sequence_of_lower_bound(spark, small_dir):
    pieces = packed_sequences(spark, small_dir).toPandas()
    assert pieces.groupby("sequence_id")["length"].sum().max() == 2048
    assert pieces["sequence_id"].nunique() <= np.ceil(pieces["length"].sum() / 2048) + 1
