"""Tests of SimHash fingerprints, the Gray-order index and grouping against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.brute_force import close_pairs, find_components, simhash
from tests.llm.odd_rows import (
    to_ragged,
    nulls_last,
    make_edge_case_documents,
    generate_prose,
    read_table_columns,
)
from wordheft.llm import gray_index
from wordheft.llm.queries import near_copies
from wordheft.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    compute_fingerprints,
    group_by_simhash,
)


def generate_nearby_fingerprints(count: int, bits=range(64)) -> list[int]:
    """Generate distinct fingerprints, each a few bit flips away from an earlier one."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def expected_groups(rows) -> list[tuple]:
    """Return (doc_id, hex fingerprint, smallest id in the component, component) for each row."""
    fingerprints = [simhash(text) for _, text in rows]
    components = find_components(fingerprints, close_pairs(fingerprints, 2))
    ids_by_component = defaultdict(list)
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids_by_component[components[fp]].append(doc_id)
    return [
        (
            doc_id,
            f"{fp:016x}",
            min(ids_by_component[components[fp]], key=nulls_last),
            components[fp],
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_reference(shingle_words):
    texts = [text for _, text in make_edge_case_documents()] + [
        "same " * 700,
        generate_prose(7, 140_000),
    ]
    actual = compute_fingerprints(to_ragged(texts), shingle_words)
    assert actual.tolist() == [simhash(text, shingle_words) for text in texts]
    assert compute_fingerprints(to_ragged([None, " "]), shingle_words).tolist() == [
        0,
        0,
    ]


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    sorted_codes = codes[np.argsort(gray_index.gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("max_distance", [1, 2, 5])
def test_index_finds_each_close_pair_in_bucket_once(max_distance, monkeypatch):
    monkeypatch.setattr(gray_index, "_FRONTIER", 300)
    values = np.array(generate_nearby_fingerprints(700), np.uint64)
    batches = gray_index.GrayIndex(values, values % 4).close_pairs(max_distance)
    actual = [
        sorted(values[[a, b]].tolist()) for batch in batches for a, b in zip(*batch)
    ]
    expected = [
        [a, b] for a, b in close_pairs(values.tolist(), max_distance) if a % 4 == b % 4
    ]
    assert sorted(actual) == expected != []


def test_splitting_oversized_buckets_preserves_components(spark):
    skewed_fingerprints = generate_nearby_fingerprints(
        400, bits=range(0, 64, 3)
    ) + generate_nearby_fingerprints(100)
    values = np.unique(np.array(skewed_fingerprints, np.uint64)).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    edges = build_fingerprint_edges(df, max_distance=2, bucket_rows=20).collect()
    assert find_components(values, edges) == find_components(
        values, close_pairs(values, 2)
    )


def test_groups_edge_case_rows_with_large_table_plans(odd_docs, cramped):
    expected = expected_groups(make_edge_case_documents())
    actual = Counter(map(tuple, group_by_simhash(odd_docs).collect()))
    assert actual == Counter(row[:3] for row in expected)
    assert len({row[3] for row in expected}) < len({row[1] for row in expected})


def test_keeps_one_unchanged_row_per_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    rows = deduped_df.collect()
    assert deduped_df.columns == odd_docs.columns
    assert set(rows) <= set(odd_docs.collect())
    representatives = {row[2:] for row in expected_groups(make_edge_case_documents())}
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in representatives
    )


def test_empty_input(no_docs):
    assert (
        group_by_simhash(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    expected = expected_groups(
        read_table_columns(small_dir, "documents", "doc_id", "text")
    )
    assert sorted(near_copies(spark, small_dir).collect()) == sorted(
        row[:3] for row in expected
    )
