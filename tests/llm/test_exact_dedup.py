"""Tests that exact deduplication gives the same result on the broadcast and shuffle paths."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import expr

from tests.llm.brute_force import collapse_whitespace
from tests.llm.odd_rows import (
    nulls_last,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows, run_sql
from wordheft.llm.exact_dedup import (
    drop_exact_duplicates,
    find_frequent_digests,
    mark_exact_duplicates,
)
from wordheft.llm.queries import EXACT_COPIES_SQL, exact_copies

ROWS = make_edge_case_documents() + [
    (1000 + n // 2, "hot" + " " * (n % 3 + 1) + "copy") for n in range(60)
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        spark.createDataFrame(ROWS, "doc_id long, text string")
    ).cache()


def groups() -> dict[str, list]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[collapse_whitespace(text)].append(doc_id)
    return {text: sorted(ids, key=nulls_last) for text, ids in ids_by_text.items()}


@pytest.mark.parametrize("counters", [1, None])
def test_marks_duplicates_in_edge_case_rows(docs, counters):
    expected = Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups().items()
        for rank, doc_id in enumerate(ids)
    )
    assert (
        Counter(map(tuple, mark_exact_duplicates(docs, counters).collect())) == expected
    )


@pytest.mark.parametrize("counters", [1, None])
def test_keeps_one_unchanged_row_per_group(docs, counters):
    deduped_df = drop_exact_duplicates(docs, counters)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs.columns
    assert set(rows) <= set(docs.collect())
    expected = Counter((ids[0], text) for text, ids in groups().items())
    assert (
        Counter((row.doc_id, collapse_whitespace(row.text)) for row in rows) == expected
    )


def test_merged_summaries_retain_frequent_digests_within_counter_limit(spark):
    key = expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 9000 THEN 'local' ELSE hex(id) END"
    )
    df = spark.range(40_000, numPartitions=70).select(
        key.cast("binary").alias("digest")
    )
    frequent_digests = {
        bytes(row.digest) for row in find_frequent_digests(df, counters=64).collect()
    }
    assert {b"hot", b"local"} <= frequent_digests
    assert len(frequent_digests) <= 64


def test_empty_input(no_docs):
    assert (
        mark_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        exact_copies(spark, small_dir), run_sql(EXACT_COPIES_SQL, small_dir)
    )
