"""Tests that query results are unchanged when tasks are killed mid-run and retried."""

from collections import Counter

import pytest

from tests.lost_tasks import losing_tasks
from wordheft.llm import queries
from wordheft.llm.chat import audit_chats, format_chats
from wordheft.llm.tables import read_all_columns


def chats_in_parts(spark, data_dir):
    return audit_chats(
        format_chats(
            read_all_columns(spark, data_dir, "conversations"), turns_per_part=3
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.token_files,
        queries.packed_sequences,
        queries.exact_copies,
        queries.near_copies,
        queries.balanced_shards,
        queries.toxicity_scores,
        queries.quality_scores,
        chats_in_parts,
        queries.nearest_embeddings,
        queries.bpe_encodings,
    ],
)
def test_task_retries_do_not_change_results(spark, small_dir, query):
    killed_tasks = []
    while not killed_tasks:
        with losing_tasks(spark) as killed_tasks:
            rows_with_retries = query(spark, small_dir).collect()
    assert Counter(rows_with_retries) == Counter(query(spark, small_dir).collect())
