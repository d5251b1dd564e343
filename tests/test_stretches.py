"""Word count parallelism scales with input size for documents ingested as lines."""

import pytest

from tests.awkward_tables import START_TIME, write_tables
from tests.sql_check import assert_same_rows, run_sql
from tests.traffic import measured_traffic
from wordheft.plans import counts


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory) -> str:
    """A synthetic document spanning many chunks, with some duplicate lines, and an empty one."""
    lines = [
        ("all", "long", n * 10_000, f"common word{n % 900} " * 3, START_TIME)
        for n in range(2000)
    ]
    lines += [*lines[::7], ("all", "blank", 0, None, START_TIME)]
    return write_tables(tmp_path_factory.mktemp("long"), corpus_lines=lines)


def test_with_doc_size_scales_tasks_with_input_size(spark, cramped, long_dir):
    expected = run_sql(counts.WITH_DOC_SIZE_SQL, long_dir)
    with measured_traffic(spark) as shuffle_metrics:
        assert_same_rows(counts.with_doc_size(spark, long_dir), expected)
    assert shuffle_metrics.most_tasks >= 20


def test_doc_frequencies_scales_tasks_with_input_size(spark, cramped, long_dir):
    expected = run_sql(counts.DOC_FREQUENCIES_SQL, long_dir)
    with measured_traffic(spark) as shuffle_metrics:
        assert_same_rows(counts.doc_frequencies(spark, long_dir), expected)
    assert shuffle_metrics.most_tasks >= 20
