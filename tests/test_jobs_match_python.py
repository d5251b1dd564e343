"""Test job results and written outputs against the pure-Python reference implementations."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import plain_jobs
from tests.awkward_tables import make_edge_case_rows, make_corpus_rows, write_tables
from tests.brute_force import read_rows, read_output_lines
from tests.plain_jobs import REFERENCE_JOBS
from wordheft.plans import changes, stored_runs
from wordheft.plans.catalog import discover_jobs

# Synthetic misspellings of "parcel", plus a word that is overrepresented in one corpus.
EXTRA_TEXTS = [
    "parcle Parcel",
    "parcel, parcel aprcel",
    "arcel parecl pracle",
    "zebra " * 9,
]


def assert_rows_match(actual, expected) -> None:
    """Assert that rows match, ignoring order. Doubles match to 9 significant digits."""

    def sort_key(row) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-15)
            if isinstance(value, float)
            else value
        )

    expected = [
        list(map(approx_if_float, row)) for row in sorted(expected, key=sort_key)
    ]
    assert expected
    assert list(map(list, sorted(actual, key=sort_key))) == expected


@pytest.fixture(scope="module")
def richer_dir(tmp_path_factory) -> str:
    rows = make_edge_case_rows()
    rows["corpus_docs"] += [
        (7000 + row[0], *row[1:]) for row in make_corpus_rows(EXTRA_TEXTS)
    ]
    return write_tables(tmp_path_factory.mktemp("richer"), **rows)


def test_jobs_match_reference_on_edge_case_tables(spark, richer_dir, subtests):
    def run_job(name: str) -> list:
        return discover_jobs()[name](spark, richer_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_job, name) for name in REFERENCE_JOBS}
    for name, future in futures.items():
        with subtests.test(name):
            assert_rows_match(future.result(), REFERENCE_JOBS[name](richer_dir))


def test_resume_from_doc_sizes_overwrites_all_outputs(
    spark, small_dir, awkward_dir, tmp_path
):
    for data_dir in (small_dir, awkward_dir):
        stored_runs.resume_from_doc_sizes(spark, data_dir, str(tmp_path))

    expected = list(plain_jobs.resume_from_doc_sizes(awkward_dir))
    runs = {row[0] for row in expected}
    assert {path.name for path in tmp_path.glob("score/run*")} == {
        f"run_id={run}" for run in runs
    }
    for run in runs:
        keys, scores = zip(
            *sorted((f"{r[1]}@{r[2]}", r[-1]) for r in expected if r[0] == run)
        )
        # Split on tabs first: a word can contain a newline but never a tab.
        first_key, *chunks = "\n".join(
            [*read_output_lines(tmp_path / f"score/run_id={run}"), ""]
        ).split("\t")
        values, next_keys = zip(*(chunk.split("\n", 1) for chunk in chunks))
        assert (first_key, *next_keys[:-1]) == keys
        assert list(map(float, values)) == pytest.approx(scores, rel=1e-12)

    assert sorted(spark.read.parquet(str(tmp_path / "skipped_runs")).collect()) == [
        (4,),
        (5,),
    ]
    lines = [
        r for r in read_rows(awkward_dir, "stage_lines") if r["layout"] == "doc_size"
    ]
    invalid_ids = [
        line["line_id"] for line in lines if not plain_jobs.parse_count_lines([line])
    ]
    quarantined_rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted(row.line_id for row in quarantined_rows) == invalid_ids


def test_rescore_after_changes_overwrites_scores(
    spark, richer_dir, awkward_dir, tmp_path
):
    for data_dir in (richer_dir, awkward_dir):
        changes.rescore_after_changes(spark, data_dir, str(tmp_path))
    actual_df = spark.read.parquet(str(tmp_path / "scores")).select(
        "doc_id", "word", "score"
    )
    scores = plain_jobs.scores_after_changes(awkward_dir)
    assert_rows_match(
        actual_df.collect(),
        [(doc, *item) for doc in scores for item in scores[doc].items()],
    )
