"""Tests for stages stored as text: round trips, sort order and reports from downstream jobs."""

import re

import pytest

from tests.brute_force import read_output_lines
from tests.sql_check import run_sql
from wordheft import SPLIT, score_documents
from wordheft.plans import stored_runs
from wordheft.sources.tables import read_table, write_table


def extract_keys(lines: list[str]) -> list[bytes]:
    return [line.partition("\t")[0].encode() for line in lines]


def read_report(spark, path) -> list[tuple]:
    return sorted(map(tuple, spark.read.parquet(str(path)).collect()))


@pytest.fixture(scope="module")
def scores(spark, awkward_dir):
    docs = read_table(spark, awkward_dir, "corpus_docs")
    return score_documents(
        docs.withColumn("doc_id", docs.doc_id.cast("string")), SPLIT, ["corpus"]
    )


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "precious").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep me"


def test_resume_writes_stages_and_reports(spark, awkward_dir, tmp_path):
    result_df = stored_runs.resume_from_word_counts(spark, awkward_dir, str(tmp_path))
    assert read_report(spark, tmp_path / "skipped_runs") == [(2,)]
    parsed = run_sql(stored_runs.READ_STAGE_SQL, awkward_dir).to_pylist()
    invalid_ids = [
        r["line_id"]
        for r in parsed
        if r["layout"] == "word_count" and not r["is_valid"]
    ]
    assert [row[0] for row in read_report(spark, tmp_path / "quarantine")] == sorted(
        invalid_ids
    )

    rows = sorted(
        result_df.where("run_id = 0").collect(), key=lambda r: f"{r[1]}@{r[2]}".encode()
    )
    content = "\n".join(read_output_lines(tmp_path / "score/run_id=0")) + "\n"
    stored = [
        (key, float(score)) for key, score in re.findall(r"([^\t]*)\t(.*)\n", content)
    ]
    assert stored == [(f"{row.doc_id}@{row.word}", row.score) for row in rows]
    sizes = "\n".join(read_output_lines(tmp_path / "doc_size/run_id=0"))
    assert all(
        f"{r.word}@{r.doc_id}\t{r.word_count}/{r.doc_size}" in sizes for r in rows
    )


def test_comparisons_report_excluded_records(spark, awkward_dir, tmp_path):
    differences = stored_runs.diff_results(spark, awkward_dir, str(tmp_path)).collect()
    agreement_by_run = {
        row[0]: row[-1] for row in read_report(spark, tmp_path / "agreement")
    }
    assert agreement_by_run == {
        0: True,
        2: True,
        6: False,
        7: True,
        8: False,
        20: False,
        21: True,
    }
    assert {row.status for row in differences if row.run_id == 8} == {"extra"}
    assert {row.status for row in differences if row.run_id == 20} == {"missing"}

    stored_runs.diff_keys(spark, awkward_dir, str(tmp_path))
    keyless_lines = [row[-1] for row in read_report(spark, tmp_path / "keyless_lines")]
    assert keyless_lines == [None, "", "INFO a log line", "a@d", "a\tb@d\t1"]

    paired_count = stored_runs.multiply_factors(
        spark, awkward_dir, str(tmp_path)
    ).count()
    parsed = run_sql(stored_runs.READ_STAGE_SQL, awkward_dir).to_pylist()
    factors = [r for r in parsed if r["layout"] in ("tf", "icf") and r["is_valid"]]
    factor_keys = {(r["run_id"], r["doc_id"], r["word"], r["layout"]) for r in factors}
    unpaired = read_report(spark, tmp_path / "unpaired")
    assert set(unpaired) <= factor_keys
    assert len(unpaired) + 2 * paired_count == len(factor_keys)
