"""Tests for the command-line interface."""

import gzip

import pytest
from tests.sql_check import assert_same_rows, run_sql
from wordheft.cli import main
from wordheft.plans.catalog import discover_jobs
from wordheft.plans.scoring import SCORE_PLAIN_SQL

pytestmark = pytest.mark.usefixtures("spark")


def test_score_table_overwrites_existing_output(spark, awkward_dir, tmp_path):
    output_arg = f"--output={tmp_path}"
    assert (
        main(
            [
                "score-table",
                f"{awkward_dir}/corpus_docs.parquet",
                "--by=corpus",
                output_arg,
            ]
        )
        == 0
    )
    assert (tmp_path / "scores/corpus=hot").is_dir()
    assert main(["score-table", f"{awkward_dir}/documents.parquet", output_arg]) == 0
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    assert_same_rows(scores_df, run_sql(SCORE_PLAIN_SQL, awkward_dir))


def test_run_passes_option_to_named_job(spark, awkward_dir, tmp_path):
    assert (
        main(["run", "top_keywords", awkward_dir, "--k=2", f"--output={tmp_path}"]) == 0
    )
    assert {
        row.rank_no for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {1, 2}


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["run", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["score-folder", "--output=o"],
        ["score-folder", "a", "b", "--output=o"],
        ["run", "x"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_missing_input_directory_fails_before_writing_output(tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["score-folders", f"{tmp_path}/absent", "--output", f"{tmp_path}/out"])
    assert not (tmp_path / "out").exists()
