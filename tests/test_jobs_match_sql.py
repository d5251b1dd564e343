"""Test that every job with a reference SQL query returns the same rows as DuckDB.

Jobs run concurrently because Spark scheduling overhead dominates on tables this small.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

from tests.sql_check import assert_same_rows, run_sql
from wordheft.plans.catalog import discover_jobs

SQL_BY_JOB = {
    name: statement
    for name, job in discover_jobs().items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


def compare_all_jobs(spark, data_dir: str, subtests) -> None:
    def assert_job_matches_sql(name: str) -> None:
        assert_same_rows(
            discover_jobs()[name](spark, data_dir), run_sql(SQL_BY_JOB[name], data_dir)
        )

    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(assert_job_matches_sql, name) for name in SQL_BY_JOB
        }
    for name, future in futures.items():
        with subtests.test(name):
            future.result()


def test_jobs_match_sql_on_sample_tables(spark, small_dir, subtests):
    compare_all_jobs(spark, small_dir, subtests)


def test_jobs_match_sql_on_edge_case_tables(spark, awkward_dir, subtests):
    compare_all_jobs(spark, awkward_dir, subtests)


def test_jobs_match_sql_on_edge_case_tables_with_large_table_plans(
    spark, awkward_dir, cramped, subtests
):
    compare_all_jobs(spark, awkward_dir, subtests)
