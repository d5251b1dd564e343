"""Parse and validate the text output of previous runs.

``lines`` has ``line_id``, ``run_id``, ``layout`` and ``text``; ``runs`` has ``run_id``,
``num_docs`` and ``baseline_run_id``. Lines may be truncated, duplicated or mixed with log output.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    try_sum,
    when,
)

from wordheft.functions.layouts import DOC_SIZE, LAYOUTS, TF, Layout
from wordheft.operators.joins import skew_aware_join
from wordheft.sources.scratch import snapshot

RUN_KEY = ("run_id", "doc_id", "word")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``text`` with ``is_valid`` and the fields of all layouts, null where absent."""
    text, layout = col("text"), col("layout")
    validity_checks = [
        when(layout == name, spec.fits(text)) for name, spec in LAYOUTS.items()
    ]
    field_cases: dict[str, list[Column]] = defaultdict(list)
    for name, spec in LAYOUTS.items():
        for field, value in spec.fields(text).items():
            field_cases[field].append(when(col("is_valid") & (layout == name), value))
    return (
        lines.withColumn("is_valid", coalesce(*validity_checks, lit(False)))
        .withColumns(
            {field: coalesce(*values) for field, values in field_cases.items()}
        )
        .drop("text")
    )


def filter_by_layout(lines: DataFrame, *layouts: Layout) -> DataFrame:
    """Return the lines whose ``layout`` column names one of the given layouts."""
    return lines.where(col("layout").isin([layout.name for layout in layouts]))


def get_invalid_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines that are labeled with the layout but do not match its format."""
    return filter_by_layout(lines, layout).where(~layout.fits(col("text")))


def get_latest_entries(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the values of the latest valid line for each run, document and word."""
    valid_lines = filter_by_layout(lines, layout).where(layout.fits(col("text")))
    latest = [max_by(value, "line_id").alias(value) for value in layout.values]
    return (
        valid_lines.withColumns(layout.fields(col("text")))
        .groupBy(*RUN_KEY)
        .agg(*latest)
    )


def audit_doc_sizes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the errors in each run's document-size lines and flag valid runs with ``is_sound``.

    A document is invalid if a line reports a size that differs from the sum of its word counts.
    A run is valid if it has no malformed lines, duplicate lines or invalid documents, and its
    ``num_docs`` is at least the number of documents seen.
    """
    matches_layout = DOC_SIZE.fits(col("text"))
    # Invalid lines have null fields, so they form one group per run at each aggregation level.
    per_word = (
        filter_by_layout(lines, DOC_SIZE, TF)
        .withColumn("text", when(matches_layout, col("text")))
        .withColumns(DOC_SIZE.fields(col("text")))
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("lines"),
            *(max_by(value, "line_id").alias(value) for value in DOC_SIZE.values),
        )
    )
    total = try_sum("word_count")
    per_doc = per_word.groupBy("run_id", "doc_id").agg(
        F.sum("lines").alias("lines"),
        count("*").alias("words"),
        (total.eqNullSafe(F.min("doc_size")) & (total == F.max("doc_size"))).alias(
            "adds_up"
        ),
    )
    is_valid = col("doc_id").isNotNull()
    line_count = col("lines")
    per_run = per_doc.groupBy("run_id").agg(
        F.sum(line_count).alias("total_lines"),
        F.sum(when(is_valid, 0).otherwise(line_count)).alias("bad_lines"),
        F.sum(when(is_valid, line_count - col("words")).otherwise(0)).alias(
            "repeated_lines"
        ),
        count("doc_id").alias("docs_seen"),
        count_if(is_valid & ~col("adds_up")).alias("bad_docs"),
    )
    has_no_errors = greatest("bad_lines", "repeated_lines", "bad_docs") == 0
    is_num_docs_valid = coalesce(col("num_docs") >= col("docs_seen"), lit(False))
    report = per_run.join(runs.select("run_id", "num_docs"), "run_id", "left")
    return report.withColumn("is_sound", has_no_errors & is_num_docs_valid).drop(
        "num_docs"
    )


def get_runs_with_baseline(runs: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``baseline_run_id`` for the runs that have a baseline."""
    return runs.select("run_id", "baseline_run_id").dropna()


def align_with_baselines(
    rows: DataFrame, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of runs with a baseline, and the baseline rows under the same ``run_id``."""
    pairs = snapshot(get_runs_with_baseline(runs))
    run_rows = skew_aware_join(rows, pairs, ["run_id"], "left_semi")
    baseline = rows.withColumnRenamed("run_id", "baseline_run_id")
    return run_rows, skew_aware_join(baseline, pairs, ["baseline_run_id"]).drop(
        "baseline_run_id"
    )


def summarize_agreement(differences: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the ``differences`` of each run with a baseline; ``agrees`` means there are none."""
    counts = differences.groupBy("run_id").agg(count("*").alias("differences"))
    report = (
        get_runs_with_baseline(runs)
        .join(counts, "run_id", "left")
        .fillna(0, "differences")
    )
    return report.withColumn("agrees", col("differences") == 0)
