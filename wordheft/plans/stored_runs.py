"""Jobs that load, audit, resume and compare earlier runs from their stored text output.

Valid lines are deduplicated per run, document and word, keeping the highest ``line_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count, substring_index, when

from wordheft.functions.layouts import DOC_SIZE, ICF, SCORE, TF, WORD_COUNT, CountLayout
from wordheft.functions.profiles import CLEANED
from wordheft.operators import reconcile, scoring, stored_runs
from wordheft.operators.counting import with_doc_size
from wordheft.operators.joins import skew_aware_join
from wordheft.operators.stored_runs import RUN_KEY
from wordheft.sources import stages
from wordheft.sources.scratch import create_scratch_folder, snapshot
from wordheft.sources.tables import read_table, read_texts, write_report, write_table


def _read_stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_lines")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_runs")


def read_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored lines of every layout into typed columns, flagging invalid lines."""
    lines = read_texts(spark, data_dir, "stage_lines", "line_id", "run_id", "layout")
    return stored_runs.parse_lines(lines)


READ_STAGE_SQL = r"""
    WITH cut AS (
        SELECT *, CASE
            WHEN layout = 'word_count' THEN regexp_extract(
                text, '^([^\t]*)@([^@\t]+)\t([0-9]{1,12})()$', ['p', 'q', 'a', 'b'])
            WHEN layout IN ('doc_size', 'tf', 'icf') THEN regexp_extract(
                text, '^([^\t]*)@([^@\t]+)\t([0-9]{1,12})/([0-9]{1,12})$', ['p', 'q', 'a', 'b'])
            WHEN layout = 'score' THEN regexp_extract(
                text, '^([^@\t]+)@([^\t]*)\t([0-9]{1,12}(?:\.[0-9]+)?(?:[eE][-+]?[0-9]{1,2})?)()$',
                ['p', 'q', 'a', 'b'])
            END AS m
        FROM stage_lines),
    judged AS (
        SELECT *, try_cast(m.a AS BIGINT) AS a, try_cast(m.b AS BIGINT) AS b,
            coalesce(m.a <> '' AND (layout = 'score' OR a > 0 AND coalesce(b, 1) > 0), false) AS ok
        FROM cut)
    SELECT line_id, run_id, layout, ok AS is_valid,
        CASE WHEN ok THEN if(layout = 'score', m.p, m.q) END AS doc_id,
        CASE WHEN ok THEN if(layout = 'score', m.q, m.p) END AS word,
        CASE WHEN ok AND layout IN ('word_count', 'doc_size', 'tf') THEN a END AS word_count,
        CASE WHEN ok AND layout IN ('doc_size', 'tf') THEN b END AS doc_size,
        CASE WHEN ok AND layout = 'icf' THEN a END AS num_docs,
        CASE WHEN ok AND layout = 'icf' THEN b END AS doc_freq,
        CASE WHEN ok AND layout = 'score' THEN try_cast(m.a AS DOUBLE) END AS score
    FROM judged"""

_ENTRIES = f"""(
    SELECT * FROM ({READ_STAGE_SQL}) WHERE is_valid
    QUALIFY line_id = max(line_id) OVER (PARTITION BY run_id, layout, doc_id, word))"""


def validate_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run's document sizes before reuse: invalid lines, duplicates and wrong totals."""
    return stored_runs.audit_doc_sizes(
        _read_stage_lines(spark, data_dir), _runs(spark, data_dir)
    )


VALIDATE_STAGES_SQL = f"""
    WITH kept AS (
        SELECT *, sum(word_count) OVER (PARTITION BY run_id, doc_id) AS total
        FROM (
            SELECT * FROM ({READ_STAGE_SQL}) WHERE is_valid AND layout IN ('doc_size', 'tf')
            QUALIFY line_id = max(line_id) OVER (PARTITION BY run_id, doc_id, word)))
    SELECT l.run_id, count(*) AS total_lines, count(*) FILTER (NOT l.is_valid) AS bad_lines,
        count(*) FILTER (l.is_valid AND k.line_id IS NULL) AS repeated_lines,
        count(DISTINCT k.doc_id) AS docs_seen,
        count(DISTINCT k.doc_id) FILTER (k.doc_size <> k.total) AS bad_docs,
        bad_lines + repeated_lines + bad_docs = 0
            AND coalesce(min(r.num_docs) >= docs_seen, false) AS is_sound
    FROM ({READ_STAGE_SQL}) l
    LEFT JOIN kept k ON k.line_id = l.line_id
    LEFT JOIN stored_runs r ON r.run_id = l.run_id
    WHERE l.layout IN ('doc_size', 'tf') GROUP BY l.run_id"""


def resume_from_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume runs that stopped after the word count stage: compute document sizes and scores.

    Overwrites the text folders ``doc_size`` and ``score`` under ``output``, partitioned by run,
    and the tables ``quarantine`` (invalid lines) and ``skipped_runs`` (no document count).
    """
    return _resume(
        spark, data_dir, WORD_COUNT, output or create_scratch_folder(spark, "resumed")
    )


def resume_from_doc_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume runs that stopped after the document size stage, using the stored sizes as is.

    Overwrites the text folder ``score`` under ``output``, partitioned by run, and the tables
    ``quarantine`` (invalid lines) and ``skipped_runs`` (no document count).
    """
    return _resume(
        spark, data_dir, DOC_SIZE, output or create_scratch_folder(spark, "resumed")
    )


def _resume(
    spark: SparkSession, data_dir: str, layout: CountLayout, output: str
) -> DataFrame:
    lines = stored_runs.filter_by_layout(_read_stage_lines(spark, data_dir), layout)
    # Documents without words emit no lines, so the lines cannot restore a missing document count.
    doc_counts = (
        _runs(spark, data_dir).where(col("num_docs") > 0).select("run_id", "num_docs")
    )
    skipped = lines.select("run_id").distinct().join(doc_counts, "run_id", "left_anti")
    write_report(
        skipped, f"{output}/skipped_runs", "runs skipped for lack of a document count"
    )
    write_report(
        stored_runs.get_invalid_lines(lines, layout),
        f"{output}/quarantine",
        "invalid lines",
    )

    resumable = skew_aware_join(
        lines, doc_counts.select("run_id"), ["run_id"], "left_semi"
    )
    counts = snapshot(stored_runs.get_latest_entries(resumable, layout)).frame
    vocabulary = scoring.rarities(counts, doc_counts, CLEANED, ["run_id"])
    if layout == WORD_COUNT:
        counts = with_doc_size(counts, ["run_id", "doc_id"])
        stages.write_stages(
            counts, {f"{output}/doc_size": DOC_SIZE}, ["run_id"], check_names=False
        )
    scores = scoring.weigh(counts, vocabulary, CLEANED, ["run_id"])
    stages.write_stages(
        scores, {f"{output}/score": SCORE}, ["run_id"], check_names=False
    )
    return scores.select(
        *RUN_KEY, "word_count", "doc_size", "doc_freq", "num_docs", "score"
    )


def _resume_sql(layout: str, doc_size: str) -> str:
    return f"""
        SELECT *, ln(word_count / doc_size + 1) * ln((num_docs + 1) / (doc_freq + 1)) AS score
        FROM (
            SELECT run_id, doc_id, word, word_count, {doc_size} AS doc_size,
                count(*) OVER (PARTITION BY run_id, word) AS doc_freq, r.num_docs
            FROM {_ENTRIES} e JOIN stored_runs r USING (run_id)
            WHERE layout = '{layout}' AND r.num_docs > 0)"""


RESUME_FROM_WORD_COUNTS_SQL = _resume_sql(
    "word_count", "sum(word_count) OVER (PARTITION BY run_id, doc_id)::BIGINT"
)
RESUME_FROM_DOC_SIZES_SQL = _resume_sql("doc_size", "e.doc_size")


def multiply_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each run's separately stored TF and ICF entries and multiply them into scores.

    Keys present on only one side are not scored and are written to ``<output>/unpaired``.
    """
    output = output or create_scratch_folder(spark, "factors")
    lines = _read_stage_lines(spark, data_dir)
    tf = scoring.term_frequency(stored_runs.get_latest_entries(lines, TF))
    icf = scoring.inverse_corpus_frequency(stored_runs.get_latest_entries(lines, ICF))
    joined = snapshot(scoring.join_factors(tf, icf, RUN_KEY, "full")).frame

    only_in = when(col("icf").isNull(), TF.name).otherwise(ICF.name).alias("only_in")
    unmatched = joined.where(col("score").isNull()).select(*RUN_KEY, only_in)
    write_report(unmatched, f"{output}/unpaired", "keys in only one listing")
    factor_cols = "word_count", "doc_size", "tf", "doc_freq", "num_docs", "icf", "score"
    return joined.dropna(subset="score").select(*RUN_KEY, *factor_cols)


MULTIPLY_FACTORS_SQL = f"""
    SELECT run_id, doc_id, word, t.word_count, t.doc_size,
        log10(t.word_count / t.doc_size + 1) AS tf, i.doc_freq, i.num_docs,
        log10((i.num_docs + 1) / (i.doc_freq + 1)) AS icf, tf * icf AS score
    FROM {_ENTRIES} t JOIN {_ENTRIES} i USING (run_id, doc_id, word)
    WHERE t.layout = 'tf' AND i.layout = 'icf'"""


def diff_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return word count keys present in a run or its baseline but not both, ignoring values.

    Lines without exactly one tab have no key and are written to ``<output>/keyless_lines``.
    """
    output = output or create_scratch_folder(spark, "diff")
    lines = stored_runs.filter_by_layout(_read_stage_lines(spark, data_dir), WORD_COUNT)
    has_key = regexp_count("text", lit("\t")).eqNullSafe(1)
    write_report(
        lines.where(~has_key),
        f"{output}/keyless_lines",
        "lines without exactly one tab",
    )

    pair_key = substring_index("text", "\t", 1).alias("pair_key")
    keys = lines.where(has_key).select("run_id", pair_key)
    actual, baseline = stored_runs.align_with_baselines(keys, _runs(spark, data_dir))
    return reconcile.diff_keys(
        actual, baseline, ["run_id", "pair_key"], ("run", "baseline")
    )


DIFF_KEYS_SQL = r"""
    WITH keys AS (
        SELECT run_id, split_part(text, chr(9), 1) AS pair_key FROM stage_lines
        WHERE layout = 'word_count' AND regexp_full_match(text, '[^\t]*\t[^\t]*')),
    own AS (
        SELECT run_id, pair_key FROM keys JOIN stored_runs USING (run_id)
        WHERE baseline_run_id IS NOT NULL),
    baseline AS (
        SELECT r.run_id, pair_key FROM keys JOIN stored_runs r ON keys.run_id = r.baseline_run_id)
    SELECT *, 'run' AS side FROM (FROM own EXCEPT FROM baseline)
    UNION ALL
    SELECT *, 'baseline' AS side FROM (FROM baseline EXCEPT FROM own)"""


def diff_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the scores that are missing, extra or changed in a run relative to its baseline.

    Writes whether each compared run matches its baseline to ``<output>/agreement``.
    """
    output = output or create_scratch_folder(spark, "diff")
    runs = _runs(spark, data_dir)
    scores = stored_runs.get_latest_entries(_read_stage_lines(spark, data_dir), SCORE)
    actual, expected = stored_runs.align_with_baselines(scores, runs)
    differences = snapshot(reconcile.diff_results(actual, expected, RUN_KEY)).frame
    write_table(
        stored_runs.summarize_agreement(differences, runs), f"{output}/agreement"
    )
    return differences


DIFF_RESULTS_SQL = f"""
    WITH scores AS (SELECT run_id, doc_id, word, score FROM {_ENTRIES} WHERE layout = 'score'),
    own AS (
        SELECT run_id, doc_id, word, score AS actual FROM scores JOIN stored_runs USING (run_id)
        WHERE baseline_run_id IS NOT NULL),
    baseline AS (
        SELECT r.run_id, doc_id, word, score AS expected
        FROM scores JOIN stored_runs r ON scores.run_id = r.baseline_run_id)
    SELECT run_id, doc_id, word, actual, expected,
        CASE WHEN actual IS NULL THEN 'missing' WHEN expected IS NULL THEN 'extra'
            ELSE 'changed' END AS status
    FROM own FULL JOIN baseline USING (run_id, doc_id, word)
    WHERE coalesce(abs(actual - expected) > 1e-12, true)"""
