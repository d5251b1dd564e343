"""Jobs that use sketches and samples to approximate statistics that are expensive to compute."""

from pyspark.sql import DataFrame, SparkSession

from wordheft.operators import estimates
from wordheft.operators.counting import LINE_DOC_KEYS
from wordheft.operators.scoring import build_vocabulary, score_documents
from wordheft.plans import sql
from wordheft.sources.scratch import create_scratch_folder
from wordheft.sources.tables import read_texts, write_table

_PERCENTS = (10, 25, 50, 75, 90, 99)


def approx_vocabulary_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the vocabulary size per corpus and overall, with about 1% error.

    Writes one sketch per corpus to ``<output>/sketches``, for merging with those of other runs.
    """
    output = output or create_scratch_folder(spark, "sketches")
    sketches = estimates.build_vocabulary_sketches(
        read_texts(spark, data_dir, "corpus_lines", "corpus")
    )
    return estimates.estimate_vocabulary_sizes(
        write_table(sketches, f"{output}/sketches")
    )


def approx_doc_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each word's document frequency and ICF directly from lines, with about 3% error."""
    lines = read_texts(spark, data_dir, "corpus_lines", *LINE_DOC_KEYS)
    return estimates.estimate_doc_frequencies(lines, LINE_DOC_KEYS)


def approx_heavy_words(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent words (heavy hitters) without counting the whole vocabulary."""
    return estimates.find_heavy_hitters(
        read_texts(spark, data_dir, "documents"), min_share
    )


APPROX_HEAVY_WORDS_SQL = f"""
    SELECT word, count(*) AS occurrences, sum(count(*)) OVER ()::BIGINT AS total_tokens
    FROM {sql.tokens("documents")} GROUP BY word QUALIFY occurrences * 1000 >= total_tokens"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per corpus, to help choose keyword and pruning thresholds."""
    scores = score_documents(
        read_texts(spark, data_dir, "corpus_docs", "corpus"), by=["corpus"]
    )
    quantiles = estimates.estimate_score_quantiles(scores, ["corpus"], _PERCENTS)
    return quantiles.select("corpus", "pct", "pairs", "score")


def sampled_rarity(spark: SparkSession, data_dir: str, share: float = 0.1) -> DataFrame:
    """Build a cheap background vocabulary with ICF from a reproducible sample of the documents."""
    sample = estimates.sample_documents(
        read_texts(spark, data_dir, "documents", "doc_id"), share
    )
    column_renames = {"doc_freq": "sample_freq", "num_docs": "sample_docs"}
    return build_vocabulary(sample).withColumnsRenamed(column_renames)
