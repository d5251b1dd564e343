"""End-to-end jobs that score a table of documents and write the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordheft.functions.profiles import CLEANED, PLAIN, SPLIT, Profile
from wordheft.operators import counting, scoring
from wordheft.operators.counting import LINE_DOC_KEYS
from wordheft.plans import sql
from wordheft.sources.scratch import create_scratch_folder
from wordheft.sources.tables import read_table, read_texts, write_table

_FACTORS = (
    "word",
    "word_count",
    "doc_size",
    "tf",
    "doc_freq",
    "num_docs",
    "icf",
    "score",
)
_COUNTS = ("word", "word_count", "doc_size", "doc_freq", "num_docs", "score")


def score_table(
    docs: DataFrame, output: str, profile: Profile = PLAIN, by: Sequence[str] = ()
) -> DataFrame:
    """Score a table of ``doc_id`` and ``text``, writing all factors to ``<output>/scores``."""
    scores = scoring.score_documents(docs.select(*by, "doc_id", "text"), profile, by)
    return write_table(scores.select(*by, "doc_id", *_FACTORS), f"{output}/scores", by)


def score_plain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the TF-ICF score of every word in every document.

    Case and punctuation are preserved. A word that occurs in all documents scores 0, and its rows
    are kept.
    """
    docs = read_texts(spark, data_dir, "documents", "doc_id")
    return score_table(docs, output or create_scratch_folder(spark, "scores"))


SCORE_PLAIN_SQL = (
    f"SELECT doc_id, {', '.join(_FACTORS)} FROM {sql.scores_sql('documents')}"
)


def score_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score documents split on whitespace, counting any empty tokens that the split produces."""
    docs = read_texts(spark, data_dir, "corpus_docs", "doc_id")
    return score_table(docs, output or create_scratch_folder(spark, "scores"), SPLIT)


SCORE_SPLIT_SQL = f"""
    SELECT doc_id, {", ".join(_FACTORS)} FROM {sql.scores_sql("corpus_docs", words=sql.SPLIT_WORDS)}"""


def score_corpora(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each corpus independently in one run, writing to ``<output>/scores/corpus=<name>``."""
    output = output or create_scratch_folder(spark, "scores")
    docs = read_texts(spark, data_dir, "corpus_docs", "corpus", "doc_id")
    scores = scoring.score_documents(docs, by=["corpus"]).select(
        "corpus", "doc_id", *_COUNTS
    )
    return write_table(scores, f"{output}/scores", ["corpus"])


SCORE_CORPORA_SQL = f"""
    SELECT corpus, doc_id, {", ".join(_COUNTS)}
    FROM {sql.scores_sql("corpus_docs", "corpus, doc_id", by="corpus")}"""


def score_cleaned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and score line-based documents, which may be very large, independently per corpus.

    Writes the tables ``word_counts``, ``doc_sizes`` and ``scores`` under ``output``. Each is
    computed from the previous one, and a rerun overwrites all three.
    """
    output = output or create_scratch_folder(spark, "scores")
    lines = read_table(spark, data_dir, "corpus_lines")
    counts = counting.count_words_by(
        counting.deduplicate_lines(lines), LINE_DOC_KEYS, CLEANED
    )
    counts = write_table(counts, f"{output}/word_counts")
    counts_with_size = write_table(
        counting.with_doc_size(counts, LINE_DOC_KEYS), f"{output}/doc_sizes"
    )
    corpus_sizes = counting.count_documents(
        lines.select(*LINE_DOC_KEYS).distinct(), ["corpus"]
    )
    scores = scoring.score_counts(counts_with_size, corpus_sizes, CLEANED, ["corpus"])
    return write_table(
        scores.select(*LINE_DOC_KEYS, *_COUNTS), f"{output}/scores", ["corpus"]
    )


SCORE_CLEANED_SQL = f"""
    SELECT corpus, file_name, {", ".join(_COUNTS)}
    FROM {sql.scores_sql(sql.UNIQUE_LINES, "corpus, file_name", "corpus", sql.CLEANED_WORDS, "ln")}"""
