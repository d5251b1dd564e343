"""Jobs that tokenize documents and report the effects of token cleaning."""

from pyspark.sql import DataFrame, SparkSession

from wordheft.functions.profiles import SPLIT
from wordheft.operators import tokens
from wordheft.plans import sql
from wordheft.sources.tables import read_texts


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence in each document, preserving case and punctuation."""
    return tokens.tokenize(read_texts(spark, data_dir, "corpus_docs", "doc_id"))


TOKENIZE_SQL = f"SELECT doc_id, word FROM {sql.tokens('corpus_docs')}"


def tokenize_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents on whitespace; empty text or leading whitespace yields an empty token."""
    return tokens.tokenize(read_texts(spark, data_dir, "corpus_docs", "doc_id"), SPLIT)


TOKENIZE_SPLIT_SQL = (
    f"SELECT doc_id, word FROM {sql.tokens('corpus_docs', sql.SPLIT_WORDS)}"
)


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document's distinct tokens to lowercase words with punctuation removed."""
    docs = read_texts(spark, data_dir, "corpus_docs", "doc_id")
    words = tokens.normalize_tokens(tokens.count_raw_tokens(docs))
    return words.select("doc_id", "token", "word", "occurrences")


NORMALIZE_TOKENS_SQL = f"""
    SELECT doc_id, token, {sql.NORMALIZED_TOKEN} AS word, count(*) AS occurrences
    FROM (SELECT doc_id, unnest({sql.RAW_TOKENS}) AS token FROM corpus_docs)
    GROUP BY doc_id, token"""


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that pass the cleaning rules, mapping each word to its raw spellings."""
    return tokens.filter_tokens(normalize_tokens(spark, data_dir))


FILTER_TOKENS_SQL = (
    f"SELECT * FROM ({NORMALIZE_TOKENS_SQL}) WHERE ({sql.DROPPED_BY}) IS NULL"
)


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct tokens with their normalized form and drop reason, if any."""
    annotated = tokens.add_drop_reason(normalize_tokens(spark, data_dir))
    return annotated.select("doc_id", "token", "word", "dropped_by", "occurrences")


CLEAN_TOKENS_SQL = f"""
    SELECT doc_id, token, word, {sql.DROPPED_BY} AS dropped_by, occurrences
    FROM ({NORMALIZE_TOKENS_SQL})"""


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of tokens each cleaning rule drops per language, and its top dropped word.

    The rules were designed for English; this shows where they drop valid words in other languages.
    """
    return tokens.audit_filter(
        read_texts(spark, data_dir, "documents", "lang"), ["lang"]
    )


FILTER_AUDIT_SQL = f"""
    WITH words AS (
        SELECT lang, {sql.NORMALIZED_TOKEN} AS word, count(*) AS n
        FROM (SELECT lang, unnest({sql.RAW_TOKENS}) AS token FROM documents) GROUP BY ALL)
    SELECT lang, coalesce({sql.DROPPED_BY}, 'kept') AS outcome, sum(n)::BIGINT AS tokens,
        sum(n) / sum(sum(n)) OVER (PARTITION BY lang) AS token_share,
        first(word ORDER BY n DESC, word) AS top_word
    FROM words GROUP BY lang, outcome"""
