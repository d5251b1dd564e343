"""Tokenization and token filtering. Columns other than ``text`` are copied to every token row."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct

from wordheft.functions.profiles import PLAIN, Profile
from wordheft.functions.words import (
    DROP_RULES,
    first_matching_drop_rule,
    normalize_text,
    extract_raw_tokens,
)
from wordheft.operators.counting import count_words_per_row


def tokenize(docs: DataFrame, profile: Profile = PLAIN) -> DataFrame:
    """Explode ``text`` into one row per occurrence of a ``word``."""
    return docs.withColumn("word", explode(profile.words(col("text")))).drop("text")


def count_raw_tokens(docs: DataFrame) -> DataFrame:
    """Count each document's tokens before cleaning, as ``token`` and ``occurrences``."""
    counts = count_words_per_row(docs, extract_raw_tokens(col("text"))).drop("doc_size")
    return counts.withColumnsRenamed({"word": "token", "word_count": "occurrences"})


def normalize_tokens(tokens: DataFrame) -> DataFrame:
    """Add ``word``: the lowercased ``token``, without the punctuation that cleaning removes."""
    return tokens.withColumn("word", normalize_text(col("token")))


def add_drop_reason(tokens: DataFrame, rules: Iterable[str] = DROP_RULES) -> DataFrame:
    """Add ``dropped_by``: the first drop rule that matches the normalized ``word``, or null."""
    return tokens.withColumn("dropped_by", first_matching_drop_rule(col("word"), rules))


def filter_tokens(tokens: DataFrame, rules: Iterable[str] = DROP_RULES) -> DataFrame:
    """Keep the rows whose normalized ``word`` matches none of the drop ``rules``."""
    return tokens.where(first_matching_drop_rule(col("word"), rules).isNull())


def audit_filter(docs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report ``tokens``, ``token_share`` and ``top_word`` per group and cleaning ``outcome``.

    Tokens are aggregated first, so the rules run once per distinct token, not per occurrence.
    """
    tokens = docs.select(*by, explode(extract_raw_tokens(col("text"))).alias("token"))
    word_counts = (
        normalize_tokens(tokens.groupBy(*by, "token").count())
        .groupBy(*by, "word")
        .agg(F.sum("count").alias("tokens"))
    )
    outcome = coalesce(first_matching_drop_rule(col("word")), lit("kept")).alias(
        "outcome"
    )
    outcomes = word_counts.groupBy(*by, outcome).agg(
        F.sum("tokens").alias("tokens"),
        F.min(struct(-col("tokens"), "word"))["word"].alias("top_word"),
    )
    # Each group has only one row per outcome at this point, so the window is small.
    share = col("tokens") / F.sum("tokens").over(Window.partitionBy(*by))
    return outcomes.select(
        *by, "outcome", "tokens", share.alias("token_share"), "top_word"
    )
