"""Descriptive statistics for corpora and their vocabularies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    ln,
    size,
    sqrt,
    try_divide,
    when,
)

from wordheft.functions.profiles import PLAIN, Profile
from wordheft.operators.counting import count_documents, count_words, count_words_by
from wordheft.operators.joins import skew_aware_join, union_by_name
from wordheft.operators.ordering import with_running_totals
from wordheft.sources.scratch import snapshot

# Chi-square critical value for p = 0.001 with one degree of freedom.
SIGNIFICANT_KEYNESS = 10.83


def compute_word_totals(
    docs: DataFrame, profile: Profile = PLAIN, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``occurrences`` and ``doc_freq`` for each word in each corpus."""
    return (
        count_words(docs.select(*by, "text"), profile)
        .groupBy(*by, "word")
        .agg(F.sum("word_count").alias("occurrences"), F.count("*").alias("doc_freq"))
    )


def find_stop_words(
    docs: DataFrame, profile: Profile, by: Sequence[str], min_share: float = 0.5
) -> DataFrame:
    """Find words in at least ``min_share`` of a corpus's documents, with ``icf`` and ``token_share``."""
    word_totals = snapshot(compute_word_totals(docs, profile, by)).frame
    corpus_totals = (
        union_by_name(word_totals, count_documents(docs, by))
        .groupBy(*by)
        .agg(F.sum("occurrences").alias("tokens"), F.sum("num_docs").alias("num_docs"))
    )
    return (
        skew_aware_join(word_totals, corpus_totals, by, load="tokens")
        .where(col("doc_freq") >= col("num_docs") * min_share)
        .withColumns(
            {"icf": profile.icf(), "token_share": col("occurrences") / col("tokens")}
        )
    )


def build_word_dictionary(docs: DataFrame, profile: Profile = PLAIN) -> DataFrame:
    """Rank all words from 1 by descending frequency, with their cumulative token ``coverage``."""
    occurrences = col("occurrences")
    word_totals = snapshot(
        compute_word_totals(docs, profile), tokens=F.sum(occurrences)
    )
    order_by = [occurrences.desc(), "word"]
    ranked = with_running_totals(
        word_totals.frame, [], order_by, word_no=lit(1), coverage=occurrences
    )
    return ranked.withColumn("coverage", col("coverage") / word_totals.totals["tokens"])


def expand_scopes(df: DataFrame) -> DataFrame:
    """Emit each row twice: unchanged in ``scope`` "corpus", and with an empty ``corpus`` in "all".

    An extra placeholder row of nulls ensures the "all" scope is reported even for empty input.
    """
    scoped_df = df.withColumn("scope", explode(lit(["corpus", "all"])))
    corpus = when(col("scope") == "corpus", col("corpus")).otherwise("")
    placeholder_df = df.sparkSession.sql("SELECT 'all' AS scope, '' AS corpus")
    return union_by_name(scoped_df.withColumn("corpus", corpus), placeholder_df)


def summarize_corpora(docs: DataFrame, profile: Profile = PLAIN) -> DataFrame:
    """Summarize documents, tokens, vocabulary and document lengths, per corpus and overall.

    The exact median is computed from a histogram of lengths. A corpus of T tokens has at most
    sqrt(2 T) distinct lengths, so the histogram stays small for any corpus.
    """
    scope_keys = ["scope", "corpus"]
    doc_length = size(profile.words(col("text"))).cast("bigint").alias("size")
    histogram = expand_scopes(docs.groupBy("corpus", doc_length).count())
    histogram = histogram.groupBy(*scope_keys, "size").agg(F.sum("count").alias("docs"))
    scope_window = Window.partitionBy(*scope_keys)
    is_at_or_above_median = F.sum("docs").over(
        scope_window.orderBy("size")
    ) * 2 >= F.sum("docs").over(scope_window)
    length_stats = (
        histogram.withColumn("past_half", is_at_or_above_median)
        .groupBy(*scope_keys)
        .agg(
            F.sum("docs").alias("num_docs"),
            F.sum(when(col("size") == 0, col("docs"))).alias("wordless_docs"),
            F.sum(col("size") * col("docs")).alias("tokens"),
            F.min(when(col("past_half"), col("size"))).alias("median_size"),
            F.max("size").alias("max_size"),
        )
    )
    vocabulary_stats = (
        expand_scopes(count_words_by(docs, ["corpus"], profile))
        .groupBy(*scope_keys, "word")
        .agg((F.sum("word_count") == 1).alias("is_single"))
        .groupBy(*scope_keys)
        .agg(
            F.count("word").alias("vocabulary"),
            count_if("is_single").alias("single_words"),
        )
    )
    return length_stats.join(vocabulary_stats, scope_keys, "left").fillna(0)


def compare_corpora(scores: DataFrame) -> DataFrame:
    """Compute ``shared_words``, ``jaccard`` and ``cosine`` for each pair of corpora sharing a word.

    Scores are first summed into one weight per corpus and word, so the self-join pairs corpora
    rather than documents, and the pairs are partially aggregated in each task before the shuffle.
    """
    vectors = snapshot(
        scores.groupBy("corpus", "word").agg(F.sum("score").alias("weight"))
    )
    corpus_totals = snapshot(
        vectors.frame.groupBy("corpus").agg(
            F.count("*").alias("words"), sqrt(F.sum(col("weight") ** 2)).alias("norm")
        )
    )

    def suffix_columns(side: str, *names: str) -> list[Column]:
        return [col(name).alias(f"{name}_{side}") for name in ("corpus", *names)]

    vectors_a, vectors_b = (
        vectors.select("word", *suffix_columns(side, "weight")) for side in "ab"
    )
    pairs = (
        skew_aware_join(vectors_a.frame, vectors_b, ["word"])
        .where(col("corpus_a") < col("corpus_b"))
        .groupBy("corpus_a", "corpus_b")
        .agg(
            F.count("*").alias("shared_words"),
            F.sum(col("weight_a") * col("weight_b")).alias("dot"),
        )
    )
    for side in "ab":
        pairs = skew_aware_join(
            pairs,
            corpus_totals.select(*suffix_columns(side, "words", "norm")),
            [f"corpus_{side}"],
        )
    shared_words = col("shared_words")
    cosine = try_divide("dot", col("norm_a") * col("norm_b"))
    return pairs.select(
        "corpus_a",
        "corpus_b",
        shared_words,
        (shared_words / (col("words_a") + col("words_b") - shared_words)).alias(
            "jaccard"
        ),
        coalesce(cosine, lit(0.0)).alias("cosine"),
    )


def find_distinctive_words(
    docs: DataFrame, min_keyness: float = SIGNIFICANT_KEYNESS
) -> DataFrame:
    """Find words overrepresented in a corpus relative to all others, by log-likelihood ratio."""
    counts = snapshot(count_words_by(docs, ["corpus"])).frame
    word_totals = counts.groupBy("word").agg(
        F.sum("word_count").alias("overall"), F.count("*").alias("corpora")
    )
    token_counts = counts.groupBy("corpus").agg(F.sum("word_count").alias("size_in"))
    corpus_totals = snapshot(token_counts, tokens=F.sum("size_in"))
    total_tokens = lit(corpus_totals.totals["tokens"])
    contingency_df = skew_aware_join(counts, word_totals, ["word"], load="corpora")
    contingency_df = skew_aware_join(
        contingency_df, corpus_totals, ["corpus"], load="size_in"
    ).withColumns(
        {
            "count_in": col("word_count"),
            "count_out": col("overall") - col("word_count"),
            "size_out": total_tokens - col("size_in"),
            "rate": col("overall") / total_tokens,
        }
    )

    def relative_frequency(side: str) -> Column:
        return try_divide(f"count_{side}", f"size_{side}")

    def log_likelihood_term(side: str) -> Column:
        count = col(f"count_{side}")
        return when(
            count > 0, count * ln(relative_frequency(side) / col("rate"))
        ).otherwise(0.0)

    keyness = (2 * (log_likelihood_term("in") + log_likelihood_term("out"))).alias(
        "keyness"
    )
    overrepresented_df = contingency_df.where(
        relative_frequency("in") > relative_frequency("out")
    )
    result = overrepresented_df.select(
        "corpus", "word", "count_in", "count_out", keyness
    )
    return result.where(col("keyness") >= min_keyness)
