"""Batch search, where each query is a row with a ``search_id`` and ``text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    collect_list,
    count,
    posexplode,
    reduce,
    size,
    transform,
)

from wordheft.functions.profiles import PLAIN, Profile
from wordheft.functions.rounding import desc_rounded
from wordheft.operators.counting import (
    count_documents,
    count_words,
    explode_distinct_words,
)
from wordheft.operators.joins import skew_aware_join, size_aware_join
from wordheft.operators.keywords import top_keywords
from wordheft.operators.ordering import first_row, top_k
from wordheft.operators.scoring import rarities, score_counts, weigh
from wordheft.sources.scratch import Snapshot, snapshot


def extract_search_terms(queries: DataFrame, profile: Profile = PLAIN) -> Snapshot:
    """Return ``search_id`` and ``word`` for each distinct word in each query."""
    return snapshot(
        explode_distinct_words(queries.select("search_id", "text"), profile)
    )


def score_searched_words(
    docs: DataFrame, terms: Snapshot, profile: Profile = PLAIN
) -> DataFrame:
    """Score only the words that appear in a query, in one pass over the text."""
    counts = skew_aware_join(
        count_words(docs, profile), terms.select("word"), ["word"], "left_semi"
    )
    return score_counts(snapshot(counts).frame, count_documents(docs), profile)


def compute_relevance(scores: DataFrame, terms: Snapshot) -> DataFrame:
    """Compute ``relevance`` (summed scores) and ``matched_words`` per query and matching document."""
    hits = skew_aware_join(scores.select("doc_id", "word", "score"), terms, ["word"])
    return hits.groupBy("search_id", "doc_id").agg(
        count("*").alias("matched_words"), F.sum("score").alias("relevance")
    )


def get_top_documents(scores: DataFrame, terms: Snapshot, k: int) -> DataFrame:
    """Return the ``k`` most relevant documents for each query, with ``rank_no``."""
    return top_k(
        compute_relevance(scores, terms),
        ["search_id"],
        [desc_rounded("relevance"), "doc_id"],
        k,
    )


def suggest_expansion_terms(
    docs: DataFrame,
    terms: Snapshot,
    max_docs: int,
    max_terms: int,
    profile: Profile = PLAIN,
) -> DataFrame:
    """Return the highest-scoring words in each query's top documents, excluding its own terms.

    Only those documents are scored in full, and only their words are counted across the corpus.
    """
    ranking = get_top_documents(
        score_searched_words(docs, terms, profile), terms, max_docs
    )
    top_docs = snapshot(ranking.select("search_id", "doc_id"))
    counts = snapshot(
        count_words(size_aware_join(docs, top_docs, ["doc_id"], "left_semi"), profile)
    ).frame
    candidate_words = counts.select("word").distinct()
    doc_words = skew_aware_join(
        explode_distinct_words(docs, profile), candidate_words, ["word"], "left_semi"
    )
    scores = weigh(counts, rarities(doc_words, count_documents(docs), profile), profile)
    weights = (
        skew_aware_join(scores, top_docs, ["doc_id"])
        .groupBy("search_id", "word")
        .agg(F.sum("score").alias("weight"))
    )
    new_terms = weights.join(terms.frame, ["search_id", "word"], "left_anti")
    return top_keywords(new_terms, ["search_id"], max_terms, "weight")


def find_phrases(
    docs: DataFrame, queries: DataFrame, profile: Profile = PLAIN
) -> DataFrame:
    """Find documents that contain all words of a query, and locate exact phrase matches in them.

    Returns ``phrase_count``, which may be 0, and the 1-based ``first_word_no``. Only documents
    containing a query's rarest word are examined, so its common words add little work.
    """
    words = profile.words(col("text"))
    terms = snapshot(
        queries.select(
            "search_id",
            size(words).alias("length"),
            posexplode(words).alias("offset", "word"),
        )
    )
    tokens = docs.select("doc_id", posexplode(words).alias("place", "word"))
    postings = snapshot(
        skew_aware_join(tokens, terms.select("word"), ["word"], "left_semi")
        .groupBy("doc_id", "word")
        .agg(collect_list("place").alias("places"))
    ).frame

    doc_freqs = postings.groupBy("word").agg(count("*").alias("holders"))
    terms_with_freq = skew_aware_join(terms.frame, doc_freqs, ["word"], "left")
    rarest_terms = first_row(
        terms_with_freq, ["search_id"], [col("holders").asc_nulls_first(), "word"]
    )
    candidates = skew_aware_join(
        postings, rarest_terms.select("search_id", "word"), ["word"]
    )
    required_terms = skew_aware_join(
        candidates.select("search_id", "doc_id"), terms, ["search_id"]
    )

    # Each query word implies possible phrase start positions; their intersection gives the matches.
    candidate_starts = transform(
        "places", lambda position: position - col("offset") + 1
    )
    full_matches = (
        required_terms.join(postings, ["doc_id", "word"])
        .groupBy("search_id", "doc_id", "length")
        .agg(collect_list(candidate_starts).alias("votes"))
        .where(size("votes") == col("length"))
        .withColumn("starts", reduce("votes", col("votes")[0], array_intersect))
    )
    return full_matches.select(
        "search_id",
        "doc_id",
        size("starts").cast("bigint").alias("phrase_count"),
        array_min("starts").cast("bigint").alias("first_word_no"),
    )
