"""Topic labels: chi-square feature selection and label propagation to unlabelled documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, lit, posexplode, when

from wordheft.functions.profiles import PLAIN, Profile
from wordheft.functions.rounding import desc_rounded
from wordheft.operators.counting import (
    count_documents,
    count_words,
    explode_distinct_words,
    compute_doc_frequencies,
)
from wordheft.operators.joins import skew_aware_join, size_aware_join, union_by_name
from wordheft.operators.links import EdgeBlocks, Links
from wordheft.operators.ordering import top_k, with_running_totals
from wordheft.operators.scoring import weigh
from wordheft.operators.vectors import build_term_vocabulary
from wordheft.sources.scratch import Snapshot, snapshot

_CHI_SQUARE_DECIMALS = 6
# Topics are packed into blocks of this many columns, to cut the row count without capping topics.
_TOPICS_PER_BLOCK = 8


def get_unambiguous_labels(topics: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``topic`` for documents labelled with exactly one distinct topic."""
    unique_topic = when(F.min("topic") == F.max("topic"), F.min("topic"))
    return topics.groupBy("doc_id").agg(unique_topic.alias("topic")).dropna()


def find_discriminative_words(
    docs: DataFrame, labels: DataFrame | Snapshot, k: int, profile: Profile = PLAIN
) -> DataFrame:
    """Return each topic's top ``k`` overrepresented words, ranked by ``chi_square``."""
    labelled_docs = size_aware_join(docs, labels, ["doc_id"]).select("topic", "text")
    topic_sizes = snapshot(
        count_documents(labelled_docs, ["topic"]), docs=F.sum("num_docs")
    )
    topic_doc_freqs = snapshot(
        compute_doc_frequencies(
            explode_distinct_words(labelled_docs, profile), ["topic"]
        )
    ).frame
    word_totals = topic_doc_freqs.groupBy("word").agg(
        F.sum("doc_freq").alias("all_holders"), count("*").alias("topics")
    )
    contingency = skew_aware_join(topic_doc_freqs, word_totals, ["word"], load="topics")
    contingency = skew_aware_join(
        contingency, topic_sizes, ["topic"], load="num_docs"
    ).withColumns(
        {
            "topic_docs": col("doc_freq"),
            "other_docs": col("all_holders") - col("doc_freq"),
            "all_docs": lit(topic_sizes.totals["docs"]).cast("bigint"),
        }
    )
    n_both, n_word, n_topic, n = map(
        col, ("topic_docs", "all_holders", "num_docs", "all_docs")
    )
    # Compute the determinant of the 2x2 contingency table as a decimal, since it can exceed 64 bits.
    determinant = (
        n_both.cast("decimal(18)") * n - n_word.cast("decimal(18)") * n_topic
    ).cast("double")
    marginal_product = n_topic.cast("double") * (n - n_topic) * n_word * (n - n_word)
    scored = contingency.where(determinant > 0).withColumn(
        "chi_square", n * determinant * determinant / marginal_product
    )
    return top_k(
        scored, ["topic"], [desc_rounded("chi_square", _CHI_SQUARE_DECIMALS), "word"], k
    )


def propagate_labels(
    docs: DataFrame, labels: DataFrame | Snapshot, steps: int, profile: Profile = PLAIN
) -> DataFrame:
    """Return the ``strength`` of each ``topic`` in each unlabelled document, where positive.

    Each step sets a word's strength to the score-weighted mean over its documents, then sets each
    unlabelled document's strength to the same mean over its words. Labelled documents are clamped
    to strength 1 for their topic.
    """
    labels = snapshot(labels)
    scores = weigh(
        count_words(docs, profile), build_term_vocabulary(docs, profile), profile
    )
    normalized_score = col("score") / F.sum("score").over(Window.partitionBy("doc_id"))
    positive_scores = scores.where(col("score") > 0)
    matrix = snapshot(
        positive_scores.select(
            "doc_id", "term", "score", normalized_score.alias("weight")
        )
    )
    entries = matrix.frame
    term_totals = entries.groupBy("term").agg(
        F.sum("score").alias("all"), count("*").alias("n")
    )
    doc_term_edges = skew_aware_join(entries, term_totals, ["term"], load="n").select(
        "doc_id", "term", (col("score") / col("all")).alias("weight")
    )
    term_doc_edges = size_aware_join(
        entries.drop("score"), labels, ["doc_id"], "left_anti"
    )

    topic_slots = snapshot(_assign_topic_slots(labels.frame))
    strength_cols = [f"strength_{slot}" for slot in range(_TOPICS_PER_BLOCK)]
    one_hot = (
        (col("slot") == i).cast("double").alias(name)
        for i, name in enumerate(strength_cols)
    )
    seeds = skew_aware_join(labels.frame, topic_slots, ["topic"]).select(
        "doc_id", "bundle", *one_hot
    )
    doc_strengths = seeds.limit(0)
    with (
        Links(
            EdgeBlocks(doc_term_edges, ["doc_id"], rows=matrix.rows),
            ["doc_id"],
            ["term"],
        ) as docs_to_terms,
        Links(
            EdgeBlocks(term_doc_edges, ["doc_id"]), ["term"], ["doc_id"]
        ) as terms_to_docs,
    ):
        for _ in range(steps):
            term_strengths = docs_to_terms.multiply(
                union_by_name(seeds, doc_strengths), strength_cols, ["bundle"]
            )
            doc_strengths = snapshot(
                terms_to_docs.multiply(term_strengths, strength_cols, ["bundle"])
            ).frame

    slot_strengths = posexplode(array(*strength_cols)).alias("slot", "strength")
    positive_strengths = doc_strengths.select("doc_id", "bundle", slot_strengths).where(
        col("strength") > 0
    )
    return skew_aware_join(positive_strengths, topic_slots, ["bundle", "slot"]).select(
        "doc_id", "topic", "strength"
    )


def _assign_topic_slots(labels: DataFrame) -> DataFrame:
    topics = with_running_totals(
        labels.select("topic").distinct(), [], ["topic"], no=lit(1)
    )
    topic_index = col("no") - 1
    return topics.select(
        "topic",
        floor(topic_index / _TOPICS_PER_BLOCK).alias("bundle"),
        (topic_index % _TOPICS_PER_BLOCK).alias("slot"),
    )
