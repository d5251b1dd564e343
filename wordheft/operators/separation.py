"""Metrics for how well a weighting scheme separates documents by topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    sqrt,
    when,
)

from wordheft.functions.rounding import COSINE_DECIMALS, to_fixed_point
from wordheft.operators.joins import skew_aware_join
from wordheft.operators.links import EdgeBlocks
from wordheft.sources.scratch import snapshot

_GROUP_KEYS = ["weighting", "topic"]


def compute_topic_separation(scores: DataFrame) -> DataFrame:
    """Compute ``member_docs``, ``mean_closeness`` and ``placed_docs`` per ``weighting`` and ``topic``.

    ``scores`` has one row per weighting, labelled document and word. A document's closeness to a
    topic is its mean cosine similarity to the other members. ``placed_docs`` counts documents that
    are closer to their own topic than to any other. A sum of cosines equals a dot product with the
    topic's summed vectors, so no pairwise document comparison is needed.
    """
    score = col("score")
    doc_window = Window.partitionBy("weighting", "doc_id")
    weight = (score / sqrt(F.sum(score * score).over(doc_window))).alias("weight")
    vectors = snapshot(
        scores.where(score != 0).select(*_GROUP_KEYS, "doc_id", "word", weight)
    ).frame
    topic_sizes = vectors.groupBy(*_GROUP_KEYS).agg(
        count_distinct("doc_id").alias("members")
    )

    is_own_topic = col("topic") == col("other")
    total_excluding_self = col("total") - when(is_own_topic, col("weight")).otherwise(0)
    dot = F.sum(total_excluding_self * col("weight")).alias("dot")
    with EdgeBlocks(vectors, ["doc_id"], _GROUP_KEYS) as blocks:
        topic_sums = blocks.frame.groupBy(*_GROUP_KEYS, "word").agg(
            F.sum("weight").alias("total")
        )
        topic_sums = topic_sums.withColumnRenamed("topic", "other")
        joined_df = blocks.join(topic_sums, ["weighting", "word"], is_unique=False)
        dot_products = snapshot(
            joined_df.groupBy(*_GROUP_KEYS, "doc_id", "other").agg(dot)
        ).frame
    dot_products = skew_aware_join(
        dot_products,
        topic_sizes.withColumnRenamed("topic", "other"),
        ["weighting", "other"],
    )
    similarity = col("dot") / greatest(
        col("members") - is_own_topic.cast("int"), lit(1)
    )
    # A word's weights all have the same sign, so topics with no shared word have the minimum, 0.
    per_doc = dot_products.groupBy(*_GROUP_KEYS, "doc_id").agg(
        F.max(when(is_own_topic, similarity)).alias("own"),
        F.max(when(~is_own_topic, similarity).otherwise(0.0)).alias("rival"),
    )
    own_similarity, max_other_similarity = (
        to_fixed_point(col(name), COSINE_DECIMALS) for name in ("own", "rival")
    )
    report = per_doc.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("member_docs"),
        avg("own").alias("mean_closeness"),
        count_if(own_similarity > max_other_similarity).alias("placed_docs"),
    )
    is_only_topic = count("*").over(Window.partitionBy("weighting")) == 1
    num_correct = when(is_only_topic, col("member_docs")).otherwise(col("placed_docs"))
    return report.withColumn("placed_docs", num_correct)
