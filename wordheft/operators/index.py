"""Inverted indexes that map each word to the documents containing it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    shiftright,
    size,
    sort_array,
    struct,
)

# A block covers 2**BLOCK_BITS consecutive ids, which bounds the length of its posting list.
BLOCK_BITS = 20


def build_posting_blocks(pairs: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Build an index with bounded row size: ``word``, ``block_no`` and ascending ``doc_ids``.

    ``pairs`` has ``word`` and an integer ``doc_id``, and may contain duplicates. A word found in
    every document is spread over as many tasks as it has blocks, so this format has no size limit.
    """
    block_no = shiftright("doc_id", block_bits).alias("block_no")
    doc_ids = sort_array(collect_set("doc_id"))
    return pairs.groupBy("word", block_no).agg(doc_ids.alias("doc_ids"))


def concat_posting_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per ``word`` with ``doc_freq`` and all its ``doc_ids`` in ascending order.

    The blocks are already sorted and deduplicated, so they only need concatenating. Spark limits
    a row to 2 GB, about 250 million ids; use the block format for larger corpora.
    """
    sorted_blocks = sort_array(collect_list(struct("block_no", "doc_ids")))["doc_ids"]
    return blocks.groupBy("word").agg(
        F.sum(size("doc_ids")).alias("doc_freq"),
        flatten(sorted_blocks).alias("doc_ids"),
    )


def build_inverted_index(pairs: DataFrame) -> DataFrame:
    """Index (``word``, ``doc_id``) pairs, one row per word; see :func:`concat_posting_blocks`."""
    return concat_posting_blocks(build_posting_blocks(pairs))


def explode_postings(postings: DataFrame) -> DataFrame:
    """Explode each posting list into distinct non-null ``doc_id`` rows, counted in ``doc_freq``."""
    doc_ids = array_distinct(array_compact("doc_ids"))
    return (
        postings.withColumn("doc_ids", doc_ids)
        .withColumn("doc_freq", size("doc_ids").cast("bigint"))
        .withColumn("doc_id", explode_outer("doc_ids"))
        .where(col("doc_id").isNotNull())
        .drop("doc_ids")
    )


def merge_postings(
    segments: DataFrame, segment_keys: Sequence[str] = ("segment_id",)
) -> DataFrame:
    """Merge overlapping index segments; ``segments`` counts those that contribute to a word."""
    pairs = segments.select("word", explode("doc_ids").alias("doc_id")).dropna()
    non_empty = segments.where(array_max("doc_ids").isNotNull())
    segment_counts = non_empty.groupBy("word").agg(
        count_distinct(*segment_keys).alias("segments")
    )
    return build_inverted_index(pairs).join(segment_counts, "word")
