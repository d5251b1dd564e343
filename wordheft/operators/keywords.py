"""Keyword, phrase and key line extraction based on word scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from wordheft.functions.profiles import PLAIN, Profile
from wordheft.functions.rounding import desc_rounded
from wordheft.functions.words import neighbouring_words
from wordheft.operators.counting import count_documents, count_words
from wordheft.operators.joins import skew_aware_join, union_by_name
from wordheft.operators.ordering import first_row, top_k
from wordheft.operators.piles import (
    PARTITION_ID_COL,
    PartitionedFrame,
    held,
    partition_lines,
)
from wordheft.operators.scoring import build_vocabulary, weigh
from wordheft.operators.tokens import tokenize
from wordheft.sources.scratch import snapshot


def top_words(
    scores: DataFrame, by: Sequence[str], k: int, weight_col: str = "score"
) -> DataFrame:
    """Return each group's top ``k`` words by weight with ``rank_no``; byte order breaks ties."""
    return top_k(scores, by, [desc_rounded(weight_col), "word"], k)


def top_keywords(
    scores: DataFrame, by: Sequence[str], k: int, weight_col: str = "score"
) -> DataFrame:
    """Return :func:`top_words`, considering only words with a positive weight."""
    return top_words(scores.where(col(weight_col) > 0), by, k, weight_col)


def get_top_word(scores: DataFrame) -> DataFrame:
    """Return the row of each document's highest-scoring word."""
    return first_row(scores, ["doc_id"], [desc_rounded("score"), "word"])


def score_phrases(
    docs: DataFrame, min_docs: int = 2, profile: Profile = PLAIN
) -> DataFrame:
    """Score bigrams that occur in at least ``min_docs`` documents, the same way as words."""

    def extract_bigrams(text: Column) -> Column:
        # Mapping over a single-element array tokenizes the text once instead of once per reference.
        pairs = transform(array(profile.words(text)), neighbouring_words)[0]
        return transform(
            pairs, lambda pair: concat_ws(" ", pair["word"], pair["next_word"])
        )

    bigram_profile = Profile(extract_bigrams, profile.log)
    frequent_bigrams = build_vocabulary(docs, bigram_profile).where(
        col("doc_freq") >= min_docs
    )
    scores = weigh(count_words(docs, bigram_profile), frequent_bigrams, bigram_profile)
    return scores.withColumnsRenamed({"word": "phrase", "word_count": "phrase_count"})


def extract_key_lines(
    lines: DataFrame | PartitionedFrame,
    doc_keys: Sequence[str],
    by: Sequence[str],
    k: int,
) -> DataFrame:
    """Return each document's top ``k`` lines by mean word score, given as ``weight``.

    Every occurrence of a duplicate line counts toward the scores, but the line is a candidate only
    once, at its first ``byte_offset``. Lines are scored within their partitions. Word counts are
    shuffled only for documents that span multiple partitions.
    """
    partitioned = partition_lines(lines, doc_keys)
    distinct_lines = partitioned.frame.groupBy(PARTITION_ID_COL, *doc_keys, "text").agg(
        F.min("byte_offset").alias("byte_offset"), count("*").alias("repeats")
    )
    with held(distinct_lines):
        doc_parts = snapshot(_get_document_parts(distinct_lines, doc_keys)).frame
        distinct_lines = partitioned.join(
            distinct_lines, partitioned.dealt(doc_parts.drop("is_first")), doc_keys
        )
        scored_tokens = _score_tokens(
            partitioned,
            distinct_lines,
            count_documents(doc_parts.where("is_first"), by),
            by,
        )
        line_weights = scored_tokens.groupBy(
            PARTITION_ID_COL, "doc_no", "byte_offset"
        ).agg(avg("score").alias("weight"))
        order_by = [desc_rounded("weight"), "byte_offset"]
        local_top_k = top_k(line_weights, ["doc_no", PARTITION_ID_COL], order_by, k)
        candidates = partitioned.join(
            distinct_lines, partitioned.dealt(local_top_k), ["doc_no", "byte_offset"]
        )
        output_cols = [*doc_keys, "byte_offset", "text", "weight", "rank_no"]
        candidates = snapshot(candidates.select(*output_cols, "is_split")).frame
    # A line in a document's top k is also in the top k of the partition where it first occurs.
    split_candidates = first_row(
        candidates.where("is_split"), [*doc_keys, "text"], ["byte_offset"]
    )
    return union_by_name(
        candidates.where("NOT is_split"), top_k(split_candidates, doc_keys, order_by, k)
    ).select(*output_cols)


def _get_document_parts(
    distinct_lines: DataFrame, doc_keys: Sequence[str]
) -> DataFrame:
    """Return one row per document and partition it occurs in, with ``doc_no`` and ``doc_size``."""
    num_words = F.sum(size(PLAIN.words(col("text"))) * col("repeats"))
    doc_parts = distinct_lines.groupBy(PARTITION_ID_COL, *doc_keys).agg(
        num_words.alias("words")
    )
    doc_parts = snapshot(
        doc_parts.withColumn("part", monotonically_increasing_id())
    ).frame
    doc_window = Window.partitionBy(*doc_keys)
    return doc_parts.select(
        PARTITION_ID_COL,
        *doc_keys,
        F.min("part").over(doc_window).alias("doc_no"),
        F.sum("words").over(doc_window).alias("doc_size"),
        (count("*").over(doc_window) > 1).alias("is_split"),
        (F.min("part").over(doc_window) == col("part")).alias("is_first"),
    )


def _score_tokens(
    partitioned: PartitionedFrame,
    distinct_lines: DataFrame,
    doc_counts: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Return every token of every line with its document-level ``score``."""
    tokens = tokenize(distinct_lines)
    doc_word_window = Window.partitionBy("doc_no", "word")
    split_counts = tokens.where("is_split").groupBy(
        PARTITION_ID_COL, *by, "doc_no", "word"
    )
    split_counts = split_counts.agg(F.sum("repeats").alias("uses")).repartition(
        partitioned.count, "doc_no", "word"
    )
    is_first_partition = (
        F.min(PARTITION_ID_COL).over(doc_word_window) == col(PARTITION_ID_COL)
    ).cast("long")
    totals = {
        "doc_freq": is_first_partition,
        "uses": F.sum("uses").over(doc_word_window),
    }
    split_counts = snapshot(split_counts.withColumns(totals)).frame

    unsplit_doc_freqs = tokens.where("NOT is_split").groupBy(
        PARTITION_ID_COL, *by, "word"
    )
    unsplit_doc_freqs = unsplit_doc_freqs.agg(
        count_distinct("doc_no").alias("doc_freq")
    )
    split_doc_freqs = split_counts.groupBy(PARTITION_ID_COL, *by, "word").agg(
        F.sum("doc_freq").alias("doc_freq")
    )
    word_icf = partitioned.rarities(
        union_by_name(unsplit_doc_freqs, split_doc_freqs), doc_counts, by=by
    ).drop("doc_freq", "num_docs")

    enriched = partitioned.join(tokens, word_icf, [*by, "word"])
    split_totals = partitioned.dealt(
        split_counts.select(PARTITION_ID_COL, "doc_no", "word", "uses")
    )
    enriched = partitioned.join(enriched, split_totals, ["doc_no", "word"], "left")
    local_count = F.sum("repeats").over(
        Window.partitionBy("doc_no", "word", PARTITION_ID_COL)
    )
    with_counts = enriched.withColumn("word_count", coalesce("uses", local_count))
    return with_counts.withColumn("score", PLAIN.tf() * col("icf"))


def find_keyword_pairs(keywords: DataFrame, num_docs: int, min_docs: int) -> DataFrame:
    """Find keyword pairs that co-occur in at least ``min_docs`` documents, with their ``lift``.

    ``keywords`` comes from :func:`top_keywords`, which bounds the pairs per document.
    """
    keywords = snapshot(keywords.select("doc_id", "word")).frame
    doc_freqs = keywords.groupBy("word").agg(count("*").alias("docs"))
    frequent_keywords = doc_freqs.where(col("docs") >= min_docs)
    keywords_per_doc = (
        skew_aware_join(keywords, frequent_keywords, ["word"], load="docs")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("word", "docs"))).alias("keywords"))
    )
    exploded = keywords_per_doc.select(
        "keywords", posexplode("keywords").alias("at", "a")
    )
    subsequent_keywords = F.slice("keywords", col("at") + 2, size("keywords"))
    pairs = exploded.select("a", explode(subsequent_keywords).alias("b")).groupBy(
        *(
            col(side)[name].alias(f"{name}_{side}")
            for name in ("word", "docs")
            for side in "ab"
        )
    )
    lift = col("docs_both") / col("docs_a") * (num_docs / col("docs_b"))
    cooccurrences = pairs.agg(count("*").alias("docs_both")).where(
        col("docs_both") >= min_docs
    )
    return cooccurrences.withColumn("lift", lift)
