"""Word counts, document sizes and document frequencies.

Documents come in two layouts: *docs* hold their whole ``text`` in one row, while *lines* split it
across many rows. ``doc_keys`` lists the columns that identify a document, and ``by`` the columns
that group a table into independent corpora.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from wordheft.functions.profiles import PLAIN, Profile
from wordheft.operators.joins import skew_aware_join, union_by_name
from wordheft.settings import rows_per_task
from wordheft.sources.scratch import Snapshot, snapshot

# A line-based document is identified by its corpus and its file name within that corpus.
LINE_DOC_KEYS = ("corpus", "file_name")
LINE_CHUNK_KEYS = (*LINE_DOC_KEYS, "stretch")

_CHUNK_BYTES = 256 * 1024
# Size of a short word including its space, and the minimum word count that justifies a task.
_BYTES_PER_WORD, _LEAST_WORDS = 4, 1000


def count_words_per_row(docs: DataFrame, words: Column) -> DataFrame:
    """Replace ``text`` with ``word``, ``word_count`` and ``doc_size``, given an array of words.

    The words are sorted within each row and run-length encoded, so there is no shuffle and no
    aggregation state, and the same expression works on a streaming DataFrame.
    """
    other_columns = [name for name in docs.columns if name != "text"]
    sorted_words = col("_ordered")
    bounds = col("_bounds")
    run_bounds = F.filter(
        sequence(lit(0), size(sorted_words)),
        lambda i: ~get(sorted_words, i).eqNullSafe(get(sorted_words, i - 1)),
    )
    runs = transform(
        F.slice(bounds, 2, size(bounds)),
        lambda end, i: struct(
            sorted_words[end - 1].alias("word"),
            (end - bounds[i]).cast("bigint").alias("word_count"),
        ),
    )
    return (
        docs.select(*other_columns, sort_array(words).alias("_ordered"))
        .withColumns(
            {"_bounds": run_bounds, "doc_size": size(sorted_words).cast("bigint")}
        )
        .select(*other_columns, inline(runs), "doc_size")
    )


def count_words(docs: DataFrame, profile: Profile = PLAIN) -> DataFrame:
    """Return one row per document and distinct ``word``, with ``word_count`` and ``doc_size``."""
    return count_words_per_row(docs, profile.words(col("text")))


def explode_distinct_words(docs: DataFrame, profile: Profile = PLAIN) -> DataFrame:
    """Return one row per document and distinct ``word``; cheaper than :func:`count_words`."""
    words = array_distinct(profile.words(col("text")))
    return docs.withColumn("word", explode(words)).drop("text")


def deduplicate_lines(
    lines: DataFrame, doc_keys: Sequence[str] = LINE_DOC_KEYS
) -> DataFrame:
    """Drop duplicate deliveries of a line at the same ``byte_offset`` of a document."""
    return lines.select(*doc_keys, "byte_offset", "text").distinct()


def count_words_by(
    texts: DataFrame, keys: Sequence[str], profile: Profile = PLAIN
) -> DataFrame:
    """Count each ``word`` across all rows with the same keys, such as a document's lines."""
    tokens = texts.select(*keys, explode(profile.words(col("text"))).alias("word"))
    return tokens.groupBy(*keys, "word").agg(count("*").alias("word_count"))


def partition_by_chunk(
    lines: DataFrame, doc_keys: Sequence[str] = LINE_DOC_KEYS
) -> tuple[DataFrame, int]:
    """Repartition lines by document and chunk (``stretch``), and also return the partition count.

    The partition count scales with the measured text size, so the number of words per task stays
    bounded as the input grows.
    """
    spark = lines.sparkSession
    text_bytes = lines.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_partitions = math.ceil(
        text_bytes / _BYTES_PER_WORD / max(rows_per_task(spark), _LEAST_WORDS)
    )
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    chunked = lines.withColumn("stretch", expr(f"byte_offset DIV {_CHUNK_BYTES}"))
    return chunked.repartition(num_partitions, *doc_keys, "stretch"), num_partitions


def merge_chunk_counts(
    counts: DataFrame, num_partitions: int, doc_keys: Sequence[str] = LINE_DOC_KEYS
) -> DataFrame:
    """Sum per-chunk word counts into per-document counts; see :func:`partition_by_chunk`."""
    repartitioned = counts.drop("stretch").repartition(
        num_partitions, *doc_keys, "word"
    )
    return repartitioned.groupBy(*doc_keys, "word").agg(
        F.sum("word_count").alias("word_count")
    )


def count_words_in_pieces(
    pieces: DataFrame, doc_keys: Sequence[str], profile: Profile = PLAIN
) -> DataFrame:
    """Like :func:`count_words`, for split documents. Pieces marked ``is_whole`` skip the shuffle."""
    row_counts = count_words(pieces.select(*doc_keys, "is_whole", "text"), profile)
    counts = snapshot(row_counts, partial=count_if(~col("is_whole")))
    whole_counts = counts.frame.where("is_whole").drop("is_whole")
    if not counts.totals["partial"]:
        return whole_counts
    partial_groups = counts.frame.where("NOT is_whole").groupBy(*doc_keys, "word")
    merged_counts = snapshot(
        partial_groups.agg(F.sum("word_count").alias("word_count"))
    ).frame
    return union_by_name(whole_counts, with_doc_size(merged_counts, doc_keys))


def compute_doc_sizes(counts: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """Return ``doc_size``, the total word count, for every document that has words."""
    return counts.groupBy(*doc_keys).agg(F.sum("word_count").alias("doc_size"))


def with_doc_size(counts: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """Add ``doc_size`` to word counts. Uses a join, as a window would skew on a huge document."""
    return skew_aware_join(
        counts, compute_doc_sizes(counts, doc_keys), doc_keys, load="doc_size"
    )


def count_documents(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``num_docs`` per corpus, given one row per document. Includes empty documents."""
    return docs.groupBy(*by).agg(count("*").alias("num_docs"))


def compute_doc_frequencies(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_freq`` per corpus and word, given one row per document and distinct word."""
    return counts.groupBy(*by, "word").agg(count("*").alias("doc_freq"))


def join_num_docs(
    df: DataFrame, doc_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``num_docs`` of each row's corpus, as computed by :func:`count_documents`."""
    doc_counts = doc_counts.select(*by, "num_docs")
    return (
        skew_aware_join(df, doc_counts, by)
        if by
        else df.withColumn("num_docs", doc_counts.scalar())
    )


def join_doc_freq(
    counts: DataFrame,
    vocabulary: DataFrame | Snapshot,
    by: Sequence[str] = (),
    is_foreign: bool = False,
    keep_unknown: bool = True,
) -> DataFrame:
    """Join ``doc_freq`` and any other vocabulary columns onto the rows of each word.

    Out-of-vocabulary words get ``doc_freq`` 0, or are dropped if ``keep_unknown`` is False. The
    join uses the vocabulary to detect hot keys. Set ``is_foreign`` if it is unsuitable for that,
    because it was built from other documents or omits the most frequent words.
    """
    how = "left" if keep_unknown else "inner"
    joined = skew_aware_join(
        counts, vocabulary, [*by, "word"], how, "doc_freq", is_foreign
    )
    return joined.fillna(0, "doc_freq") if keep_unknown else joined


def with_doc_freq(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``doc_freq`` to word counts. Uses a join, as a window would skew on a common word."""
    return join_doc_freq(counts, compute_doc_frequencies(counts, by), by)


def compute_line_document_stats(
    lines: DataFrame, doc_keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return ``line_count``, ``doc_size``, ``distinct_words`` and ``num_docs`` per document."""
    tokens = lines.select(
        *doc_keys, posexplode_outer(PLAIN.words(col("text"))).alias("at", "word")
    )
    # Each line yields exactly one row whose position is 0 (its first word) or null (no words).
    per_word = tokens.groupBy(*doc_keys, "word").agg(
        count_if(coalesce("at", lit(0)) == 0).alias("lines"),
        count("word").alias("words"),
    )
    doc_stats = snapshot(
        per_word.groupBy(*doc_keys).agg(
            F.sum("lines").alias("line_count"),
            F.sum("words").alias("doc_size"),
            count("word").alias("distinct_words"),
        )
    ).frame
    return join_num_docs(doc_stats, count_documents(doc_stats, by), by)
