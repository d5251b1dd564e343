"""Skew-aware exact deduplication that keeps the largest duplicate groups out of the shuffle.

Misra-Gries sketches identify candidate heavy-hitter digests. Their rows are counted exactly and
the canonical row of each group is broadcast, so those duplicates are resolved map-side. Only the
remaining digests are shuffled, and none of them is frequent enough to overload a task.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null
is treated as empty. The row with the smallest ``doc_id`` is kept. Null ids sort last, and exactly
one row is kept on ties. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    get,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from wordheft.llm.tables import text_or_empty
from wordheft.operators.joins import union_by_name
from wordheft.operators.ordering import first_row
from wordheft.settings import shuffle_partitions
from wordheft.sources.scratch import parquet_snapshot, snapshot

# Bounds the broadcast size: at most one row of about 100 bytes per counter.
MAX_COUNTERS = 250_000
_MIN_COUNTERS = 1024
_COUNTERS_PER_PARTITION = 8
_SUMMARIES_PER_MERGE = 32


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are read once and never shuffled. Other columns are ignored. ``counters`` is passed to
    :func:`find_frequent_digests`; it affects the query plan but not the result.
    """
    digests_df = _materialize_digests(docs)
    hot_groups_df = broadcast(_resolve_duplicate_groups(digests_df, counters))
    window = Window.partitionBy("digest")
    infrequent_df = digests_df.join(hot_groups_df, "digest", "left_anti").withColumns(
        {
            "winner": F.min(_dedup_priority()).over(window),
            "group_size": count("*").over(window),
        }
    )
    return union_by_name(
        digests_df.join(hot_groups_df, "digest"), infrequent_df
    ).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row_key") == col("winner.row_key")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the deduplicated rows with all input columns unchanged, regardless of their names."""
    hot_groups_df = broadcast(
        _resolve_duplicate_groups(_materialize_digests(docs), counters)
    )
    hashed_df = docs.select(struct("*").alias("row"), text_digest().alias("digest"))
    is_candidate = col("winner").isNull() | col("row.doc_id").eqNullSafe(
        col("winner.doc_id")
    )
    candidates_df = hashed_df.join(hot_groups_df, "digest", "left").where(is_candidate)
    sort_cols = [col("row.doc_id").asc_nulls_last(), xxhash64("row.text")]
    return first_row(candidates_df, ["digest"], sort_cols).select("row.*")


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` after collapsing whitespace."""
    # The regex skips single spaces, by far the most common case, as they are already normalized.
    return unhex(sha2(regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " "), 256))


def find_frequent_digests(df: DataFrame, counters: int | None = None) -> DataFrame:
    """Return up to ``counters`` digests, including all that occur in over 8/counters of the rows.

    Each task streams its rows through the Misra-Gries sketch that backs ``approx_top_k``
    (Anderson et al., IMC 2017). Sketches are merged by summing their counters, subtracting the
    largest count outside the top ``counters``, and dropping entries that reach zero (Agarwal et
    al., "Mergeable summaries", PODS 2012). The default finds every digest with more rows than an
    evenly sized shuffle partition.
    """
    if counters is None:
        target_counters = _COUNTERS_PER_PARTITION * shuffle_partitions(df.sparkSession)
        counters = min(max(target_counters, _MIN_COUNTERS), MAX_COUNTERS)
    if not 1 <= counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be between 1 and {MAX_COUNTERS}")

    bucketed_df = df.withColumn(
        "tasks", floor(spark_partition_id() / _SUMMARIES_PER_MERGE)
    )
    summary = expr(f"approx_top_k(hex(digest), {counters}, {counters})").alias(
        "summary"
    )
    entries_df = bucketed_df.groupBy("tasks").agg(summary).select(inline("summary"))
    counts_df = entries_df.groupBy("item").agg(F.sum("count").alias("count"))

    top_counts_df = counts_df.orderBy(desc("count"), "item").limit(counters + 1)
    counts_desc = sort_array(collect_list(struct("count", "item")), asc=False)
    merged_df = top_counts_df.agg(counts_desc.alias("top"))
    decrement = coalesce(get("top", counters)["count"], lit(0))
    heavy_hitters = F.filter("top", lambda counter: counter["count"] - decrement > 0)
    return merged_df.select(inline(heavy_hitters)).select(unhex("item").alias("digest"))


def _materialize_digests(docs: DataFrame) -> DataFrame:
    row_key = monotonically_increasing_id().alias("row_key")
    return parquet_snapshot(
        docs.select("doc_id", text_digest().alias("digest"), row_key)
    ).frame


def _resolve_duplicate_groups(digests_df: DataFrame, counters: int | None) -> DataFrame:
    """Compute the exact ``group_size`` and ``winner`` of each candidate digest with duplicates."""
    candidates_df = broadcast(find_frequent_digests(digests_df, counters))
    grouped = digests_df.join(candidates_df, "digest", "left_semi").groupBy("digest")
    groups_df = grouped.agg(
        F.min(_dedup_priority()).alias("winner"), count("*").alias("group_size")
    )
    return snapshot(groups_df.where("group_size > 1")).frame


def _dedup_priority() -> Column:
    """Return a unique sort key per row; the row with the smallest key in each group is kept."""
    return struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_key")
