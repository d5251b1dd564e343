"""Segmentation of long documents into passages based on changes in word weights.

Lines are grouped into blocks with roughly equal word counts. At the start of each block, the word
weights of the preceding and following windows of blocks are compared. A passage begins where their
cosine similarity is a local minimum and low for the document (based on Hearst, "TextTiling",
Computational Linguistics 1997). No step requires a whole document to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wordheft.functions.profiles import PLAIN
from wordheft.functions.rounding import COSINE_DECIMALS, to_fixed_point
from wordheft.operators.counting import count_documents, count_words_by
from wordheft.operators.joins import skew_aware_join, size_aware_join, union_by_name
from wordheft.operators.keywords import top_keywords
from wordheft.operators.ordering import with_running_totals
from wordheft.operators.piles import (
    PARTITION_ID_COL,
    PartitionedFrame,
    held,
    partition_lines,
)
from wordheft.sources.scratch import parquet_snapshot, snapshot

# A boundary requires a cosine similarity of at most this fraction of the document's mean.
_BOUNDARY_THRESHOLD = 0.5
# A section is up to this many consecutive blocks of a document, co-located in one partition.
_BLOCKS_PER_SECTION = 512


def segment_passages(
    lines: DataFrame | PartitionedFrame,
    doc_keys: Sequence[str],
    block_words: int = 40,
    window_size: int = 3,
    num_keywords: int = 5,
) -> DataFrame:
    """Segment lines with ``byte_offset`` and ``text`` into passages that cover every line.

    Returns one row per passage with a 1-based ``passage_no``, ``first_offset``, ``last_offset``,
    ``line_count``, ``word_total`` and ``passage_name`` (its top ``num_keywords`` words). Each
    candidate boundary compares ``window_size`` blocks on either side, so a document with fewer
    than twice that many is a single passage. ICF is computed with blocks as the documents.
    """
    lines = partition_lines(lines, doc_keys)
    running_window = Window.partitionBy(
        *reversed(doc_keys), "stretch", PARTITION_ID_COL
    ).orderBy("byte_offset")
    cumulative_words = F.sum("length").over(
        running_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_lengths = lines.frame.withColumn("length", size(PLAIN.words(col("text"))))
    with_lengths = parquet_snapshot(
        with_lengths.withColumn("end", cumulative_words).drop(PARTITION_ID_COL)
    )
    with held(
        _build_blocks(with_lengths.frame, doc_keys, block_words, lines.count)
    ) as cached_blocks:
        sections = _summarize_sections(cached_blocks, doc_keys)
        partitioned = PartitionedFrame(cached_blocks, lines.count)
        word_icf = partitioned.rarities(
            partitioned.holders(), count_documents(cached_blocks)
        )
        blocks = partitioned.join(
            cached_blocks, partitioned.dealt(sections), [*doc_keys, "section"]
        )
        partitioned = PartitionedFrame(
            blocks.withColumn("block", expr("last - blocks + place")), partitioned.count
        )
        with held(word_icf):
            dot_products = _compute_block_dot_products(
                partitioned, word_icf, sections, 2 * window_size - 1
            )
            boundaries = _find_boundaries(
                _compute_cohesion(dot_products, ["doc_no"], window_size),
                ["doc_no"],
                window_size,
            )
            partitioned = _assign_passages(partitioned, boundaries)
            passage_names = snapshot(
                _label_passages(partitioned, word_icf, num_keywords)
            )
        passage_stats = partitioned.frame.groupBy(*doc_keys, "passage").agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("line_count").alias("line_count"),
            F.sum("word_total").alias("word_total"),
        )
        passages = snapshot(passage_stats).frame
    with_lengths.release()
    numbered_passages = with_running_totals(
        passages, doc_keys, ["passage"], passage_no=lit(1)
    )
    named_passages = size_aware_join(
        numbered_passages, passage_names, ["passage"], "left"
    ).fillna("", "passage_name")
    return named_passages.select(
        *doc_keys, "passage_no", *passages.columns[len(doc_keys) + 1 :], "passage_name"
    )


def _build_blocks(
    lines: DataFrame, doc_keys: Sequence[str], block_words: int, num_partitions: int
) -> DataFrame:
    """Group lines into blocks with ``section``, ``place``, offsets, counts and unordered ``text``.

    ``place`` is the block's position in its section. A line's ``end`` is the cumulative word count
    within its ``stretch``. A very long line skips some ``start`` values, so a section may have
    fewer blocks than others.
    """
    preceding_window = (
        Window.partitionBy(*doc_keys)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_words = F.sum(F.sum("length")).over(preceding_window).alias("before")
    word_offsets = (
        lines.groupBy(*doc_keys, "stretch").agg(preceding_words).where("before > 0")
    )
    positioned_lines = skew_aware_join(
        lines, word_offsets, [*doc_keys, "stretch"], "left"
    )
    block_index = expr(f"(coalesce(before, 0) + end - length) DIV {block_words}").alias(
        "start"
    )
    positioned_lines = positioned_lines.select(
        *doc_keys, block_index, "byte_offset", "length", "text"
    )
    section = expr(f"start DIV {_BLOCKS_PER_SECTION}")
    repartitioned = PartitionedFrame.numbered(
        positioned_lines, num_partitions, xxhash64(*doc_keys, section)
    ).frame
    blocks = repartitioned.groupBy(
        *reversed(doc_keys), PARTITION_ID_COL, section.alias("section"), "start"
    ).agg(
        F.min("byte_offset").alias("first_offset"),
        F.max("byte_offset").alias("last_offset"),
        count("*").alias("line_count"),
        F.sum("length").alias("word_total"),
        array_join(collect_list(when(col("length") > 0, col("text"))), " ").alias(
            "text"
        ),
    )
    section_window = Window.partitionBy(
        *reversed(doc_keys), PARTITION_ID_COL, "section"
    ).orderBy("start")
    return blocks.withColumn("place", row_number().over(section_window))


def _summarize_sections(blocks: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """Return each section's ``doc_no``, its count of ``blocks`` and its ``last`` block number.

    Blocks are numbered globally across documents, so word-level rows do not need the document keys.
    """
    section_sizes = blocks.groupBy(PARTITION_ID_COL, *doc_keys, "section").agg(
        count("*").alias("blocks")
    )
    amounts = {"last": col("blocks"), "doc_no": (col("section") == 0).cast("int")}
    return snapshot(
        with_running_totals(section_sizes, [], [*doc_keys, "section"], **amounts)
    ).frame


def _assign_passages(
    blocks: PartitionedFrame, boundaries: DataFrame
) -> PartitionedFrame:
    """Add each block's ``passage``, and ``is_split`` for passages that span multiple partitions."""
    block_ids = blocks.frame.select(
        PARTITION_ID_COL, "block", (col("start") == 0).alias("is_first")
    )
    flagged = size_aware_join(
        block_ids, boundaries.select("block", lit(1).alias("opens")), ["block"], "left"
    )
    starts_passage = when(col("is_first"), 1).otherwise(coalesce("opens", lit(0)))
    passage_ids = with_running_totals(
        snapshot(flagged).frame, [], ["block"], passage=starts_passage
    )
    passage_ids = snapshot(
        passage_ids.select(PARTITION_ID_COL, "block", "passage")
    ).frame
    passage_partitions = passage_ids.groupBy("passage").agg(
        collect_set(PARTITION_ID_COL).alias("homes")
    )
    split_passages = passage_partitions.where("size(homes) > 1").select(
        "passage", explode("homes").alias(PARTITION_ID_COL)
    )
    split_passages = snapshot(split_passages.withColumn("is_split", lit(True))).frame
    assigned_blocks = blocks.join(blocks.frame, blocks.dealt(passage_ids), ["block"])
    return PartitionedFrame(
        blocks.join(assigned_blocks, blocks.dealt(split_passages), ["passage"], "left"),
        blocks.count,
    )


def _weights(
    partitioned: PartitionedFrame, texts: DataFrame, word_icf: DataFrame, *keys: str
) -> DataFrame:
    """Compute each ``word``'s ``weight`` (count times ICF), grouped by partition and ``keys``."""
    counts = partitioned.join(
        count_words_by(texts, [PARTITION_ID_COL, *keys]), word_icf, ["word"]
    )
    return counts.select(
        PARTITION_ID_COL,
        *keys,
        "word",
        (col("word_count") * col("icf")).alias("weight"),
    )


def _label_passages(
    blocks: PartitionedFrame, word_icf: DataFrame, num_keywords: int
) -> DataFrame:
    """Build each ``passage_name``. Only words of split passages are shuffled for aggregation."""
    unsplit_weights, partial_weights = (
        _weights(blocks, blocks.frame.where(condition), word_icf, "passage").drop(
            PARTITION_ID_COL
        )
        for condition in ("is_split IS NULL", "is_split <=> true")
    )
    split_weights = partial_weights.groupBy("passage", "word").agg(
        F.sum("weight").alias("weight")
    )
    ranked_words = sort_array(collect_list(struct("rank_no", "word")))["word"]
    keywords = top_keywords(
        union_by_name(unsplit_weights, split_weights),
        ["passage"],
        num_keywords,
        "weight",
    )
    return keywords.groupBy("passage").agg(
        array_join(ranked_words, " ").alias("passage_name")
    )


def _compute_block_dot_products(
    blocks: PartitionedFrame, word_icf: DataFrame, sections: DataFrame, max_lag: int
) -> DataFrame:
    """Compute ``dots``, each ``block``'s dot products with itself and the previous ``max_lag``.

    Only the words of blocks near a section boundary are shuffled. Sections of at most ``max_lag``
    blocks skip the within-partition pass, since the boundary pass covers every block that matters.
    """
    keys = ("doc_no", "block")
    first_block = expr("last - blocks + 1")
    local_weights = _weights(
        blocks, blocks.frame.where(col("blocks") > max_lag), word_icf, *keys
    )
    nearby_blocks = explode(
        sequence(first_block - max_lag, first_block + max_lag - 1)
    ).alias("block")
    section_boundaries = sections.where("section > 0").select(
        first_block.alias("seam"), nearby_blocks
    )
    block_partitions = size_aware_join(
        blocks.frame.select(PARTITION_ID_COL, "block"), section_boundaries, ["block"]
    )
    boundary_blocks = blocks.join(
        blocks.frame, blocks.dealt(block_partitions), ["block"]
    )
    boundary_weights = _weights(blocks, boundary_blocks, word_icf, "seam", *keys)
    combined = union_by_name(
        _compute_group_dot_products(local_weights, PARTITION_ID_COL, max_lag),
        _compute_group_dot_products(boundary_weights, "seam", max_lag),
    )
    # Each dot product is either complete or 0, so the maximum selects the complete value.
    dot_products = [F.max(col("dots")[distance]) for distance in range(max_lag + 1)]
    repartitioned = combined.withColumn(
        "run", expr(f"block DIV {_BLOCKS_PER_SECTION}")
    ).repartition(blocks.count, "run")
    return repartitioned.groupBy("run", *keys).agg(array(dot_products).alias("dots"))


def _compute_group_dot_products(
    weights: DataFrame, group_col: str, max_lag: int
) -> DataFrame:
    """Compute the dot products of :func:`_compute_block_dot_products` within each group."""
    block = col("block")
    word_window = Window.partitionBy("doc_no", "word", group_col).orderBy("block")
    lags = range(1, max_lag + 1)
    with_lags = weights.select(
        "*",
        *(
            (block - F.lag("block", lag).over(word_window)).alias(f"distance_{lag}")
            for lag in lags
        ),
        *(
            F.lag("weight", lag).over(word_window).alias(f"weight_{lag}")
            for lag in lags
        ),
    )

    def weight_at(distance: int) -> Column:
        cases = (
            f"WHEN distance_{lag} = {distance} THEN weight_{lag}"
            for lag in lags[:distance]
        )
        return expr(f"CASE {' '.join(cases)} ELSE 0 END" if distance else "weight")

    dot_products = [
        F.sum(col("weight") * weight_at(distance)) for distance in range(max_lag + 1)
    ]
    return (
        with_lags.groupBy(group_col, "doc_no", "block")
        .agg(array(dot_products).alias("dots"))
        .drop(group_col)
    )


def _compute_cohesion(
    dot_products: DataFrame, doc_keys: Sequence[str], window_size: int
) -> DataFrame:
    """Compute ``cosine`` similarity across the start of each block with full windows on both sides.

    The dot product of two windows is the sum of their blocks' pairwise dot products, which avoids
    replicating a block's words into every window that contains it.
    """
    step = col("step")
    exploded = dot_products.withColumn(
        "step", explode(sequence(lit(1 - window_size), lit(window_size)))
    )

    def sum_dot_products(min_distance: Column | int, max_distance: Column) -> Column:
        distances = range(1, 2 * window_size)
        in_range = (
            when(lit(d).between(min_distance, max_distance), col("dots")[d])
            for d in distances
        )
        return sum(dot.otherwise(0) for dot in in_range)

    left_norm_sq = F.sum(
        when(step > 0, col("dots")[0] + 2 * sum_dot_products(1, window_size - step))
    )
    right_norm_sq = F.sum(
        when(step <= 0, col("dots")[0] + 2 * sum_dot_products(1, -step))
    )
    window_dot_product = F.sum(
        when(step <= 0, sum_dot_products(1 - step, window_size - step))
    )
    gap_scores = exploded.groupBy(*doc_keys, (col("block") + step).alias("block")).agg(
        try_divide(window_dot_product, sqrt(left_norm_sq * right_norm_sq)).alias(
            "cosine"
        ),
        (F.max(step) - F.min(step) == 2 * window_size - 1).alias("is_full"),
    )
    return gap_scores.where("is_full AND cosine IS NOT NULL")


def _find_boundaries(
    cohesion: DataFrame, doc_keys: Sequence[str], window_size: int
) -> DataFrame:
    """Find blocks whose cosine is the minimum within ``window_size`` and low for their document."""
    gap_scores = snapshot(cohesion).frame
    doc_means = gap_scores.groupBy(*doc_keys).agg(
        avg("cosine").alias("mean"), count("*").alias("gaps")
    )
    candidates = skew_aware_join(gap_scores, doc_means, doc_keys, load="gaps").where(
        f"cosine <= {_BOUNDARY_THRESHOLD} * mean"
    )
    nearby_blocks = explode(
        sequence(col("block") - window_size, col("block") + window_size)
    )
    min_cosine_block = F.min(
        struct(to_fixed_point(col("cosine"), COSINE_DECIMALS), "block")
    )["block"]
    neighbourhoods = candidates.withColumn("seen_from", nearby_blocks).groupBy(
        *doc_keys, "seen_from"
    )
    return (
        neighbourhoods.agg(min_cosine_block.alias("block"))
        .where("block = seen_from")
        .drop("seen_from")
    )
