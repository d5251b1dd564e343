"""Approximate statistics from sketches and samples, for when exact results are too expensive.

Distinct counts use theta sketches. A merged sketch retains the smallest hashes of its set, so it
is exact for small sets and independent of input order, partitioning and duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    xxhash64,
)

from wordheft.functions.profiles import PLAIN, Profile
from wordheft.operators.counting import (
    count_documents,
    explode_distinct_words,
    join_num_docs,
)
from wordheft.operators.joins import skew_aware_join
from wordheft.operators.scoring import inverse_corpus_frequency
from wordheft.operators.statistics import expand_scopes
from wordheft.operators.tokens import tokenize
from wordheft.sources.scratch import snapshot

# A sketch of 2**bits hashes has a relative standard error of 2**(-bits / 2): 0.8% and 3.1%.
VOCABULARY_SKETCH_BITS = 14
DOC_FREQ_SKETCH_BITS = 10

_MERGE_FAN_OUT = 256
_COUNT_MIN_DEPTH = 3
_COUNTERS_PER_HEAVY_HITTER = 32
_SAMPLE_RESOLUTION = 1 << 32


def build_vocabulary_sketches(texts: DataFrame, profile: Profile = PLAIN) -> DataFrame:
    """Build one mergeable ``sketch`` of at most 128 KB over the words of each ``corpus``.

    Per-partition sketches are merged with a two-level tree aggregation, so no single task has to
    merge all the sketches of a large corpus.
    """
    words = explode_outer(profile.words(col("text"))).alias("word")
    merge_group = (spark_partition_id() / _MERGE_FAN_OUT).cast("int").alias("branch")
    return (
        texts.select("corpus", merge_group, "text")
        .select("corpus", "branch", words)
        .groupBy("corpus", "branch")
        .agg(theta_sketch_agg("word", VOCABULARY_SKETCH_BITS).alias("sketch"))
        .groupBy("corpus")
        .agg(theta_union_agg("sketch", VOCABULARY_SKETCH_BITS).alias("sketch"))
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate ``vocabulary`` size per corpus and overall, from any number of sketches each."""
    merged_sketch = theta_union_agg("sketch", VOCABULARY_SKETCH_BITS)
    by_scope = expand_scopes(sketches).groupBy("scope", "corpus")
    return by_scope.agg(theta_sketch_estimate(merged_sketch).alias("vocabulary"))


def estimate_doc_frequencies(
    lines: DataFrame, doc_keys: Sequence[str], profile: Profile = PLAIN
) -> DataFrame:
    """Estimate each word's ``doc_freq`` and ``icf`` using one bounded-size sketch per word."""
    doc_words = explode_distinct_words(
        lines.select(xxhash64(*doc_keys).alias("doc_hash"), "text"), profile
    )
    # Include the word in the hash so words in the same documents do not get correlated errors.
    doc_sketch = theta_sketch_agg(xxhash64("doc_hash", "word"), DOC_FREQ_SKETCH_BITS)
    estimates = doc_words.groupBy("word").agg(
        theta_sketch_estimate(doc_sketch).alias("doc_freq")
    )
    with_num_docs = join_num_docs(
        estimates, count_documents(lines.select(*doc_keys).distinct())
    )
    capped = with_num_docs.withColumn("doc_freq", least("doc_freq", "num_docs"))
    return inverse_corpus_frequency(capped, profile)


def find_heavy_hitters(
    docs: DataFrame, min_share: float, profile: Profile = PLAIN
) -> DataFrame:
    """Find words that make up at least ``min_share`` of all tokens, with exact ``occurrences``.

    The first pass builds a count-min sketch whose size depends only on ``min_share``. All of a
    heavy hitter's counters reach the threshold, and at most 1 in 32 counters can, so the second
    pass counts every heavy hitter and at most about 1 in 32**3 of the other words.
    """
    width = int(_COUNTERS_PER_HEAVY_HITTER / min_share)
    tokens = tokenize(docs.select("text"), profile)

    def counter_index(row: int) -> Column:
        return pmod(xxhash64(lit(row), "word"), lit(width)) + row * width

    counter_indices = explode(
        array(*map(counter_index, range(_COUNT_MIN_DEPTH)))
    ).alias("counter")
    sketch = snapshot(
        tokens.select(counter_indices).groupBy("counter").count(),
        updates=F.sum("count"),
    )
    total_tokens = (sketch.totals["updates"] or 0) // _COUNT_MIN_DEPTH

    def meets_min_share(count_col: str) -> Column:
        return try_divide(count_col, lit(total_tokens)) >= min_share

    heavy_counters = sketch.where(meets_min_share("count")).select("counter")
    for row in range(_COUNT_MIN_DEPTH):
        hashed_tokens = tokens.withColumn("counter", counter_index(row))
        tokens = skew_aware_join(
            hashed_tokens, heavy_counters, ["counter"], "left_semi"
        )
    counts = tokens.groupBy("word").agg(count("*").alias("occurrences"))
    return counts.where(meets_min_share("occurrences")).withColumn(
        "total_tokens", lit(total_tokens).cast("bigint")
    )


def estimate_score_quantiles(
    scores: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate ``score`` per group and ``pct``, with rank error at most ``pairs / accuracy``."""
    quantiles = percentile_approx("score", [pct / 100 for pct in percentiles], accuracy)
    summary = scores.groupBy(*by).agg(
        count("*").alias("pairs"), quantiles.alias("score")
    )
    percentile_scores = arrays_zip(lit(list(percentiles)).alias("pct"), "score")
    return summary.select(*by, "pairs", inline(percentile_scores))


def sample_documents(docs: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample whole documents deterministically by hashing ``doc_id``."""
    bucket = pmod(xxhash64(lit(seed), "doc_id"), lit(_SAMPLE_RESOLUTION))
    return docs.where(bucket < fraction * _SAMPLE_RESOLUTION)
