"""Detection of rare spellings that are one edit away from a much more frequent word."""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode_outer,
    expr,
    length,
    lit,
    log10,
    pmod,
    xxhash64,
)

from wordheft.operators.counting import explode_distinct_words, compute_doc_frequencies
from wordheft.operators.joins import skew_aware_join, fits_broadcast, size_aware_join
from wordheft.operators.ordering import with_running_totals
from wordheft.settings import broadcast_bytes
from wordheft.sources.scratch import Snapshot, parquet_snapshot, snapshot
from wordheft.workers import ship_package

# A polynomial hash modulo this Mersenne prime is wide enough to make collisions negligible.
_MODULUS = 2**127 - 1
_BASE = 0x5851F42D4C957F2D14057B7EF767814F
_HASH_BYTES = 16
# Sentinel values outside the Unicode code point range.
_ANY_CHARACTER, _EITHER_ORDER = 0x110001, 0x110002
# This many patterns per mask gives the Bloom filter a false positive rate of about 3%.
_PATTERNS_PER_MASK, _MASK_ROW_BYTES = 8, 24


def find_spelling_variants(
    docs: DataFrame, min_freq_ratio: int = 10, min_length: int = 4
) -> DataFrame:
    """Match each ``word`` of at least ``min_length`` characters to a ``usual_word`` one edit away.

    ``usual_word`` is the most frequent such word, and must occur in at least ``min_freq_ratio``
    times as many documents. An edit inserts, deletes or substitutes a code point, or transposes two
    adjacent ones. ``joint_freq`` counts the documents containing either word, and ``excess_icf`` is
    the ICF that ``word`` would lose if the two were merged.

    Two words are one edit apart if and only if they share a pattern, so only the most frequent word
    per pattern is needed and no pairwise comparison takes place.
    """
    ship_package(docs.sparkSession)
    doc_words = snapshot(explode_distinct_words(docs.select("doc_id", "text"))).frame
    vocabulary = snapshot(compute_doc_frequencies(doc_words)).frame
    ranked = with_running_totals(
        vocabulary, [], [desc("doc_freq"), "word"], place=lit(1)
    )
    words = parquet_snapshot(ranked.select("word", "doc_freq", "place")).frame
    frequent_words = words.where(col("doc_freq") >= min_freq_ratio)

    pattern_index = snapshot(
        _explode_patterns(frequent_words)
        .groupBy("pattern")
        .agg(F.min("place").alias("usual_place"))
    )
    word_patterns = _explode_patterns(words.where(length("word") >= min_length))
    # The number of words per pattern is bounded by the alphabet size, so there are no hot keys.
    matches_by_word = size_aware_join(
        _apply_bloom_filter(word_patterns, pattern_index), pattern_index, ["pattern"]
    ).groupBy("place")
    best_matches = size_aware_join(
        words, matches_by_word.agg(F.min("usual_place").alias("usual_place")), ["place"]
    )
    canonical_words = frequent_words.toDF("usual_word", "usual_freq", "usual_place")
    candidate_pairs = skew_aware_join(
        best_matches, canonical_words, ["usual_place"]
    ).where("place != usual_place")
    variants = snapshot(
        candidate_pairs.where(col("usual_freq") >= min_freq_ratio * col("doc_freq"))
    )

    variant_docs = skew_aware_join(
        doc_words, variants, ["word"], load="doc_freq", load_is_guess=True
    )
    cooccurrences = variant_docs.join(
        doc_words.toDF("doc_id", "usual_word"), ["doc_id", "usual_word"], "left_semi"
    )
    variants_with_counts = size_aware_join(
        variants.frame, cooccurrences.groupBy("word").count(), ["word"], "left"
    )
    joint_freq = col("doc_freq") + col("usual_freq") - coalesce("count", lit(0))
    excess_icf = log10((joint_freq + 1) / (col("doc_freq") + 1))
    freq_cols = ["doc_freq", "usual_freq", joint_freq.alias("joint_freq")]
    return variants_with_counts.select(
        "word", "usual_word", *freq_cols, excess_icf.alias("excess_icf")
    )


def edit_patterns(word: str) -> Iterator[int]:
    """Yield hashes of the word with a wildcard inserted or substituted, or an adjacent pair unordered.

    Each hash takes constant time, so the total cost is linear in the length of the word.
    """
    codes = [ord(character) + 1 for character in word]
    powers = list(
        accumulate(
            range(len(codes) + 1), lambda acc, _: acc * _BASE % _MODULUS, initial=1
        )
    )
    prefix_hashes = list(
        accumulate((code * power for code, power in zip(codes, powers)), initial=0)
    )
    word_hash = prefix_hashes[-1]
    for i, (prefix_hash, power) in enumerate(zip(prefix_hashes, powers)):
        yield prefix_hash + _ANY_CHARACTER * power + (word_hash - prefix_hash) * _BASE
        if i < len(codes):
            yield word_hash + (_ANY_CHARACTER - codes[i]) * power
        if i + 1 < len(codes):
            low, high = sorted(codes[i : i + 2])
            yield prefix_hash + (
                low * _EITHER_ORDER + high * _BASE
            ) * power + word_hash - prefix_hashes[i + 2]


def _apply_bloom_filter(df: DataFrame, known_patterns: Snapshot) -> DataFrame:
    """Keep rows whose ``pattern`` is known, plus some false positives, without shuffling ``df``.

    Each known pattern sets three bits in one mask of a table that is always small enough to
    broadcast. Filtering is skipped if ``known_patterns`` can itself be broadcast.
    """
    if fits_broadcast(known_patterns):
        return df
    max_slots = broadcast_bytes(df.sparkSession) // _MASK_ROW_BYTES
    num_slots = max(min(known_patterns.rows // _PATTERNS_PER_MASK, max_slots), 1)
    slot = pmod(xxhash64("pattern"), lit(num_slots))
    bits = expr(
        " | ".join(f"shiftleft(1L, hash(pattern, {seed}) & 63)" for seed in range(3))
    )
    masks = known_patterns.frame.groupBy(slot.alias("slot")).agg(
        bit_or(bits).alias("mask")
    )
    joined_df = df.withColumn("slot", slot).join(broadcast(masks), "slot")
    return joined_df.where(col("mask").bitwiseAND(bits) == bits).select(*df.columns)


def _explode_patterns(words: DataFrame) -> DataFrame:
    return words.select(
        "place", explode_outer(_hash_patterns(col("word"))).alias("pattern")
    )


def _hash_patterns(word: Column) -> Column:
    @arrow_udf("array<binary>")
    def hash_patterns_udf(words: pa.Array) -> pa.Array:
        patterns = map(edit_patterns, words.to_pylist())
        hashes = [
            [(pattern % _MODULUS).to_bytes(_HASH_BYTES) for pattern in word_patterns]
            for word_patterns in patterns
        ]
        return pa.array(hashes, pa.list_(pa.binary()))

    return hash_patterns_udf(word)
