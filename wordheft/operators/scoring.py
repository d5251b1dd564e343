"""Word scoring: ``score = tf * icf`` for each distinct word in each document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordheft.functions.profiles import PLAIN, Profile
from wordheft.operators.counting import (
    count_documents,
    count_words,
    count_words_by,
    explode_distinct_words,
    compute_doc_frequencies,
    join_doc_freq,
    join_num_docs,
    with_doc_size,
)
from wordheft.operators.joins import fits_broadcast
from wordheft.operators.piles import (
    PARTITION_ID_COL,
    PartitionedFrame,
    measure_text_bytes,
)
from wordheft.settings import broadcast_bytes
from wordheft.sources.scratch import Snapshot, parquet_snapshot, snapshot


def term_frequency(counts: DataFrame, profile: Profile = PLAIN) -> DataFrame:
    """Add the relative frequency ``tf_ratio`` and its damped form ``tf``."""
    ratio = col("word_count") / col("doc_size")
    return counts.withColumns({"tf_ratio": ratio, "tf": profile.tf()})


def inverse_corpus_frequency(df: DataFrame, profile: Profile = PLAIN) -> DataFrame:
    """Add the inverse corpus frequency ``icf`` to any table with ``doc_freq`` and ``num_docs``."""
    return df.withColumn("icf", profile.icf())


def join_factors(
    tf_df: DataFrame, icf_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join TF and ICF tables, each with one row per key, and add their product as ``score``."""
    return tf_df.join(icf_df, list(keys), how).withColumn(
        "score", col("tf") * col("icf")
    )


def rarities(
    counts: DataFrame,
    corpus_sizes: DataFrame,
    profile: Profile = PLAIN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each corpus's vocabulary: ``word``, ``doc_freq``, ``num_docs`` and ``icf``.

    ``counts`` has one row per document and distinct word; ``corpus_sizes`` provides ``num_docs``.
    """
    return inverse_corpus_frequency(
        join_num_docs(compute_doc_frequencies(counts, by), corpus_sizes, by), profile
    )


def build_vocabulary(
    docs: DataFrame, profile: Profile = PLAIN, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`rarities` from whole documents. Only partial counts per word are shuffled."""
    doc_words = explode_distinct_words(docs.select(*by, "text"), profile)
    return rarities(doc_words, count_documents(docs, by), profile, by)


def weigh(
    counts: DataFrame,
    vocabulary: DataFrame | Snapshot,
    profile: Profile = PLAIN,
    by: Sequence[str] = (),
    is_foreign: bool = False,
) -> DataFrame:
    """Join the vocabulary to word counts that include ``doc_size``, and add ``tf`` and ``score``.

    Out-of-vocabulary words are dropped. See ``counting.join_doc_freq`` for ``is_foreign``.
    """
    matched_df = join_doc_freq(counts, vocabulary, by, is_foreign, keep_unknown=False)
    return matched_df.withColumn("tf", profile.tf()).withColumn(
        "score", col("tf") * col("icf")
    )


def score_counts(
    counts: DataFrame,
    corpus_sizes: DataFrame,
    profile: Profile = PLAIN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Score materialized word counts that include ``doc_size``, given each corpus's ``num_docs``."""
    return weigh(counts, rarities(counts, corpus_sizes, profile, by), profile, by)


def score_documents(
    docs: DataFrame, profile: Profile = PLAIN, by: Sequence[str] = ()
) -> DataFrame:
    """Score documents that have their full ``text`` in one row.

    The result keeps the other columns and adds ``word``, ``word_count``, ``doc_size``,
    ``doc_freq``, ``num_docs``, ``tf``, ``icf`` and ``score``. One pass over the text builds the
    vocabulary and a second counts and scores words, since tokenizing again is cheaper than storing
    or shuffling the count matrix. Text larger than the broadcast threshold is repartitioned first.
    """
    if (text_bytes := measure_text_bytes(docs)) > broadcast_bytes(docs.sparkSession):
        partitioned = PartitionedFrame.of_documents(docs, text_bytes)
        vocabulary = partitioned.rarities(
            partitioned.holders(profile, by), count_documents(docs, by), profile, by
        )
        return partitioned.weigh(vocabulary, profile, by).drop(PARTITION_ID_COL)
    return weigh_documents(
        docs, snapshot(build_vocabulary(docs, profile, by)), profile, by
    )


def weigh_documents(
    docs: DataFrame,
    vocabulary: Snapshot,
    profile: Profile = PLAIN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run the second pass of :func:`score_documents`, given the documents' own vocabulary.

    If the vocabulary can be broadcast, every score stays in its document's partition. Otherwise
    the counts are materialized, because the join reads them twice: for frequent and rare words.
    """
    counts = count_words(docs, profile)
    if not fits_broadcast(vocabulary):
        counts = parquet_snapshot(counts).frame
    return weigh(counts, vocabulary, profile, by)


def score_lines(
    lines: DataFrame,
    doc_keys: Sequence[str],
    profile: Profile = PLAIN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Score documents of any size, given as one row per line. ``doc_keys`` must include ``by``."""
    counts = snapshot(count_words_by(lines, doc_keys, profile)).frame
    vocabulary = rarities(
        counts, count_documents(lines.select(*doc_keys).distinct(), by), profile, by
    )
    return weigh(with_doc_size(counts, doc_keys), vocabulary, profile, by)
