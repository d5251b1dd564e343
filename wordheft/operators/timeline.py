"""Vocabulary growth and time-based scoring for documents with a ``modified_at`` timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    lit,
    sequence,
    size,
    unix_date,
    when,
)

from wordheft.functions.dates import utc_date, utc_week_start
from wordheft.functions.profiles import PLAIN, Profile
from wordheft.operators.counting import (
    count_words,
    explode_distinct_words,
    compute_doc_frequencies,
)
from wordheft.operators.joins import skew_aware_join
from wordheft.operators.ordering import with_running_totals
from wordheft.operators.statistics import compute_word_totals
from wordheft.settings import rows_per_task
from wordheft.sources.scratch import snapshot


def compute_vocabulary_growth(docs: DataFrame, profile: Profile = PLAIN) -> DataFrame:
    """Count documents, tokens, ``new_words`` and cumulative ``vocabulary`` per UTC ``doc_date``."""
    dated_docs = docs.select(utc_date(col("modified_at")).alias("doc_date"), "text")
    words = profile.words(col("text"))
    daily_totals = dated_docs.groupBy("doc_date").agg(
        count("*").alias("num_docs"), F.sum(size(words)).alias("tokens")
    )
    new_words = (
        dated_docs.select("doc_date", explode(words).alias("word"))
        .groupBy("word")
        .agg(F.min("doc_date").alias("doc_date"))
        .groupBy("doc_date")
        .agg(count("*").alias("new_words"))
    )
    daily_stats = snapshot(
        daily_totals.join(new_words, "doc_date", "left").fillna(0, "new_words")
    ).frame
    return with_running_totals(
        daily_stats, [], ["doc_date"], vocabulary=col("new_words")
    )


def score_weeks(
    docs: DataFrame, history_weeks: int = 4, profile: Profile = PLAIN
) -> DataFrame:
    """Score words by their term frequency in each week and their ICF over the preceding weeks."""
    weekly_docs = docs.select(
        utc_week_start(col("modified_at")).alias("week_start"), "text"
    )
    weekly_totals = weekly_docs.groupBy("week_start").agg(
        count("*").alias("docs"),
        F.sum(size(profile.words(col("text")))).alias("tokens"),
    )
    week_offset = col("ahead")
    weekly_stats = (
        weekly_totals.withColumn("ahead", explode(sequence(lit(0), lit(history_weeks))))
        .groupBy(date_add("week_start", week_offset * 7).alias("week_start"))
        .agg(
            F.sum(when(week_offset == 0, col("tokens")).otherwise(0)).alias(
                "week_size"
            ),
            F.sum(when(week_offset > 0, col("docs")).otherwise(0)).alias("num_docs"),
        )
    )
    # This window has one row per word and week, regardless of the word's document frequency.
    word_window = Window.partitionBy("word").orderBy(unix_date("week_start"))
    trailing_doc_freq = F.sum("doc_freq").over(
        word_window.rangeBetween(-7 * history_weeks, -1)
    )
    word_stats = compute_word_totals(weekly_docs, profile, ["week_start"]).select(
        "week_start",
        "word",
        col("occurrences").alias("word_count"),
        coalesce(trailing_doc_freq, lit(0)).alias("doc_freq"),
    )
    score = profile.tf(size="week_size") * profile.icf()
    return skew_aware_join(word_stats, weekly_stats, ["week_start"]).withColumn(
        "score", score
    )


def score_point_in_time(
    docs: DataFrame, by: Sequence[str] = (), profile: Profile = PLAIN
) -> DataFrame:
    """Score each document against the documents in its corpus modified at or before its timestamp.

    Time is bucketed into periods with a bounded number of documents. A word's document frequency
    is a running count within the period plus the total of all earlier periods. This avoids the
    skew of sending every row of a common word to one task.
    """
    period_docs = skew_aware_join(
        docs, _assign_time_periods(docs, by), [*by, "modified_at"], load="arrived"
    )
    period_keys = [*by, "word", "period"]
    is_bulk = col("is_bulk")

    doc_freqs = compute_doc_frequencies(
        explode_distinct_words(period_docs, profile), [*by, "period", "is_bulk"]
    )
    cumulative_freq = F.sum("doc_freq").over(
        Window.partitionBy(*by, "word").orderBy("period")
    )
    base_freq = (cumulative_freq - when(is_bulk, 0).otherwise(col("doc_freq"))).alias(
        "settled"
    )
    offsets = doc_freqs.select(
        *period_keys, base_freq, col("doc_freq").alias("holders")
    )

    # A bulk load's offset includes its whole period, so its documents can be partitioned by id.
    window = Window.partitionBy(*period_keys, when(is_bulk, col("doc_id"))).orderBy(
        "modified_at"
    )
    counts = count_words(period_docs, profile).withColumn(
        "running", count_if(~is_bulk).over(window)
    )
    return (
        skew_aware_join(
            counts, offsets.where("settled > 0"), period_keys, "left", load="holders"
        )
        .withColumn("doc_freq", coalesce("settled", lit(0)) + col("running"))
        .withColumn("score", profile.tf() * profile.icf())
        .drop("arrived", "is_bulk", "period", "running", "settled", "holders")
    )


def _assign_time_periods(docs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each corpus's distinct timestamps with a cumulative ``num_docs`` and a ``period``.

    A timestamp with more documents than the period size is a *bulk load* and gets its own period.
    """
    period_size = rows_per_task(docs.sparkSession)
    doc_counts = docs.groupBy(*by, "modified_at").agg(count("*").alias("arrived"))
    timestamps = with_running_totals(
        doc_counts, by, ["modified_at"], num_docs=col("arrived")
    )
    is_bulk = col("arrived") > period_size
    # A bulk load crosses a period boundary, so it precedes the other timestamps whose cumulative
    # count falls in the same bucket.
    period = floor((col("num_docs") - 1) / period_size) * 2 + when(
        is_bulk, 0
    ).otherwise(1)
    return timestamps.withColumns({"is_bulk": is_bulk, "period": period})
