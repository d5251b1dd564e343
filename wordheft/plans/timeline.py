"""Jobs that analyze a corpus over time. Day and week boundaries are in UTC."""

from pyspark.sql import DataFrame, SparkSession

from wordheft.operators import timeline
from wordheft.operators.keywords import top_keywords
from wordheft.plans import sql
from wordheft.sources.tables import read_texts


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new words per day, to show when a stored vocabulary needs rebuilding."""
    return timeline.compute_vocabulary_growth(
        read_texts(spark, data_dir, "corpus_docs", "modified_at")
    )


VOCABULARY_GROWTH_SQL = f"""
    WITH dated AS (SELECT {sql.utc_date("modified_at")} AS doc_date, text FROM corpus_docs),
    debuts AS (SELECT min(doc_date) AS debut FROM {sql.tokens("dated")} GROUP BY word)
    SELECT doc_date, count(*) AS num_docs, sum(len({sql.PLAIN_WORDS}))::BIGINT AS tokens,
        (SELECT count(*) FROM debuts WHERE debut = doc_date) AS new_words,
        (SELECT count(*) FROM debuts WHERE debut <= doc_date) AS vocabulary
    FROM dated GROUP BY doc_date"""


def trending_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` trending words per week: frequent that week, rare in the prior four."""
    scores = timeline.score_weeks(
        read_texts(spark, data_dir, "corpus_docs", "modified_at")
    )
    trending = top_keywords(scores, ["week_start"], k)
    return trending.select("week_start", "rank_no", "word", "word_count", "score")


TRENDING_WORDS_SQL = f"""
    WITH weekly AS (
        SELECT doc_id, date_trunc('week', {sql.utc_date("modified_at")})::DATE AS week_start, text
        FROM corpus_docs),
    held AS {sql.counts("weekly", "week_start, doc_id")},
    history AS (
        SELECT *,
            (SELECT count(*) FROM weekly d
                WHERE c.week_start - d.week_start BETWEEN 7 AND 28) AS num_docs,
            (SELECT count(*) FROM held d
                WHERE c.week_start - d.week_start BETWEEN 7 AND 28 AND d.word = c.word) AS doc_freq
        FROM {sql.counts("weekly", "week_start")} c),
    scores AS (
        SELECT *, log10(word_count / doc_size + 1) * log10((num_docs + 1) / (doc_freq + 1)) AS score
        FROM history)
    SELECT week_start, {sql.rank_sql("week_start", "score", "word")} AS rank_no, word, word_count, score
    FROM scores WHERE score > 0 QUALIFY rank_no <= 10"""


def score_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time scores for each document, using its corpus as of ``modified_at``.

    Later documents never affect a row, so the result is safe for training and backtesting.
    """
    docs = read_texts(spark, data_dir, "corpus_docs", "doc_id", "corpus", "modified_at")
    scores = timeline.score_point_in_time(docs, ["corpus"])
    return scores.select("doc_id", "word", "doc_freq", "num_docs", "score")


SCORE_ON_ARRIVAL_SQL = f"""
    WITH docs AS (
        SELECT *, count(*) OVER (PARTITION BY corpus ORDER BY modified_at) AS num_docs
        FROM corpus_docs)
    SELECT doc_id, word, count(*) OVER (PARTITION BY corpus, word ORDER BY modified_at) AS doc_freq,
        num_docs, log10(word_count / doc_size + 1) * log10((num_docs + 1) / (doc_freq + 1)) AS score
    FROM {sql.counts("docs", "doc_id, corpus, modified_at, num_docs")}"""
