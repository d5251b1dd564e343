"""Jobs that run the saved searches against the corpus."""

from pyspark.sql import DataFrame, SparkSession

from wordheft.operators import search
from wordheft.plans import sql
from wordheft.sources.tables import read_table, read_texts

_TERMS = f"(SELECT DISTINCT search_id, word FROM {sql.tokens('saved_searches')})"


def ranked_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents per search, ranked by summed score over its distinct terms."""
    terms = search.extract_search_terms(read_table(spark, data_dir, "saved_searches"))
    docs = read_texts(spark, data_dir, "corpus_docs", "doc_id")
    top_docs = search.get_top_documents(
        search.score_searched_words(docs, terms), terms, k
    )
    return top_docs.select(
        "search_id", "rank_no", "doc_id", "matched_words", "relevance"
    )


RANKED_SEARCH_SQL = f"""
    SELECT search_id, {sql.rank_sql("search_id", "sum(score)", "doc_id")} AS rank_no, doc_id,
        count(*) AS matched_words, sum(score) AS relevance
    FROM {_TERMS} JOIN {sql.scores_sql("corpus_docs")} USING (word)
    GROUP BY search_id, doc_id QUALIFY rank_no <= 10"""


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing all terms of a search, and locate any exact phrase matches."""
    docs = read_texts(spark, data_dir, "corpus_docs", "doc_id")
    return search.find_phrases(docs, read_table(spark, data_dir, "saved_searches"))


PHRASE_SEARCH_SQL = f"""
    WITH terms AS (
        SELECT search_id, len(words) AS length, unnest(words) AS word,
            generate_subscripts(words, 1) AS term_no
        FROM (SELECT search_id, {sql.PLAIN_WORDS} AS words FROM saved_searches)),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
        FROM (SELECT doc_id, {sql.PLAIN_WORDS} AS words FROM corpus_docs)),
    hits AS (
        SELECT *, term_no = 1
            AND count(*) OVER (PARTITION BY search_id, doc_id, word_no - term_no) = length AS starts
        FROM terms JOIN places USING (word))
    SELECT search_id, doc_id, count(*) FILTER (starts) AS phrase_count,
        min(word_no) FILTER (starts) AS first_word_no
    FROM hits GROUP BY search_id, doc_id HAVING count(DISTINCT term_no) = min(length)"""


def expand_searches(
    spark: SparkSession, data_dir: str, documents: int = 10, words: int = 5
) -> DataFrame:
    """Suggest query expansion terms for each search from its top-ranked documents."""
    terms = search.extract_search_terms(read_table(spark, data_dir, "saved_searches"))
    docs = read_texts(spark, data_dir, "corpus_docs", "doc_id")
    suggestions = search.suggest_expansion_terms(docs, terms, documents, words)
    return suggestions.select("search_id", "rank_no", "word", "weight")


EXPAND_SEARCHES_SQL = f"""
    SELECT search_id, {sql.rank_sql("search_id", "sum(score)", "word")} AS rank_no, word,
        sum(score) AS weight
    FROM ({RANKED_SEARCH_SQL}) JOIN {sql.scores_sql("corpus_docs")} USING (doc_id)
    ANTI JOIN {_TERMS} USING (search_id, word)
    GROUP BY search_id, word HAVING weight > 0
    QUALIFY {sql.rank_sql("search_id", "sum(score)", "word")} <= 5"""
