"""Jobs that select the highest-scoring words, phrases, lines and documents.

Rankings compare scores rounded to 12 decimals and break ties by word (in byte order) or by id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordheft.functions.profiles import CLEANED, PLAIN
from wordheft.functions.rounding import desc_rounded
from wordheft.operators import counting, keywords
from wordheft.operators.counting import LINE_DOC_KEYS, LINE_CHUNK_KEYS
from wordheft.operators.ordering import top_k
from wordheft.operators.passages import segment_passages
from wordheft.operators.piles import PARTITION_ID_COL, PartitionedFrame, partition_lines
from wordheft.operators.scoring import rarities, score_documents, weigh
from wordheft.plans import sql
from wordheft.sources.scratch import snapshot
from wordheft.sources.tables import read_table, read_texts


def top_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-scoring cleaned words of each document."""
    scores = score_documents(
        read_texts(spark, data_dir, "documents", "doc_id"), CLEANED
    )
    return keywords.top_keywords(scores, ["doc_id"], k).select(
        "doc_id", "rank_no", "word", "score"
    )


TOP_KEYWORDS_SQL = f"""
    SELECT doc_id, {sql.rank_sql("doc_id", "score", "word")} AS rank_no, word, score
    FROM {sql.scores_sql("documents", words=sql.CLEANED_WORDS, log="ln")}
    WHERE score > 0 QUALIFY rank_no <= 10"""


def top_documents_per_word(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` highest-scoring documents per word, as a compact index for fast lookups."""
    scores = score_documents(read_texts(spark, data_dir, "corpus_docs", "doc_id"))
    top_docs = top_k(scores, ["word"], [desc_rounded("score"), "doc_id"], k)
    return top_docs.select("word", "rank_no", "doc_id", "score", "doc_freq")


TOP_DOCUMENTS_PER_WORD_SQL = f"""
    SELECT word, {sql.rank_sql("word", "score", "doc_id")} AS rank_no, doc_id, score, doc_freq
    FROM {sql.scores_sql("corpus_docs")} QUALIFY rank_no <= 5"""


def corpus_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find each corpus's most distinctive cleaned words by scoring the corpus as one document."""
    docs = read_texts(spark, data_dir, "corpus_docs", "corpus")
    counts = snapshot(counting.count_words_by(docs, ["corpus"], CLEANED)).frame
    num_corpora = counting.count_documents(docs.select("corpus").distinct())
    vocabulary = rarities(counts, num_corpora, CLEANED)
    scores = weigh(counting.with_doc_size(counts, ["corpus"]), vocabulary, CLEANED)
    top_words = keywords.top_keywords(scores, ["corpus"], k)
    return top_words.select("corpus", "rank_no", "word", "word_count", "score")


CORPUS_KEYWORDS_SQL = f"""
    SELECT corpus, {sql.rank_sql("corpus", "score", "word")} AS rank_no, word, word_count, score
    FROM {sql.scores_sql("corpus_docs", "corpus", words=sql.CLEANED_WORDS, log="ln")}
    WHERE score > 0 QUALIFY rank_no <= 20"""


def phrase_scores(spark: SparkSession, data_dir: str, min_docs: int = 2) -> DataFrame:
    """Compute TF-ICF scores for the bigrams that occur in at least ``min_docs`` documents."""
    scores = keywords.score_phrases(
        read_texts(spark, data_dir, "corpus_docs", "doc_id"), min_docs
    )
    return scores.select("doc_id", "phrase", "phrase_count", "doc_freq", "score")


_WORD_LISTS = f"(SELECT doc_id, {sql.PLAIN_WORDS} AS text FROM corpus_docs)"
_PHRASES = "list_transform(list_zip(text, text[2:], true), lambda pair: pair[1] || ' ' || pair[2])"

PHRASE_SCORES_SQL = f"""
    SELECT doc_id, word AS phrase, word_count AS phrase_count, doc_freq, score
    FROM {sql.scores_sql(_WORD_LISTS, words=_PHRASES)} WHERE doc_freq >= 2"""


def key_lines(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Summarize each document by the ``k`` distinct lines with the highest mean word score."""
    top_lines = keywords.extract_key_lines(
        _read_deduplicated_lines(spark, data_dir), LINE_DOC_KEYS, ["corpus"], k
    )
    return top_lines.select(*LINE_DOC_KEYS, "rank_no", "byte_offset", "text", "weight")


KEY_LINES_SQL = f"""
    WITH words AS (
        SELECT corpus, file_name, text, min(byte_offset) AS byte_offset,
            unnest({sql.PLAIN_WORDS}) AS word
        FROM corpus_lines GROUP BY corpus, file_name, text)
    SELECT corpus, file_name,
        {sql.rank_sql("corpus, file_name", "avg(score)", "byte_offset")} AS rank_no,
        byte_offset, text, avg(score) AS weight
    FROM words JOIN {sql.scores_sql(sql.UNIQUE_LINES, "corpus, file_name", by="corpus")}
        USING (corpus, file_name, word)
    GROUP BY corpus, file_name, byte_offset, text QUALIFY rank_no <= 3"""


def keyword_pairs(
    spark: SparkSession, data_dir: str, k: int = 10, min_docs: int = 3
) -> DataFrame:
    """Find pairs of keywords that co-occur in the same documents, with their lift."""
    docs = read_texts(spark, data_dir, "corpus_docs", "doc_id")
    top_words = keywords.top_keywords(score_documents(docs), ["doc_id"], k)
    pairs = keywords.find_keyword_pairs(top_words, docs.count(), min_docs)
    return pairs.select("word_a", "word_b", "docs_both", "docs_a", "docs_b", "lift")


KEYWORD_PAIRS_SQL = f"""
    WITH keywords AS (
        SELECT doc_id, word, num_docs, count(*) OVER (PARTITION BY word) AS docs
        FROM (
            SELECT * FROM {sql.scores_sql("corpus_docs")}
            WHERE score > 0 QUALIFY {sql.rank_sql("doc_id", "score", "word")} <= 10))
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS docs_both, a.docs AS docs_a,
        b.docs AS docs_b, count(*) * min(a.num_docs) / (a.docs * b.docs) AS lift
    FROM keywords a JOIN keywords b ON a.doc_id = b.doc_id AND a.word < b.word
    GROUP BY a.word, b.word, a.docs, b.docs HAVING count(*) >= 3"""


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's size and top word with and without cleaning."""
    docs = read_texts(spark, data_dir, "corpus_docs", "doc_id")
    result = docs.select("doc_id")
    for name, profile in {"plain": PLAIN, "cleaned": CLEANED}.items():
        top_words = keywords.get_top_word(score_documents(docs, profile)).select(
            "doc_id",
            col("doc_size").alias(f"{name}_size"),
            col("word").alias(f"{name}_top"),
        )
        result = result.join(top_words, "doc_id", "left").fillna(0, f"{name}_size")
    return result.select(
        "doc_id", "plain_size", "cleaned_size", "plain_top", "cleaned_top"
    )


COMPARE_PROFILES_SQL = f"""
    SELECT doc_id, coalesce(p.doc_size, 0) AS plain_size, coalesce(c.doc_size, 0) AS cleaned_size,
        p.word AS plain_top, c.word AS cleaned_top
    FROM corpus_docs
    LEFT JOIN (
        FROM {sql.scores_sql("corpus_docs")} QUALIFY {sql.rank_sql("doc_id", "score", "word")} = 1
    ) p USING (doc_id)
    LEFT JOIN (
        FROM {sql.scores_sql("corpus_docs", words=sql.CLEANED_WORDS, log="ln")}
        QUALIFY {sql.rank_sql("doc_id", "score", "word")} = 1
    ) c USING (doc_id)"""


def segment_documents(
    spark: SparkSession, data_dir: str, block_words: int = 40, window: int = 3
) -> DataFrame:
    """Segment line-based documents into labeled passages where their word weights shift."""
    return segment_passages(
        _read_deduplicated_lines(spark, data_dir), LINE_DOC_KEYS, block_words, window
    )


def _read_deduplicated_lines(spark: SparkSession, data_dir: str) -> PartitionedFrame:
    """Read, partition and deduplicate ``corpus_lines``.

    Duplicates of a line land in the same partition, so dropping them needs no extra shuffle.
    """
    lines = partition_lines(read_table(spark, data_dir, "corpus_lines"))
    return PartitionedFrame(
        counting.deduplicate_lines(lines.frame, [PARTITION_ID_COL, *LINE_CHUNK_KEYS]),
        lines.count,
    )
