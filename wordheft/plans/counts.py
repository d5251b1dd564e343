"""Jobs that compute the inputs to scoring: word counts, document sizes and frequencies."""

from pyspark.sql import DataFrame, SparkSession

from wordheft.functions.profiles import CLEANED
from wordheft.operators import counting, scoring
from wordheft.operators.counting import LINE_DOC_KEYS, LINE_CHUNK_KEYS
from wordheft.plans import sql
from wordheft.sources.scratch import snapshot
from wordheft.sources.tables import read_table, read_texts


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sparse document-term matrix of cleaned word counts, without a shuffle."""
    docs = read_texts(spark, data_dir, "documents", "doc_id")
    return counting.count_words(docs, CLEANED).drop("doc_size")


WORD_COUNTS_SQL = f"""
    SELECT doc_id, word, word_count FROM {sql.counts("documents", words=sql.CLEANED_WORDS)}"""


def doc_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, words and distinct words per line-based document, even if it has no words."""
    lines = counting.deduplicate_lines(read_table(spark, data_dir, "corpus_lines"))
    return counting.compute_line_document_stats(lines, LINE_DOC_KEYS, ["corpus"])


DOC_SIZES_SQL = f"""
    SELECT corpus, file_name, count(*) AS line_count, sum(len(words))::BIGINT AS doc_size,
        len(list_distinct(flatten(list(words)))) AS distinct_words,
        count(*) OVER (PARTITION BY corpus) AS num_docs
    FROM (SELECT *, {sql.PLAIN_WORDS} AS words FROM {sql.UNIQUE_LINES})
    GROUP BY corpus, file_name"""


def with_doc_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of line-based documents and add the document size to each row."""
    lines, num_partitions = counting.partition_by_chunk(
        read_table(spark, data_dir, "corpus_lines")
    )
    chunk_counts = counting.count_words_by(
        counting.deduplicate_lines(lines, LINE_CHUNK_KEYS), LINE_CHUNK_KEYS
    )
    counts = snapshot(counting.merge_chunk_counts(chunk_counts, num_partitions)).frame
    return counting.with_doc_size(counts, LINE_DOC_KEYS)


WITH_DOC_SIZE_SQL = f"SELECT * FROM {sql.counts(sql.UNIQUE_LINES, 'corpus, file_name')}"


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's relative and log-scaled term frequency, for documents of any size."""
    return scoring.term_frequency(with_doc_size(spark, data_dir))


TERM_FREQUENCY_SQL = f"""
    SELECT *, word_count / doc_size AS tf_ratio, log10(tf_ratio + 1) AS tf
    FROM ({WITH_DOC_SIZE_SQL})"""


def doc_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each corpus's vocabulary with exact document frequencies and smoothed ICF.

    Only distinct document-word pairs are counted, so the lines need no deduplication.
    """
    lines = read_table(spark, data_dir, "corpus_lines")
    corpus_sizes = counting.count_documents(
        lines.select(*LINE_DOC_KEYS).distinct(), ["corpus"]
    )
    partitioned, num_partitions = counting.partition_by_chunk(lines)
    counts = counting.merge_chunk_counts(
        counting.count_words_by(partitioned, LINE_CHUNK_KEYS), num_partitions
    )
    return scoring.rarities(counts, corpus_sizes, by=["corpus"])


DOC_FREQUENCIES_SQL = f"""
    SELECT DISTINCT corpus, word, doc_freq, num_docs, icf
    FROM {sql.scores_sql("corpus_lines", "corpus, file_name", by="corpus")}"""


def inverse_corpus_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ICF of every cleaned word in a table, for use in scoring other text."""
    return scoring.build_vocabulary(read_texts(spark, data_dir, "documents"), CLEANED)


INVERSE_CORPUS_FREQUENCY_SQL = f"""
    SELECT DISTINCT word, doc_freq, num_docs, icf
    FROM {sql.scores_sql("documents", words=sql.CLEANED_WORDS, log="ln")}"""


def with_doc_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per document and add each word's document frequency within its corpus."""
    docs = read_texts(spark, data_dir, "corpus_docs", "corpus", "doc_id")
    return counting.with_doc_freq(
        counting.count_words(docs).drop("doc_size"), ["corpus"]
    )


WITH_DOC_FREQ_SQL = f"""
    SELECT corpus, doc_id, word, word_count, count(*) OVER (PARTITION BY corpus, word) AS doc_freq
    FROM {sql.counts("corpus_docs", "corpus, doc_id")}"""


def join_doc_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the word counts of line-based documents to the document frequencies of ``corpus_docs``.

    Out-of-vocabulary words get a document frequency of 0.
    """
    lines = counting.deduplicate_lines(read_table(spark, data_dir, "corpus_lines"))
    doc_words = counting.explode_distinct_words(
        read_texts(spark, data_dir, "corpus_docs")
    )
    counts = counting.count_words_by(lines, LINE_DOC_KEYS)
    return counting.join_doc_freq(
        counts, counting.compute_doc_frequencies(doc_words), is_foreign=True
    )


JOIN_DOC_FREQ_SQL = f"""
    SELECT corpus, file_name, word, word_count, coalesce(doc_freq, 0) AS doc_freq
    FROM {sql.counts(sql.UNIQUE_LINES, "corpus, file_name")}
    LEFT JOIN (SELECT word, count(*) AS doc_freq FROM {sql.counts("corpus_docs")} GROUP BY word)
        USING (word)"""


def join_num_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each document to its corpus's document count, without reading the text column."""
    docs = read_table(spark, data_dir, "corpus_docs").select("doc_id", "corpus")
    return counting.join_num_docs(
        docs, counting.count_documents(docs, ["corpus"]), ["corpus"]
    )


JOIN_NUM_DOCS_SQL = """
    SELECT doc_id, corpus, count(*) OVER (PARTITION BY corpus) AS num_docs FROM corpus_docs"""
