"""Jobs that build, flatten and merge inverted indexes."""

from pyspark.sql import DataFrame, SparkSession

from wordheft.operators import index
from wordheft.operators.counting import explode_distinct_words
from wordheft.plans import sql
from wordheft.sources.scratch import create_scratch_folder
from wordheft.sources.tables import read_table, read_texts, write_table


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index with each word's document frequency and full, sorted posting list."""
    return index.build_inverted_index(
        explode_distinct_words(read_texts(spark, data_dir, "documents", "doc_id"))
    )


INVERTED_INDEX_SQL = f"""
    SELECT word, count(*) AS doc_freq, list(doc_id ORDER BY doc_id) AS doc_ids
    FROM {sql.counts("documents")} GROUP BY word"""


def posting_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index split by id range, for posting lists too large for one row."""
    docs = read_texts(spark, data_dir, "corpus_docs", "doc_id")
    return index.build_posting_blocks(explode_distinct_words(docs))


POSTING_BLOCKS_SQL = f"""
    SELECT word, doc_id >> {index.BLOCK_BITS} AS block_no, list(doc_id ORDER BY doc_id) AS doc_ids
    FROM {sql.counts("corpus_docs")} GROUP BY word, block_no"""


def explode_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten index segments into word-document pairs with per-segment document frequencies."""
    postings = index.explode_postings(
        read_table(spark, data_dir, "posting_lists").distinct()
    )
    return postings.select("segment_id", "word", "doc_id", "doc_freq")


EXPLODE_POSTINGS_SQL = """
    SELECT *, count(*) OVER (PARTITION BY segment_id, word) AS doc_freq
    FROM (SELECT DISTINCT segment_id, word, unnest(doc_ids) AS doc_id FROM posting_lists)
    WHERE doc_id IS NOT NULL"""


def merge_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge overlapping index segments into one index and write it to ``<output>/index``."""
    output = output or create_scratch_folder(spark, "index")
    merged = index.merge_postings(read_table(spark, data_dir, "posting_lists"))
    return write_table(
        merged.select("word", "doc_freq", "segments", "doc_ids"), f"{output}/index"
    )


MERGE_POSTINGS_SQL = f"""
    SELECT word, count(DISTINCT doc_id) AS doc_freq, count(DISTINCT segment_id) AS segments,
        list(DISTINCT doc_id ORDER BY doc_id) AS doc_ids
    FROM ({EXPLODE_POSTINGS_SQL}) GROUP BY word"""
