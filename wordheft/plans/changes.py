"""Jobs that update stored results from the document change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordheft.operators.changes import (
    apply_changes,
    get_latest_changes,
    get_rejected_changes,
)
from wordheft.operators.keywords import get_top_word
from wordheft.operators.scoring import score_documents
from wordheft.plans import sql
from wordheft.sources.scratch import create_scratch_folder, snapshot
from wordheft.sources.tables import read_table, read_texts, write_report, write_table
from wordheft.stores.counts import CountStore
from wordheft.stores.vocabulary import VocabularyStore


def _sync_store(
    store: CountStore, spark: SparkSession, data_dir: str, output: str
) -> None:
    changes = read_table(spark, data_dir, "doc_changes")
    write_report(
        get_rejected_changes(changes),
        f"{output}/rejected",
        "changes of an unknown kind",
    )
    store.initialize(read_texts(spark, data_dir, "corpus_docs", "doc_id", "corpus"))
    store.apply(changes)


def apply_doc_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the stored word counts, writing only the changed documents.

    The first run initializes ``<output>/store``; later runs apply new changes incrementally.
    Changes with any other operation type are written to ``<output>/rejected``.
    """
    output = output or create_scratch_folder(spark, "counts")
    store = CountStore(spark, f"{output}/store")
    _sync_store(store, spark, data_dir, output)
    return store.counts().select("doc_id", "word", "corpus", "word_count")


APPLY_DOC_CHANGES_SQL = f"""
    SELECT doc_id, word, corpus, word_count FROM {sql.counts(sql.CHANGED_DOCS, "doc_id, corpus")}"""


def update_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each corpus's stored document frequencies and document count.

    Returns the words whose document frequency changed. The first run initializes
    ``<output>/store``; later runs apply new changes incrementally.
    """
    output = output or create_scratch_folder(spark, "vocabulary")
    store = VocabularyStore(spark, f"{output}/store")
    _sync_store(store, spark, data_dir, output)
    return store.moved_words()


UPDATE_VOCABULARY_SQL = f"""
    SELECT corpus, word, count(*) FILTER (is_old) AS old_doc_freq,
        count(*) FILTER (NOT is_old) AS new_doc_freq
    FROM (
        SELECT *, true AS is_old FROM {sql.counts("corpus_docs", "doc_id, corpus")}
        UNION ALL
        SELECT *, false FROM {sql.counts(sql.CHANGED_DOCS, "doc_id, corpus")})
    GROUP BY corpus, word HAVING old_doc_freq <> new_doc_freq"""


def rescore_after_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the changes, overwrite ``<output>/scores`` and return documents with a new top word.

    Changes affect the ICF of words, so unmodified documents can also appear in the result.
    """
    output = output or create_scratch_folder(spark, "scores")
    docs = read_texts(spark, data_dir, "corpus_docs", "doc_id")
    latest_changes = snapshot(
        get_latest_changes(read_table(spark, data_dir, "doc_changes"))
    ).frame
    scores = score_documents(apply_changes(docs, latest_changes)).select(
        "doc_id", "word", "score"
    )
    new_top_words = get_top_word(write_table(scores, f"{output}/scores"))
    old_top_words = get_top_word(score_documents(docs))
    joined = old_top_words.select("doc_id", col("word").alias("old_top")).join(
        new_top_words.select("doc_id", col("word").alias("new_top")), "doc_id", "full"
    )
    return joined.where(~col("old_top").eqNullSafe(col("new_top")))


RESCORE_AFTER_CHANGES_SQL = f"""
    SELECT doc_id, earlier.word AS old_top, later.word AS new_top
    FROM (
        FROM {sql.scores_sql("corpus_docs")} QUALIFY {sql.rank_sql("doc_id", "score", "word")} = 1
    ) earlier FULL JOIN (
        FROM {sql.scores_sql(sql.CHANGED_DOCS)} QUALIFY {sql.rank_sql("doc_id", "score", "word")} = 1
    ) later USING (doc_id)
    WHERE earlier.word IS DISTINCT FROM later.word"""
