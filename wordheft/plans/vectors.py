"""Jobs that vectorize documents for downstream systems or compute metrics on the vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from wordheft.models.latent import fit_latent_space
from wordheft.operators import vectors
from wordheft.operators.counting import count_words
from wordheft.operators.scoring import build_vocabulary, score_documents, weigh
from wordheft.plans import sql
from wordheft.sources.scratch import create_scratch_folder, snapshot
from wordheft.sources.tables import read_texts, write_table


def document_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export L2-normalized sparse vectors over words in at least 2 and at most half the documents.

    Writes the indexed ``vocabulary`` and ``vectors`` (one row per document) under ``output``.
    """
    output = output or create_scratch_folder(spark, "vectors")
    docs = read_texts(spark, data_dir, "corpus_docs", "doc_id")
    indexed_words = vectors.index_vocabulary(build_vocabulary(docs))
    vocabulary = write_table(indexed_words, f"{output}/vocabulary")
    weights = vectors.build_unit_vectors(
        weigh(count_words(docs), vocabulary, is_foreign=True)
    )
    entries = snapshot(weights.select("doc_id", "word_no", "word", "weight")).frame
    write_table(vectors.to_sparse_rows(entries), f"{output}/vectors")
    return entries


DOCUMENT_VECTORS_SQL = f"""
    WITH kept AS (FROM {sql.scores_sql("corpus_docs")} WHERE doc_freq BETWEEN 2 AND num_docs / 2)
    SELECT doc_id, dense_rank() OVER (ORDER BY word) - 1 AS word_no, word, weight
    FROM {sql.unit_vectors_sql("kept")}"""


def compact_vectors(
    spark: SparkSession, data_dir: str, dimensions: int = 256
) -> DataFrame:
    """Project documents to short dense vectors that preserve similarity and need no vocabulary."""
    scores = score_documents(read_texts(spark, data_dir, "corpus_docs", "doc_id"))
    return vectors.project_vectors(scores, dimensions)


def document_typicality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank documents by cosine similarity to their corpus centroid, most typical first."""
    docs = read_texts(spark, data_dir, "corpus_docs", "doc_id", "corpus")
    scores = score_documents(docs, by=["corpus"])
    return vectors.compute_typicality(vectors.build_unit_vectors(scores), ["corpus"])


DOCUMENT_TYPICALITY_SQL = f"""
    WITH v AS {sql.unit_vectors_sql(sql.scores_sql("corpus_docs", "corpus, doc_id", by="corpus"))},
    centres AS (
        SELECT corpus, word,
            sum(weight) / sqrt(sum(sum(weight) ** 2) OVER (PARTITION BY corpus)) AS centre
        FROM v GROUP BY corpus, word)
    SELECT doc_id, corpus, sum(weight * centre) AS cosine,
        {sql.rank_sql("corpus", "cosine", "doc_id", 9)}::BIGINT AS rank_no
    FROM v JOIN centres USING (corpus, word) GROUP BY doc_id, corpus"""


def latent_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None, dimensions: int = 8
) -> DataFrame:
    """Project documents onto the top latent dimensions, for semantic search and visualization.

    Writes each word's ICF and loadings to ``<output>/loadings``, which
    ``models.latent.project_documents`` uses to project new documents into the same space.
    """
    output = output or create_scratch_folder(spark, "latent")
    space = fit_latent_space(
        read_texts(spark, data_dir, "corpus_docs", "doc_id"), dimensions
    )
    write_table(space.words, f"{output}/loadings")
    singular_values = lit(space.singular_values).cast("array<double>")
    coords = space.documents.select(
        "doc_id", posexplode("coordinates").alias("at", "coordinate")
    )
    return coords.select(
        "doc_id",
        (col("at") + 1).alias("dimension_no"),
        "coordinate",
        singular_values[col("at")].alias("singular_value"),
    )
