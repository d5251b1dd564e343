"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic and low-quality documents, removes exact and near duplicates, and packs the rest.
Each stage consumes the previous stage's output; all but the last keep the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from wordheft.llm.exact_dedup import drop_exact_duplicates
from wordheft.llm.packing import pack_documents
from wordheft.llm.quality import drop_low_quality, fit_quality
from wordheft.llm.queries import (
    read_training_labels,
    load_training_tokenizer,
    with_checksums,
)
from wordheft.llm.simhash import drop_near_duplicates
from wordheft.llm.tables import read_all_columns
from wordheft.llm.toxicity import drop_toxic, fit_toxicity
from wordheft.sources.scratch import LoopState


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a subword model fitted on the labels in ``sf_dir``."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier co-trained on ``docs`` and the labels."""
    return drop_low_quality(
        docs, fit_quality(docs, read_training_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates by SimHash fingerprint, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences; return each piece and its position."""
    return with_checksums(
        pack_documents(docs, load_training_tokenizer(), capacity=2048)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet in the shared directory."""
    docs = read_all_columns(spark, sf_dir, "documents")
    loop_state = LoopState()
    for _, stage in STAGES:
        docs = loop_state.advance(stage(spark, docs, sf_dir)).frame
    return docs
