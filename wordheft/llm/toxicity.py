"""Score documents for toxicity with a subword model trained on their labels.

A score depends only on the text, which is never truncated. A null text is treated as empty, and a
text without words scores the same as one with no n-grams in the model's vocabulary. Rows are
scored independently, so null or duplicate ids and duplicate rows have no effect, and empty input
produces an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from wordheft.llm.labels import sample_labels
from wordheft.llm.ragged import Ragged
from wordheft.llm.subword_model import SubwordModel, TrainingConfig
from wordheft.llm.tables import select_id_and_text, text_hash, text_or_empty
from wordheft.operators.ordering import first_row
from wordheft.sources.scratch import parquet_snapshot
from wordheft.sources.tables import repartition_small_input
from wordheft.workers import ship_package

THRESHOLD = 0.3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 2000,
    sample_bytes: int = 32 * 1024 * 1024,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model to predict ``labels.toxic`` from at most ``per_class`` documents per label.

    Of these, as many full texts as fit in ``sample_bytes`` are collected to the driver for
    training. If there are no toxic examples, the model classifies nothing as toxic.
    """
    sampled_labels = broadcast(sample_labels(docs, labels, "toxic", per_class))
    labelled = first_row(
        select_id_and_text(docs).join(sampled_labels, "doc_id"),
        ["doc_id"],
        [text_hash()],
    )
    labelled_snapshot = parquet_snapshot(
        labelled.withColumn("size", octet_length("text"))
    )

    sizes = labelled_snapshot.frame.select("doc_id", "size").where(
        col("size") <= sample_bytes
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy(xxhash64("doc_id", "size")))
    within_budget = sizes.withColumn("so_far", cumulative_bytes).where(
        col("so_far") <= sample_bytes
    )
    sample = labelled_snapshot.frame.join(
        broadcast(within_budget), "doc_id", "left_semi"
    ).toArrow()
    labelled_snapshot.release()

    sample = sample.sort_by("doc_id")
    texts = Ragged.from_binary(sample["text"].combine_chunks())
    targets = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    return SubwordModel.fit(texts, targets, weights, config)


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Existing columns with these names are replaced; all others are preserved.
    """
    ship_package(docs.sparkSession)
    scored = repartition_small_input(docs).withColumn("score", _score_column(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    ship_package(docs.sparkSession)
    return repartition_small_input(docs).where(_score_column(model) < threshold)


def _score_column(model: SubwordModel) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for row_slice, batch in Ragged.from_binary(texts).slabs():
            scores[row_slice] = model.probabilities(batch)
        return pa.array(scores)

    return toxicity(text_or_empty())
