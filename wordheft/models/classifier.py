"""A nearest-centroid topic classifier on L2-normalized word weights."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    desc,
    lit,
    sqrt,
    struct,
    when,
)

from wordheft.functions.rounding import COSINE_DECIMALS, desc_rounded
from wordheft.operators.counting import count_documents
from wordheft.operators.joins import skew_aware_join, size_aware_join
from wordheft.operators.ordering import first_row
from wordheft.operators.piles import PARTITION_ID_COL, PartitionedFrame
from wordheft.operators.scoring import build_vocabulary
from wordheft.operators.vectors import build_partitioned_vectors
from wordheft.sources.filesystem import escape_glob
from wordheft.sources.scratch import Snapshot, snapshot
from wordheft.sources.tables import write_table


@dataclass(frozen=True)
class CentroidClassifier:
    """Predicts the topic with the nearest centroid, the sum of that topic's document vectors.

    ``vocabulary`` holds each word's IDF, ``centres`` the ``centre`` value of each ``topic`` and
    ``word``, and ``topics`` each topic's ``num_docs`` and the ``squared_norm`` of its centroid.
    """

    vocabulary: Snapshot
    centres: Snapshot
    topics: Snapshot

    @classmethod
    def train(cls, docs: DataFrame, labels: DataFrame | Snapshot) -> CentroidClassifier:
        """Compute IDF from all documents and centroids from those listed in ``labels``."""
        vocabulary = snapshot(build_vocabulary(docs))
        labelled = size_aware_join(docs.select("doc_id", "text"), labels, ["doc_id"])
        vectors = build_partitioned_vectors(
            PartitionedFrame.of_documents(labelled), vocabulary
        )
        centroids = snapshot(
            vectors.groupBy("topic", "word").agg(F.sum("weight").alias("centre"))
        )
        norms = centroids.frame.groupBy("topic").agg(
            F.sum(col("centre") * col("centre")).alias("squared_norm")
        )
        topics = count_documents(labelled, ["topic"]).join(norms, "topic", "left")
        return cls(vocabulary, centroids, snapshot(topics))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CentroidClassifier:
        """Load a model written by :meth:`save`."""
        tables = (
            spark.read.parquet(escape_glob(f"{path}/{field.name}"))
            for field in fields(cls)
        )
        return cls(*map(snapshot, tables))

    def save(self, path: str) -> None:
        """Save the model as three tables under ``path``."""
        for field in fields(self):
            write_table(getattr(self, field.name).frame, f"{path}/{field.name}")

    def closest_topics(self, docs: DataFrame) -> DataFrame:
        """Return the ``topic`` and ``cosine`` similarity of each document's nearest centroid.

        Documents that share no word with any centroid are omitted.
        """
        return self._closest(docs.withColumn("given_topic", lit(None).cast("string")))

    def predict_held_out(
        self, docs: DataFrame, labels: DataFrame | Snapshot
    ) -> DataFrame:
        """Return ``given_topic`` and ``predicted_topic`` for every training document.

        Each document is first subtracted from its own topic's centroid, which gives exact
        leave-one-out cross-validation in a single pass. A document that shares no word with any
        centroid falls back to the most frequent topic among the other documents.
        """
        given_topics = snapshot(labels).select(
            "doc_id", col("topic").alias("given_topic")
        )
        eval_docs = size_aware_join(
            docs.select("doc_id", "text"), given_topics, ["doc_id"], "left"
        )
        predicted = coalesce("topic", self._commonest_other_topic()).alias(
            "predicted_topic"
        )
        scored = eval_docs.drop("text").join(self._closest(eval_docs), "doc_id", "left")
        return scored.select("doc_id", "given_topic", predicted)

    def _closest(self, docs: DataFrame) -> DataFrame:
        partitioned = PartitionedFrame.of_documents(
            docs.select("doc_id", "given_topic", "text")
        )
        vectors = build_partitioned_vectors(partitioned, self.vocabulary)
        is_own_topic = col("topic").eqNullSafe(col("given_topic"))
        held_out_centroid = col("centre") - when(is_own_topic, col("weight")).otherwise(
            0.0
        )
        dot_products = snapshot(
            partitioned.join(
                vectors,
                partitioned.look_up(self.centres.frame),
                ["word"],
                is_unique=False,
            )
            .groupBy(PARTITION_ID_COL, "doc_id", "topic", is_own_topic.alias("is_own"))
            .agg(F.sum(col("weight") * held_out_centroid).alias("dot"))
            .where(col("dot") > 0)
            .drop(PARTITION_ID_COL)
        ).frame
        norm_correction = when(col("is_own"), 2 * col("dot") + 1).otherwise(0.0)
        cosine = col("dot") / sqrt(col("squared_norm") - norm_correction)
        cosines = skew_aware_join(dot_products, self.topics, ["topic"]).withColumn(
            "cosine", cosine
        )
        nearest = first_row(
            cosines, ["doc_id"], [desc_rounded("cosine", COSINE_DECIMALS), "topic"]
        )
        return nearest.select("doc_id", "topic", "cosine")

    def _commonest_other_topic(self) -> Column:
        """Return the most frequent topic, excluding the current document's own label.

        Only the top two topics are needed: removing one label can at most promote the second.
        """
        top_topics = self.topics.frame.orderBy(desc("num_docs"), "topic").take(2)
        candidates = []
        for row in top_topics:
            num_others = row.num_docs - col("given_topic").eqNullSafe(row.topic).cast(
                "bigint"
            )
            sort_key = struct(
                (-num_others).alias("deficit"), lit(row.topic).alias("topic")
            )
            candidates.append(when(num_others > 0, sort_key))
        return (
            array_min(array(*candidates))["topic"]
            if top_topics
            else lit(None).cast("string")
        )


def compute_confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count the labelled documents, as ``docs``, for each pair of given and predicted topic."""
    labelled = predictions.dropna(subset="given_topic")
    return labelled.groupBy("given_topic", "predicted_topic").agg(
        count("*").alias("docs")
    )


def compute_accuracy(confusion_counts: DataFrame) -> DataFrame:
    """Return ``docs`` and ``accuracy`` per given topic, plus an overall row with a null topic."""
    is_correct = col("given_topic").eqNullSafe(col("predicted_topic"))
    counts = confusion_counts.withColumn(
        "right", when(is_correct, col("docs")).otherwise(0)
    )
    return counts.rollup("given_topic").agg(
        F.sum("docs").alias("docs"), (F.sum("right") / F.sum("docs")).alias("accuracy")
    )
