"""A document quality classifier co-trained on a content view and a page view.

One model uses only content features, the other only source, language, length and line layout. In
each round, each model scores all unlabelled documents and passes its most confident predictions to
the other as pseudo-labels (Blum and Mitchell, "Combining labeled and unlabeled data with
co-training", COLT 1998). Both are calibrated on true labels, so a weak view produces few
pseudo-labels and carries little weight when their log-odds are combined.

Features cover the full text. Null text is treated as empty, and null or missing metadata as a
separate value. Rows are scored independently, so null or duplicate ids and duplicate rows have no
effect, and empty input returns no rows. With no labels every score is 0.5, which keeps every row.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from wordheft.llm.labels import sample_labels
from wordheft.llm.logistic import CalibratedModel, Examples, LogisticModel, sigmoid
from wordheft.llm.quality_views import (
    extract_content_features,
    extract_layout_features,
    metadata_columns,
    one_hot_encode_slots,
)
from wordheft.llm.ragged import Ragged
from wordheft.llm.tables import text_or_empty
from wordheft.operators.ordering import first_row, top_k
from wordheft.sources.scratch import parquet_snapshot, snapshot
from wordheft.sources.tables import repartition_small_input
from wordheft.workers import ship_package

THRESHOLD = 0.5
VIEWS = ("content", "page")

# Weight of a confidently pseudo-labelled document, relative to 1 for a true label.
_PSEUDO_LABEL_WEIGHT = 0.2


@dataclass(frozen=True)
class QualityModel:
    """A calibrated model per view, the model combining them, and per-view pseudo-label counts."""

    views: dict[str, CalibratedModel]
    combination: LogisticModel | None
    pseudo_labels: dict[str, int]

    def probabilities(self, features: dict[str, np.ndarray]) -> np.ndarray:
        """Predict the probability of good quality from each view's features."""
        if self.combination is None:
            return np.full(len(features["content"]), 0.5)
        log_odds = [
            self.views[view].log_odds(_to_model_inputs(view, features[view]))
            for view in VIEWS
        ]
        return sigmoid(self.combination.log_odds(np.column_stack(log_odds)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 4000,
    num_rounds: int = 3,
    num_buckets: int = 300,
    confidence: float = 0.95,
) -> QualityModel:
    """Co-train on ``labels.quality``, using at most ``max_per_class`` labelled documents per class.

    All other documents form the unlabelled pool, which is hashed into ``num_buckets`` buckets.
    Each round lets a view pseudo-label one more document per bucket and class, if the predicted
    probability is at least ``confidence``. Pseudo-labels are reselected every round, so early
    mistakes can be corrected.

    Like true labels, pseudo-labels are weighted by the number of documents they represent, so their
    influence does not shrink as the table grows. Their total weight never exceeds the true labels'.
    """
    ship_package(docs.sparkSession)
    featurized = parquet_snapshot(_featurize_documents(docs))
    sampled_labels = broadcast(
        snapshot(
            sample_labels(featurized.frame, labels, "quality", max_per_class)
        ).frame
    )
    sample = first_row(
        featurized.frame.join(sampled_labels, "doc_id"), ["doc_id"], VIEWS
    ).toArrow()
    if sample.num_rows == 0:
        featurized.release()
        return QualityModel({}, None, {})

    labelled = {view: _to_examples(sample.sort_by("doc_id"), view) for view in VIEWS}
    unlabelled_df = featurized.frame.join(sampled_labels, "doc_id", "left_anti")
    pseudo_labelled = {view: labelled[view][:0] for view in VIEWS}
    models, held_out_log_odds = {}, {}
    for round_index in range(num_rounds + 1):
        if round_index:
            predictions = _select_confident_predictions(
                unlabelled_df, models, confidence, num_buckets, round_index
            )
            for view in VIEWS:
                teacher_predictions = predictions.filter(pc.field("teacher") != view)
                pseudo_labelled[view] = _build_pseudo_labelled_examples(
                    teacher_predictions, view, labelled[view]
                )
        for view in VIEWS:
            models[view], held_out_log_odds[view] = CalibratedModel.fit(
                labelled[view], pseudo_labelled[view]
            )
    featurized.release()

    combination = LogisticModel.fit(
        labelled["content"].seen_as(*held_out_log_odds.values()), ridge=0.1
    )
    return QualityModel(
        models, combination, {view: len(pseudo_labelled[view].labels) for view in VIEWS}
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted``, which is 1 (good) if ``score >= threshold``.

    Existing columns with these names are overwritten; all others are preserved.
    """
    scored = repartition_small_input(docs).withColumn(
        "score", _score_column(docs, model)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return repartition_small_input(docs).where(_score_column(docs, model) >= threshold)


def _extract_features(
    texts: pa.Array, metadata: pa.Array
) -> Iterator[tuple[slice, dict[str, np.ndarray]]]:
    for rows, chunk in Ragged.from_binary(texts).slabs():
        page_features = np.hstack(
            (extract_layout_features(chunk), _to_matrix(metadata[rows]))
        )
        yield rows, {
            "content": np.float32(extract_content_features(chunk)),
            "page": np.float32(page_features),
        }


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    ship_package(docs.sparkSession)

    @arrow_udf("double")
    def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for rows, features in _extract_features(texts, metadata):
            scores[rows] = model.probabilities(features)
        return pa.array(scores)

    return predict_quality(text_or_empty(), array(*metadata_columns(docs)))


def _featurize_documents(docs: DataFrame) -> DataFrame:
    """Compute both views' features (about 200 bytes each), so training rounds never reread text."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, features in _extract_features(batch["text"], batch["metadata"]):
                views = {view: _to_list_array(features[view]) for view in VIEWS}
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], **views})

    metadata = array(*metadata_columns(docs))
    selected_df = docs.select(col("doc_id").cast("long"), text_or_empty(), metadata)
    input_df = repartition_small_input(selected_df.toDF("doc_id", "text", "metadata"))
    return input_df.mapInArrow(
        featurize, "doc_id long, content array<float>, page array<float>"
    )


def _select_confident_predictions(
    unlabelled_df: DataFrame,
    models: dict[str, CalibratedModel],
    confidence: float,
    num_buckets: int,
    per_bucket: int,
) -> pa.Table:
    """Select the most confident predictions per ``teacher`` view, ``label`` and hash bucket.

    Bucketing distributes the ranking across tasks. Duplicates hash to the same bucket, so they
    cannot dominate the selection. The selected rows split the total ``weight`` of all confident
    predictions with the same teacher and label.
    """

    @arrow_udf("array<double>")
    def predict_log_odds(content: pa.Array, page: pa.Array) -> pa.Array:
        inputs = map(_to_model_inputs, VIEWS, map(_to_matrix, (content, page)))
        return _to_list_array(
            np.column_stack([models[v].log_odds(x) for v, x in zip(VIEWS, inputs)])
        )

    log_odds_by_view = map_from_arrays(array(*map(lit, VIEWS)), "opinions")
    scored = unlabelled_df.withColumn("opinions", predict_log_odds(*VIEWS))
    scored = scored.select(
        "doc_id", *VIEWS, explode(log_odds_by_view).alias("teacher", "log_odds")
    )
    confident = scored.where(F.abs("log_odds") >= np.log(confidence / (1 - confidence)))
    label = (col("log_odds") > 0).cast("int")
    bucket = pmod(xxhash64("content"), lit(num_buckets))
    candidates = confident.withColumns({"label": label, "lane": bucket})
    keys = ["teacher", "label", "lane"]
    most_confident = top_k(
        candidates, keys, [F.abs("log_odds").desc(), "doc_id"], per_bucket
    )
    sort_keys = [(name, "ascending") for name in (*keys, "rank_no")]
    selected = most_confident.toArrow().sort_by(sort_keys)

    candidate_counts = {
        row[:2]: row[2]
        for row in candidates.groupBy("teacher", "label").count().collect()
    }
    group_keys = list(
        zip(selected["teacher"].to_pylist(), selected["label"].to_pylist())
    )
    selected_counts = Counter(group_keys)
    weights = [
        _PSEUDO_LABEL_WEIGHT * candidate_counts[key] / selected_counts[key]
        for key in group_keys
    ]
    return selected.append_column("weight", pa.array(weights, pa.float64()))


def _build_pseudo_labelled_examples(
    predictions: pa.Table, view: str, labelled: Examples
) -> Examples:
    """Convert predictions to examples, capping their total weight at that of ``labelled``.

    The cap keeps label noise from a very large unlabelled pool from dominating training.
    """
    if predictions.num_rows == 0:
        return labelled[:0]
    pseudo_labelled = _to_examples(predictions, view)
    scale = min(labelled.weights.sum() / pseudo_labelled.weights.sum(), 1.0)
    return replace(pseudo_labelled, weights=pseudo_labelled.weights * scale)


def _to_examples(table: pa.Table, view: str) -> Examples:
    features = _to_model_inputs(view, _to_matrix(table[view].combine_chunks()))
    return Examples(features, table["label"].to_numpy(), table["weight"].to_numpy())


def _to_model_inputs(view: str, features: np.ndarray) -> np.ndarray:
    return one_hot_encode_slots(features) if view == "page" else features


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
