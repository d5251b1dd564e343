"""Per-document sums are emitted by one task, not by every shuffle partition. Data is synthetic."""

import random

import pytest
from pyspark.sql.functions import explode, lit, split

from tests.traffic import measured_traffic
from wordheft import settings
from wordheft.models.classifier import CentroidClassifier
from wordheft.models.kmeans import SphericalKMeans
from wordheft.models.topics import TopicModel
from wordheft.operators.labels import propagate_labels
from wordheft.operators.separation import compute_topic_separation
from wordheft.operators.spelling import find_spelling_variants
from wordheft.sources.scratch import snapshot

DOCS, WORDS_PER_DOC, TOPICS = 640, 10, 32
NUM_ENTRIES = DOCS * WORDS_PER_DOC


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Simulate a large input: no AQE coalescing, two blocks of entries, a low broadcast limit."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        settings.BROADCAST_BYTES: "30000",
        settings.ROWS_PER_TASK: str(NUM_ENTRIES // 2),
    }
    with settings.preferring(spark, overrides):
        yield


@pytest.fixture(scope="module")
def docs(spark):
    doc_words = (random.Random(n).sample(range(40), WORDS_PER_DOC) for n in range(DOCS))
    rows = [(n, " ".join(map(str, words))) for n, words in enumerate(doc_words)]
    return snapshot(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    ).frame


@pytest.fixture(scope="module")
def labels(docs):
    return docs.selectExpr("doc_id", f"string(doc_id % {TOPICS}) AS topic")


@pytest.fixture(scope="module")
def entries(docs):
    term = explode(split("text", " ").cast("array<long>")).alias("term")
    return snapshot(
        docs.select("doc_id", term, lit(WORDS_PER_DOC**-0.5).alias("weight"))
    )


def test_held_out_predictions_shuffle_one_sum_per_document_and_topic(
    spark, docs, labels
):
    model = CentroidClassifier.train(docs, labels)
    with measured_traffic(spark) as shuffle_metrics:
        assert len(model.predict_held_out(docs, labels).collect()) == DOCS
    assert 0 < shuffle_metrics.rows < 3 * DOCS * TOPICS


def test_separation_shuffles_one_sum_per_document_and_topic(spark, entries):
    topic_expr = f"string(doc_id % {TOPICS}) topic"
    scores = entries.frame.selectExpr(
        "'a' weighting", topic_expr, "doc_id", "term word", "weight score"
    )
    with measured_traffic(spark) as shuffle_metrics:
        assert len(compute_topic_separation(scores).collect()) == TOPICS
    assert 0 < shuffle_metrics.rows < 3 * DOCS * TOPICS


def test_topic_model_iterations_do_not_reshuffle_counts(spark, docs):
    with measured_traffic(spark) as shuffle_metrics, pytest.raises(
        RuntimeError, match="did not settle"
    ):
        TopicModel(2, tolerance=0, max_steps=3).fit(docs)
    assert 0 < shuffle_metrics.rows < 9 * NUM_ENTRIES


def test_kmeans_iterations_shuffle_a_few_rows_per_document(spark, docs, entries):
    members = docs.selectExpr("doc_id", "1 AS twins")
    with measured_traffic(spark) as shuffle_metrics:
        SphericalKMeans(2, free_steps=2, tolerance=None).fit(entries, members)
    assert 0 < shuffle_metrics.rows < 3 * NUM_ENTRIES


def test_spelling_patterns_matching_no_common_word_are_not_shuffled(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefghijklmnop", k=20)) for _ in range(1030)]
    common, rare = words[:30], words[30:]
    texts = [" ".join(common)] * 10 + [" ".join(rare + [f"{word}s" for word in common])]
    docs = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(1)
    with measured_traffic(spark) as shuffle_metrics:
        variants = {
            row.word: row.usual_word for row in find_spelling_variants(docs).collect()
        }
    assert variants == {f"{word}s": word for word in common}
    assert 0 < shuffle_metrics.rows < 30 * len(rare)


def test_closest_topics_shuffle_one_sum_per_document_and_topic(spark, docs, labels):
    model = CentroidClassifier.train(docs, labels)
    with measured_traffic(spark) as shuffle_metrics:
        assert len(model.closest_topics(docs).collect()) == DOCS
    assert 0 < shuffle_metrics.rows < 3 * DOCS * TOPICS


def test_label_propagation_shuffles_a_few_rows_per_document_and_step(
    spark, docs, labels
):
    with measured_traffic(spark) as shuffle_metrics:
        label_scores = propagate_labels(
            docs, labels.where(f"doc_id < {TOPICS}"), steps=2
        )
    assert label_scores.count() == (DOCS - TOPICS) * TOPICS
    assert 0 < shuffle_metrics.rows < 6 * NUM_ENTRIES
