"""Tests for clustering, topic modeling, latent semantic analysis and the centroid classifier."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.awkward_tables import make_corpus_rows, write_tables
from tests.brute_force import read_labels, read_rows, build_normalized_matrix
from wordheft.models.classifier import CentroidClassifier
from wordheft.models.kmeans import SphericalKMeans
from wordheft.models.latent import project_documents
from wordheft.models.themes import collect_top_words
from wordheft.plans import vectors
from wordheft.sources.scratch import snapshot
from wordheft.sources.tables import read_table

THEMES = ["sea", "farm", "city"]


def make_themed_text(rng: random.Random, *themes: str) -> str:
    words = [f"{theme}{rng.randrange(25)}" for theme in themes for _ in range(8)]
    return " ".join([*words, "the", "of"])


@pytest.fixture(scope="module")
def themed_dir(tmp_path_factory) -> str:
    """Write 120 single-theme documents, one two-theme document and two null or blank documents."""
    rng = random.Random(11)
    texts = [make_themed_text(rng, THEMES[n % 3]) for n in range(120)]
    texts += [make_themed_text(rng, "sea", "farm"), None, " "]
    return write_tables(
        tmp_path_factory.mktemp("themed"), corpus_docs=make_corpus_rows(texts)
    )


def collect_parquet(spark, path) -> list:
    return spark.read.parquet(str(path)).collect()


def assert_clusters_converged(rows, data_dir: str, k: int) -> None:
    doc_ids, matrix = build_normalized_matrix(data_dir)
    assert [row.doc_id for row in rows] == doc_ids
    assignments = np.array([row.cluster_no for row in rows])
    assert set(assignments) == set(range(k))
    centroids = np.eye(k)[assignments].T @ matrix
    cosines = matrix @ centroids.T / np.linalg.norm(centroids, axis=1)
    assigned_cosines = cosines[range(len(doc_ids)), assignments]
    np.testing.assert_allclose(
        [row.cosine for row in rows], assigned_cosines, rtol=1e-9
    )
    assert (assigned_cosines.round(9) >= cosines.max(axis=1).round(9)).mean() >= 0.95
    assert all(
        assignments[a] == assignments[b]
        for a, b in np.argwhere(matrix @ matrix.T > 1 - 1e-12)
    )


def test_plan_size_estimates_do_not_compound_over_iterations(spark, capsys):
    docs = spark.range(40).selectExpr("id AS doc_id", "id % 2 AS half", "1 AS twins")
    entries = snapshot(
        docs.selectExpr("doc_id", "doc_id % 5 AS term", "1.0D AS weight")
    )
    SphericalKMeans(2, free_steps=3, tolerance=None).fit(
        entries, docs, ["half"]
    ).explain("cost")
    estimates = re.findall(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)
    assert estimates
    assert not any("E+" in estimate for estimate in estimates)


def test_collect_top_words_ranks_large_weights(spark):
    weights = spark.createDataFrame(
        [("a", 1e7), ("b", 2e7), ("z", 9e7)], ["word", "weight"]
    )
    assert collect_top_words(weights, [], 2).first().top_words == ["z", "b"]


def assert_top_singular_dimensions(rows, data_dir: str) -> np.ndarray:
    doc_ids, matrix = build_normalized_matrix(data_dir)
    gram = matrix @ matrix.T
    expected = np.linalg.eigvalsh(gram)[::-1][:8]
    expected = np.sqrt(expected[expected > 1e-9])
    assert [row[:2] for row in rows] == [
        (d, n + 1) for d in doc_ids for n in range(len(expected))
    ]
    coordinates = np.array([row.coordinate for row in rows]).reshape(len(doc_ids), -1)
    singular_values = np.array([row.singular_value for row in rows[: len(expected)]])
    np.testing.assert_allclose(singular_values, expected, rtol=0.05)
    singular_vectors = coordinates / singular_values
    np.testing.assert_allclose(
        singular_vectors.T @ singular_vectors, np.eye(len(expected)), atol=1e-4
    )
    residuals = np.linalg.norm(
        gram @ coordinates - coordinates * singular_values**2, axis=0
    )
    assert (residuals <= 0.15 * singular_values**3).all()
    return coordinates


def test_latent_dimensions_match_svd_and_loadings_reproduce_coordinates(
    spark, small_dir, tmp_path
):
    rows = sorted(vectors.latent_dimensions(spark, small_dir, str(tmp_path)).collect())
    coordinates = assert_top_singular_dimensions(rows, small_dir)
    docs = read_table(spark, small_dir, "corpus_docs")
    projected = sorted(
        project_documents(docs, spark.read.parquet(f"{tmp_path}/loadings")).collect()
    )
    errors = (
        np.array([row.coordinate for row in projected]).reshape(coordinates.shape)
        - coordinates
    )
    assert (
        np.linalg.norm(errors, axis=0) <= 0.1 * np.linalg.norm(coordinates, axis=0)
    ).all()


@pytest.mark.parametrize(
    "texts",
    [
        ["a", "b", "a b", "c"] * 10 + [None],
        [f"only{n}" for n in range(30)],
        ["one two", "two three", ""],
    ],
    ids=["rank_three", "all_equally_strong", "two_documents"],
)
def test_latent_dimensions_of_degenerate_matrices(spark, tmp_path, texts):
    data_dir = write_tables(tmp_path, corpus_docs=make_corpus_rows(texts))
    rows = sorted(vectors.latent_dimensions(spark, data_dir).collect())
    assert_top_singular_dimensions(rows, data_dir)


def test_latent_dimensions_are_empty_without_positive_scores(spark, tmp_path):
    data_dir = write_tables(tmp_path, corpus_docs=make_corpus_rows(["same", "same"]))
    assert vectors.latent_dimensions(spark, data_dir).collect() == []


def predict_leave_one_out(data_dir: str) -> dict[int, str | None]:
    """Predict each document's topic using centroids computed from all other labeled documents."""
    doc_ids, matrix = build_normalized_matrix(data_dir)
    gram = matrix @ matrix.T
    labels = read_labels(data_dir)
    topics = sorted(set(labels.values()))
    membership = np.array(
        [[labels.get(doc_id) == topic for topic in topics] for doc_id in doc_ids], float
    )
    predictions = {}
    for doc_id in (row["doc_id"] for row in read_rows(data_dir, "corpus_docs")):
        topic_sizes = Counter(
            topic for other_id, topic in labels.items() if other_id != doc_id
        )
        predictions[doc_id] = min(
            topic_sizes, key=lambda topic: (-topic_sizes[topic], topic), default=None
        )
        if doc_id in doc_ids:
            train_membership = membership * (np.array(doc_ids) != doc_id)[:, None]
            dot_products = gram[doc_ids.index(doc_id)] @ train_membership
            norms = np.sqrt(
                (train_membership * (gram @ train_membership)).sum(axis=0)
            ).clip(min=1)
            if dot_products.any():
                predictions[doc_id] = topics[(dot_products / norms).round(9).argmax()]
    return predictions


def test_saved_classifier_labels_unseen_documents(spark, themed_dir, tmp_path):
    labels = spark.createDataFrame(
        [(n, THEMES[n % 3]) for n in range(60)], ["doc_id", "topic"]
    )
    docs = read_table(spark, themed_dir, "corpus_docs")
    CentroidClassifier.train(docs, labels).save(str(tmp_path))
    rng = random.Random(12)
    unseen_rows = [
        (n, make_themed_text(rng, theme)) for n, theme in enumerate(THEMES)
    ] + [(9, "strange")]
    model = CentroidClassifier.load(spark, str(tmp_path))
    predictions = model.closest_topics(
        spark.createDataFrame(unseen_rows, ["doc_id", "text"])
    )
    assert {row.doc_id: row.topic for row in predictions.collect()} == dict(
        enumerate(THEMES)
    )
