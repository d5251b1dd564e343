"""Word-level rows are not shuffled, even above the broadcast limit. All test data is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.awkward_tables import START_TIME, make_corpus_rows, write_tables
from tests.sql_check import assert_same_rows, run_sql
from tests.traffic import measured_traffic
from wordheft import settings
from wordheft.models.classifier import CentroidClassifier
from wordheft.operators.products import centre_products
from wordheft.plans import keywords
from wordheft.sources.scratch import snapshot
from wordheft.sources.tables import read_table

DOCS = 120
WORDS_PER_DOC = 400
WORDS_PER_LINE = 100
NUM_ENTRIES = DOCS * WORDS_PER_DOC


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    overrides = {
        settings.BROADCAST_BYTES: "12000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings.preferring(spark, overrides):
        yield


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory) -> str:
    """Pairs of similar documents. The first two have widely spaced offsets and a repeated line."""
    doc_words = [
        random.Random(n // 2).sample(range(500), WORDS_PER_DOC - n % 2)
        for n in range(DOCS)
    ]
    lines = []
    for n, words in enumerate(doc_words):
        starts = [*range(0, WORDS_PER_DOC, WORDS_PER_LINE), *[0] * (3 if n < 2 else 0)]
        for line_no, start in enumerate(starts):
            text = " ".join(
                f"w{word}" for word in words[start : start + WORDS_PER_LINE]
            )
            lines.append(
                (
                    "all",
                    f"doc{n}",
                    line_no * (10**6 if n < 2 else 1000),
                    text,
                    START_TIME,
                )
            )
    texts = [" ".join(f"w{word}" for word in words) for words in doc_words]
    data_dir = tmp_path_factory.mktemp("wordy")
    documents = [(n, text, "en") for n, text in enumerate(texts)]
    return write_tables(
        data_dir,
        corpus_docs=make_corpus_rows(texts),
        corpus_lines=lines,
        documents=documents,
    )


def run_with_row_limit(max_shuffle_rows: float, spark, job, data_dir: str, **options):
    with measured_traffic(spark) as shuffle_metrics:
        result_df = snapshot(job(spark, data_dir, **options)).frame
    assert 0 < shuffle_metrics.rows < max_shuffle_rows
    return result_df


def test_segment_documents_does_not_shuffle_words(spark, wordy_dir):
    passages_df = run_with_row_limit(
        NUM_ENTRIES / 2, spark, keywords.segment_documents, wordy_dir, window=1
    )
    assert (
        sum(row.line_count for row in passages_df.collect())
        == NUM_ENTRIES // WORDS_PER_LINE + 6
    )


def test_centroid_dot_products_are_exact_and_do_not_shuffle_terms(spark):
    rng = np.random.default_rng(0)
    matrix = rng.random((DOCS, 4000)) * (
        rng.random((DOCS, 4000)) < np.linspace(0, 0.4, 4000)
    )
    doc_ids, terms = np.nonzero(matrix)
    table = pa.table(
        {"doc_id": doc_ids, "term": terms, "weight": matrix[doc_ids, terms]}
    )
    entries = snapshot(spark.createDataFrame(table))
    ids = np.arange(DOCS)
    docs = spark.range(DOCS).selectExpr(
        "id AS doc_id",
        "id < 20 AS theme",
        "int(id % 3) AS cluster_no",
        "1 + id % 2 AS twins",
    )
    with (
        settings.preferring(spark, {settings.ROWS_PER_TASK: "5000"}),
        measured_traffic(spark) as shuffle_metrics,
        centre_products(entries, docs, ["theme"]) as products,
    ):
        dots_df = products.with_dots(products.docs, 3).select(
            "doc_id", "dot_0", "dot_1", "dot_2"
        )
        dots = np.array(sorted(dots_df.collect()))[:, 1:]
    pair_weights = np.equal.outer(ids < 20, ids < 20) * (1 + ids % 2)
    np.testing.assert_allclose(
        dots, (matrix @ matrix.T * pair_weights) @ np.eye(3)[ids % 3], rtol=1e-9
    )
    assert 0 < shuffle_metrics.rows < entries.rows / 10


def test_closest_topics_does_not_shuffle_words(spark, wordy_dir):
    def classify(spark, data_dir: str):
        docs = read_table(spark, data_dir, "corpus_docs").select("doc_id", "text")
        labels = docs.where("doc_id IN (0, 2)").selectExpr(
            "doc_id", "string(doc_id) AS topic"
        )
        return CentroidClassifier.train(docs, labels).closest_topics(docs)

    predictions = sorted(
        run_with_row_limit(NUM_ENTRIES / 2, spark, classify, wordy_dir).collect()
    )
    assert [row.topic for row in predictions[:4]] == ["0", "0", "2", "2"]


def test_top_keywords_does_not_shuffle_words(spark, wordy_dir):
    actual_df = run_with_row_limit(
        NUM_ENTRIES / 4, spark, keywords.top_keywords, wordy_dir
    )
    assert_same_rows(actual_df, run_sql(keywords.TOP_KEYWORDS_SQL, wordy_dir))


def test_key_lines_does_not_shuffle_words(spark, wordy_dir):
    actual_df = run_with_row_limit(
        NUM_ENTRIES / 4, spark, keywords.key_lines, wordy_dir
    )
    assert_same_rows(actual_df, run_sql(keywords.KEY_LINES_SQL, wordy_dir))
