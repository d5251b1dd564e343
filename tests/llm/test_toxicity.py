"""Test that the toxicity model generalizes to unseen texts and spellings, using synthetic insults."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.odd_rows import (
    to_ragged,
    make_edge_case_documents,
    generate_prose,
    read_table_columns,
)
from wordheft.llm.labels import sample_labels
from wordheft.llm.queries import toxicity_scores
from wordheft.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

INSULTS = ["grubbleworth", "snazzwick", "fyxplodge"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed: int, insults: list[str]) -> str:
    return " ".join(
        f"{generate_prose(seed * 7 + n, 30)} {insults[(seed + n) % 3]}"
        for n in range(2)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(n, INSULTS) if n % 4 == 0 else generate_prose(n, 60))
        for n in range(300)
    ]
    docs = spark.createDataFrame(
        rows + rows[:9] + [(None, "x"), (300, None)], ["doc_id", "text"]
    )
    labels = [(n, int(n % 4 == 0 and n < 300)) for n in range(301)] + [
        (None, 1),
        (1, None),
    ]
    return fit_toxicity(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), per_class=100
    )


def test_flags_unseen_misspellings_but_not_clean_texts(model):
    misspelled = [
        make_toxic_text(n, ["Grubblewroth", "snazzzwicks", "FYXPL0DGE"])
        for n in range(900, 920)
    ]
    assert model.probabilities(to_ragged(misspelled)).min() >= 0.3
    assert (
        model.probabilities(
            to_ragged([generate_prose(n, 60) for n in range(900, 950)])
        ).max()
        < 0.3
    )


def test_score_is_independent_of_toxic_span_position(model):
    clean = generate_prose(1, 20_000)
    toxic = " ".join(INSULTS * 200)
    prefix_score, suffix_score = model.probabilities(
        to_ragged([f"{toxic} {clean}", f"{clean} {toxic}"])
    )
    assert prefix_score == pytest.approx(suffix_score)
    assert suffix_score > 0.5


def test_scores_edge_case_rows_and_preserves_columns(model, odd_docs, no_docs):
    rows = score_toxicity(odd_docs, model).collect()
    assert len(rows) == len(make_edge_case_documents())
    assert all(0 <= row.score < 0.3 and row.predicted == 0 for row in rows)
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert Counter(drop_toxic(odd_docs, model).collect()) == Counter(odd_docs.collect())
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize("labels", [[], [(2, 0), (5, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, odd_docs, labels):
    model = fit_toxicity(odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model.probabilities(to_ragged([None, *INSULTS])).max() < 0.3


def test_label_sample_is_capped_per_class_and_weighted(spark):
    rows = [(n, int(n < 3)) for n in range(30)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (99, 1),
        (None, 1),
    ]
    docs = spark.range(23).toDF("doc_id")
    labels = spark.createDataFrame(rows, LABELS_SCHEMA)
    sample = sample_labels(docs, labels, "toxic", per_class=5).collect()
    assert sorted(row for row in sample if row.label) == [(0, 1, 1.0), (2, 1, 1.0)]
    assert [row.weight for row in sample if not row.label] == [4.0] * 5


def test_held_out_accuracy_on_sample_documents(spark, large_dir):
    rows = {row.doc_id: row for row in toxicity_scores(spark, large_dir).collect()}
    assert len(rows) == len(read_table_columns(large_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows.items()
    )
    labels = read_table_columns(large_dir, "labels", "doc_id", "toxic")
    y_true, y_pred = np.array(
        [(y, rows[doc_id].predicted) for doc_id, y in labels if rows[doc_id].held_out]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.9
    assert y_pred[y_true == 0].mean() <= 0.01
