"""Test that sketch- and sample-based estimates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, sequence

from tests.brute_force import read_rows, words_of
from tests.sql_check import run_sql
from wordheft.operators import estimates as operators
from wordheft.plans import estimates, sql
from wordheft.sources.tables import read_table


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_vocabulary_sizes(spark, data_dir):
    vocabularies = defaultdict(set)
    for line in read_rows(data_dir, "corpus_lines"):
        for scope in (("corpus", line["corpus"]), ("all", "")):
            vocabularies[scope].update(words_of(line["text"]))
    rows = estimates.approx_vocabulary_sizes(spark, data_dir).collect()
    actual = {(row.scope, row.corpus): row.vocabulary for row in rows}
    assert actual == pytest.approx(
        {scope: len(words) for scope, words in vocabularies.items()}, rel=0.05
    )


def test_sketches_are_bounded_and_invariant_to_duplicates_order_and_merging(spark):
    def build_sketches(start: int, end: int, num_partitions: int):
        ids_df = spark.range(start, end, numPartitions=num_partitions)
        texts_df = ids_df.select(
            lit("c").alias("corpus"), ids_df.id.cast("string").alias("text")
        )
        return operators.build_vocabulary_sketches(texts_df)

    full_df = build_sketches(0, 200_000, 1)
    overlapping_df = build_sketches(90_000, 200_000, 5).union(
        build_sketches(0, 150_000, 3)
    )
    full_estimates = sorted(operators.estimate_vocabulary_sizes(full_df).collect())
    assert full_estimates == sorted(
        operators.estimate_vocabulary_sizes(overlapping_df).collect()
    )
    assert full_estimates[0].vocabulary == pytest.approx(200_000, rel=0.05)
    assert len(full_df.first().sketch) < 132_000


def test_approx_doc_frequencies(spark, data_dir):
    lines = read_rows(data_dir, "corpus_lines")
    doc_words = {
        (r["corpus"], r["file_name"], word)
        for r in lines
        for word in words_of(r["text"])
    }
    num_docs = len({(line["corpus"], line["file_name"]) for line in lines})
    rows = estimates.approx_doc_frequencies(spark, data_dir).collect()
    assert {row.word: row.doc_freq for row in rows} == Counter(
        word for *_, word in doc_words
    )
    for row in rows:
        assert row.num_docs == num_docs
        assert math.isclose(row.icf, math.log10((num_docs + 1) / (row.doc_freq + 1)))


def test_doc_frequencies_above_sketch_capacity(spark):
    words = F.filter(sequence(lit(1), lit(20)), lambda n: col("id") % n == 0)
    lines_df = spark.range(1, 60_001).select("id", array_join(words, " ").alias("text"))

    def collect_estimates(df):
        doc_freq_df = operators.estimate_doc_frequencies(df, ["id"])
        return {int(row.word): row.doc_freq for row in doc_freq_df.collect()}

    actual = collect_estimates(lines_df)
    assert actual == pytest.approx({n: 60_000 // n for n in range(1, 21)}, rel=0.1)
    assert actual[1] <= 60_000
    assert actual == collect_estimates(lines_df.union(lines_df).coalesce(1))


def test_approx_score_quantiles(spark, data_dir):
    scores_subquery = sql.scores_sql("corpus_docs", "corpus, doc_id", by="corpus")
    query = f"SELECT corpus, list(score ORDER BY score) FROM {scores_subquery} GROUP BY corpus"
    scores = dict(zip(*run_sql(query, data_dir).to_pydict().values()))
    rows = sorted(estimates.approx_score_quantiles(spark, data_dir).collect())
    percentiles = (10, 25, 50, 75, 90, 99)
    assert [row[:2] for row in rows] == [
        (corpus, pct) for corpus in sorted(scores) for pct in percentiles
    ]
    for row in rows:
        sorted_scores = scores[row.corpus]
        min_rank = bisect_left(sorted_scores, row.score - 1e-15) + 1
        max_rank = bisect_right(sorted_scores, row.score + 1e-15)
        tolerance = 0.005 * row.pairs + 1
        assert row.pairs == len(sorted_scores)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= row.pairs * row.pct / 100 <= max_rank + tolerance


def test_sampled_rarity_matches_deterministic_sample_and_approximates_full_table(
    spark, data_dir
):
    docs = read_table(spark, data_dir, "documents")
    sample = operators.sample_documents(docs.repartition(3), 0.1).collect()
    texts = [row["text"] for row in read_rows(data_dir, "documents")]
    assert abs(len(sample) - len(texts) / 10) <= 1.5 * math.sqrt(len(texts))

    rows = {
        row.word: row for row in estimates.sampled_rarity(spark, data_dir).collect()
    }
    sample_doc_freq = Counter(
        word for row in sample for word in set(words_of(row.text))
    )
    assert {word: row.sample_freq for word, row in rows.items()} == sample_doc_freq
    assert {row.sample_docs for row in rows.values()} == {len(sample)}
    full_doc_freq = Counter(word for text in texts for word in set(words_of(text)))
    errors = [
        abs(rows[word].icf - math.log10((len(texts) + 1) / (doc_freq + 1)))
        for word, doc_freq in full_doc_freq.items()
        if doc_freq >= 300
    ]
    assert sum(error > 0.25 for error in errors) <= 0.05 * len(errors)
