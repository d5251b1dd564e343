"""Check the cosine join, graph algorithms and dense vectors against brute-force results."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.awkward_tables import make_corpus_rows, write_tables
from tests.brute_force import build_normalized_matrix
from wordheft import settings
from wordheft.operators.graphs import connected_components, assign_leaders
from wordheft.plans import vectors
from wordheft.sources.tables import read_table


@pytest.fixture(scope="module")
def sample_cosines(small_dir):
    ids, matrix = build_normalized_matrix(small_dir)
    return ids, matrix @ matrix.T


def make_near_duplicates(
    num_duplicates: int, num_unrelated: int, changes: int = 2
) -> list[str]:
    """Generate unrelated texts plus near-duplicates that each have ``changes`` words replaced."""
    rng = random.Random(num_duplicates)
    texts = [
        " ".join(f"w{rng.randrange(4000)}" for _ in range(8))
        for _ in range(num_unrelated)
    ]
    for _ in range(num_duplicates):
        core_word_ids = rng.sample(range(60), 60 - changes)
        replacements = [f"w{rng.randrange(4000)}" for _ in range(changes)]
        texts.append(
            " ".join([f"core{changes}-{n}" for n in core_word_ids] + replacements)
        )
    return texts


@pytest.fixture(scope="module")
def families_dir(tmp_path_factory) -> str:
    """Tight and loose near-duplicate clusters in three corpora, plus pairs just over cosine 0.3."""
    texts = make_near_duplicates(150, 300) + make_near_duplicates(160, 320, changes=7)
    for pair in range(20):
        shared = [f"shared{pair}-{n}" for n in range(40)]
        texts += [
            " ".join(shared + [f"own{pair}-{n}-{i}" for i in range(n)])
            for n in (66, 70)
        ]
    rows = [
        (row[0], "aabbbbc"[row[0] % 7], *row[2:]) for row in make_corpus_rows(texts)
    ]
    return write_tables(tmp_path_factory.mktemp("families"), corpus_docs=rows)


def make_bridged_templates() -> list[str]:
    """Generate near-duplicates of two disjoint templates, plus a few texts that combine both."""
    short = [f"short{n}" for n in range(12)]
    long = [f"long{n}" for n in range(16)]
    bridges = [short + long[:start] + long[start + 4 :] for start in range(0, 16, 4)]
    long_variants = random.Random(0).sample(list(combinations(long, 14)), 100)
    return list(map(" ".join, [*combinations(short, 9), *long_variants, *bridges]))


@pytest.mark.parametrize(
    "rows_per_task", [100, 10**6], ids=["in_passes", "in_one_task"]
)
def test_connected_components_of_long_chain_star_and_pair(spark, rows_per_task):
    nodes = random.Random(2).sample(range(-(10**6), 10**6), 402)
    chain = nodes[:300]
    star = nodes[300:400]
    pair = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    with settings.preferring(spark, {settings.ROWS_PER_TASK: str(rows_per_task)}):
        rows = connected_components(
            spark.createDataFrame(edges, "x long, y long")
        ).collect()
    components = {row.component: [] for row in rows}
    for row in rows:
        components[row.component].append(row.node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, pair])
    )


def test_leaders_are_independent_and_cover_all_followers(spark):
    rng = random.Random(4)
    edges = {tuple(sorted(rng.sample(range(150), 2))) for _ in range(400)}
    assignments = assign_leaders(
        spark.createDataFrame(list(edges), "x long, y long")
    ).collect()
    followers = {row.y for row in assignments}
    assert all(
        tuple(sorted(row)) in edges and row.x not in followers for row in assignments
    )
    assert all(x in followers or y in followers for x, y in edges)


def test_compact_vectors_preserve_cosine_similarity(spark, small_dir, sample_cosines):
    ids, cosines = sample_cosines
    rows = sorted(vectors.compact_vectors(spark, small_dir).collect())
    dense = np.array([row.coordinates for row in rows])
    assert [row.doc_id for row in rows] == ids
    assert dense.shape[1] == 256
    np.testing.assert_allclose(np.linalg.norm(dense, axis=1), 1)
    is_close = abs(dense @ dense.T - cosines) <= 0.2
    assert is_close.mean() >= 0.95
    assert is_close[np.triu(cosines, 1) >= 0.3].mean() >= 0.95


def test_compact_vectors_match_across_identical_texts_and_reruns(spark, awkward_dir):
    first, second = (
        dict(vectors.compact_vectors(spark, awkward_dir).collect()) for _ in range(2)
    )
    assert first == second
    vector_by_text = {}
    for row in read_table(spark, awkward_dir, "corpus_docs").collect():
        assert vector_by_text.setdefault(row.text, first.get(row.doc_id)) == first.get(
            row.doc_id
        )


def test_stored_sparse_vectors_match_returned_weights(spark, awkward_dir, tmp_path):
    entries = vectors.document_vectors(spark, awkward_dir, str(tmp_path)).collect()
    vocabulary = dict(
        spark.read.parquet(f"{tmp_path}/vocabulary").select("word_no", "word").collect()
    )
    stored = [
        (row.doc_id, word_no, vocabulary[word_no], weight)
        for row in sorted(spark.read.parquet(f"{tmp_path}/vectors").collect())
        for word_no, weight in zip(row.indices, row["values"], strict=True)
    ]
    assert stored == sorted(entries)
