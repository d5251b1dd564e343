"""Themes of a corpus: flat clusters, and a tree of ever narrower ones."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)

from wordheft.models.kmeans import SphericalKMeans
from wordheft.operators.joins import skew_aware_join, size_aware_join, union_by_name
from wordheft.operators.keywords import top_words
from wordheft.operators.piles import PARTITION_ID_COL
from wordheft.operators.vectors import (
    group_duplicate_vectors,
    build_term_vectors,
    build_term_vocabulary,
    deduplicate_vectors,
)
from wordheft.settings import rows_per_task, shuffle_partitions
from wordheft.sources.scratch import Snapshot, snapshot

ROOT_THEME = "0"

# Fewer entries than these are not worth a task.
_MIN_ENTRIES = 50_000


@dataclass(frozen=True)
class Clustering:
    """``assignments`` of documents, ``centres`` by word, and a ``summary`` of each cluster."""

    assignments: DataFrame
    centres: DataFrame
    summary: DataFrame


@dataclass(frozen=True)
class ThemeTree:
    """The ``themes`` with their parents and names, and the ``placements`` of documents in them."""

    themes: DataFrame
    placements: DataFrame


class _DistinctVectors:
    """One vector for each group of equal documents, which therefore always stay together."""

    def __init__(self, docs: DataFrame):
        self.vocabulary = build_term_vocabulary(docs)
        vectors = snapshot(
            build_term_vectors(docs, self.vocabulary).drop("doc_freq", PARTITION_ID_COL)
        )
        members = group_duplicate_vectors(vectors.frame)
        self._members = members.frame.select("doc_id", "vector_id")
        self.entries = replace(
            vectors, frame=deduplicate_vectors(vectors.frame, members)
        )
        self.docs = members.frame.where("doc_id = vector_id").select("doc_id", "twins")
        needed = math.ceil(
            vectors.rows / max(rows_per_task(docs.sparkSession), _MIN_ENTRIES)
        )
        self._tasks = max(needed, shuffle_partitions(docs.sparkSession))

    def for_all_twins(self, placed: DataFrame) -> DataFrame:
        """Give every document the row of the vector that stands for it."""
        by_vector = placed.withColumnRenamed("doc_id", "vector_id")
        spread = skew_aware_join(self._members, by_vector, ["vector_id"], load="twins")
        return spread.drop("vector_id", "twins")

    def centres(self, placed: Snapshot, group: str) -> DataFrame:
        """The summed ``weight`` of each group and ``term``, dealt by term for all later steps."""
        members = placed.select("doc_id", "twins", group)
        entries = size_aware_join(self.entries.frame, members, ["doc_id"])
        total = F.sum(col("weight") * col("twins"))
        sums = entries.groupBy(group, "term").agg(total.alias("weight"))
        return sums.repartition(self._tasks, "term")

    def with_words(self, terms: DataFrame) -> DataFrame:
        """Replace ``term`` with its ``word`` and add the word's ``icf``."""
        words = self.vocabulary.frame.select("term", "word", "icf").repartition(
            self._tasks, "term"
        )
        return terms.join(words.hint("shuffle_hash"), "term").drop("term")


def cluster_documents(docs: DataFrame, k: int, words: int = 10) -> Clustering:
    """Divide the documents that have a positive score into ``k`` clusters."""
    vectors = _DistinctVectors(docs)
    placed = snapshot(SphericalKMeans(k).fit(vectors.entries, vectors.docs))
    centres = snapshot(
        vectors.with_words(vectors.centres(placed, "cluster_no")).drop("icf")
    ).frame
    sizes = placed.frame.groupBy("cluster_no").agg(F.sum("twins").alias("size"))
    summary = sizes.join(
        collect_top_words(centres, ["cluster_no"], words), "cluster_no"
    )
    return Clustering(vectors.for_all_twins(placed.frame), centres, summary)


def build_theme_tree(
    docs: DataFrame,
    branches: int = 4,
    depth: int = 3,
    min_split: int = 16,
    words: int = 5,
) -> ThemeTree:
    """Split the corpus into ``branches`` themes, then each of those, down to ``depth`` levels.

    All themes of a level are split in the same jobs, until their documents have settled. One with
    fewer than ``min_split`` different documents stays a leaf. A theme's id is its path, such as
    "0.2.1", and a document is placed in every theme on its path; one without a positive score
    only in the root.
    """
    vectors = _DistinctVectors(docs)
    current = vectors.docs.withColumn("theme_id", lit(ROOT_THEME))
    leaves = []
    for level in range(depth):
        large = snapshot(
            current.groupBy("theme_id").count().where(col("count") >= min_split)
        )
        if large.rows == 0:
            break
        leaves.append(
            skew_aware_join(current, large, ["theme_id"], "left_anti", load="count")
        )
        parents = skew_aware_join(
            current, large, ["theme_id"], "left_semi", load="count"
        )
        splitter = SphericalKMeans(branches, free_steps=5, seed=level)
        children = splitter.fit(vectors.entries, parents, ["theme_id"])
        child_id = concat_ws(".", "theme_id", "cluster_no").alias("theme_id")
        current = snapshot(children.select("doc_id", "twins", child_id)).frame
    placed = snapshot(union_by_name(current, *leaves))

    in_leaves = docs.select("doc_id").join(
        vectors.for_all_twins(placed.frame), "doc_id", "left"
    )
    placements = snapshot(
        _explode_ancestors(in_leaves.fillna(ROOT_THEME, "theme_id"))
    ).frame
    sizes = placements.groupBy("theme_id").agg(count("*").alias("theme_size"))
    centres = _explode_ancestors(vectors.centres(placed, "theme_id"))
    centres = centres.groupBy("theme_id", "term").agg(F.sum("weight").alias("weight"))
    # Words that are everywhere add up in every centre; their low rarity keeps them out of names.
    telling = vectors.with_words(centres).withColumn(
        "weight", col("weight") * col("icf") ** 2
    )
    themes = sizes.join(
        collect_top_words(telling, ["theme_id"], words), "theme_id", "left"
    ).select(
        "theme_id",
        when(_theme_depth() > 0, regexp_replace("theme_id", r"\.[0-9]+$", "")).alias(
            "parent_id"
        ),
        _theme_depth().alias("depth"),
        "theme_size",
        concat_ws(" ", "top_words").alias("theme_name"),
    )
    return ThemeTree(themes, placements)


def collect_top_words(weights: DataFrame, by: Sequence[str], length: int) -> DataFrame:
    """Each group's words of highest ``weight``, in order, as the array ``top_words``."""
    ranked = sort_array(collect_list(struct("rank_no", "word")))["word"]
    return (
        top_words(weights, by, length, "weight")
        .groupBy(*by)
        .agg(ranked.alias("top_words"))
    )


def _explode_ancestors(rows: DataFrame) -> DataFrame:
    """Repeat each row for every theme on the path to its ``theme_id``."""
    levels = rows.withColumn("level", explode(sequence(lit(0), _theme_depth())))
    ancestor = expr("substring_index(theme_id, '.', level + 1)")
    return levels.withColumn("theme_id", ancestor).drop("level")


def _theme_depth() -> Column:
    return F.length("theme_id") - F.length(F.replace("theme_id", lit(".")))
