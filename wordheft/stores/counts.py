"""Incrementally maintained word counts for a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wordheft.operators.changes import (
    PUT,
    get_latest_changes,
    get_upserted_documents,
    change_version,
)
from wordheft.operators.counting import count_words
from wordheft.operators.joins import size_aware_join, union_by_name
from wordheft.operators.merging import make_upsert_merge
from wordheft.sources.revisions import Merge, RevisedTables
from wordheft.sources.scratch import Snapshot, snapshot


class CountStore:
    """Word counts stored at ``path``. An update rewrites only the changed documents' rows.

    The store tracks the latest change to every document, including deleted ones. Changes may
    therefore be out of order or duplicated, and a stale put never restores a deleted document.
    Subclasses add tables that are derived from the counts and updated in the same commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tables = RevisedTables(spark, path, self._merges())

    def counts(self) -> DataFrame:
        """Return ``doc_id``, ``corpus``, ``word`` and ``word_count`` for the current documents."""
        return self._tables.read("counts")

    def initialize(self, docs: DataFrame) -> None:
        """Load the initial documents, unless the store is already initialized."""
        if self._tables.next_revision() == 0:
            self._tables.commit(
                **self._initial_rows(docs.select("doc_id", "corpus", "text"))
            )

    def apply(self, changes: DataFrame) -> int:
        """Merge changes in one commit, and return the number of affected documents."""
        latest_changes = snapshot(get_latest_changes(changes))
        stored_versions = self._stored_rows("documents", latest_changes).select(
            "doc_id", change_version().alias("known")
        )
        is_newer = col("known").isNull() | (change_version() > col("known"))
        new_changes = snapshot(
            latest_changes.frame.join(stored_versions, "doc_id", "left")
            .where(is_newer)
            .drop("known")
        )
        if new_changes.rows:
            self._tables.commit(**self._changed_rows(new_changes))
        return new_changes.rows

    def _merges(self) -> dict[str, Merge]:
        return {
            "documents": make_upsert_merge(["doc_id"]),
            "counts": make_upsert_merge(["doc_id"], tombstone=col("word").isNull()),
        }

    def _initial_rows(self, docs: DataFrame) -> dict[str, DataFrame]:
        # Null version fields sort first, so any change supersedes the initial load.
        documents = docs.select(
            "doc_id",
            "corpus",
            lit(PUT).alias("change_kind"),
            lit(None).cast("timestamp").alias("changed_at"),
            lit(None).cast("bigint").alias("change_id"),
        )
        return {"documents": documents, "counts": self._count(docs)}

    def _changed_rows(self, changes: Snapshot) -> dict[str, DataFrame]:
        counts = self._count(get_upserted_documents(changes.frame))
        tombstones = changes.frame.select("doc_id")
        return {
            "documents": changes.frame.drop("text"),
            "counts": union_by_name(counts, tombstones),
        }

    def _stored_rows(self, table_name: str, changes: Snapshot) -> DataFrame:
        """Return a table's existing rows for the changed documents."""
        changed_ids = changes.select("doc_id")
        return size_aware_join(
            self._tables.read(table_name), changed_ids, ["doc_id"], "left_semi"
        )

    def _word_moves(self, changes: Snapshot, *keys: str) -> DataFrame:
        """Return the non-zero document frequency delta per key, as ``change``."""
        new_counts = self._count(get_upserted_documents(changes.frame))
        return compute_net_change(
            new_counts, self._stored_rows("counts", changes), *keys
        )

    @staticmethod
    def _count(docs: DataFrame) -> DataFrame:
        return count_words(docs).drop("doc_size")


def compute_net_change(
    added_df: DataFrame, removed_df: DataFrame, *keys: str
) -> DataFrame:
    """Count added minus removed rows per key, as ``change``, omitting keys that net to zero."""
    deltas = union_by_name(
        added_df.select(*keys, lit(1).alias("change")),
        removed_df.select(*keys, lit(-1).alias("change")),
    )
    return (
        deltas.groupBy(*keys)
        .agg(F.sum("change").alias("change"))
        .where(col("change") != 0)
    )
