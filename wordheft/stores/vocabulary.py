"""Incrementally maintained document frequencies for a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from wordheft.operators.changes import PUT, get_upserted_documents
from wordheft.operators.counting import (
    count_documents,
    explode_distinct_words,
    compute_doc_frequencies,
)
from wordheft.operators.joins import skew_aware_join, union_by_name
from wordheft.operators.merging import make_upsert_merge
from wordheft.sources.revisions import Merge
from wordheft.sources.scratch import Snapshot, snapshot
from wordheft.stores.counts import CountStore, compute_net_change


class VocabularyStore(CountStore):
    """Word counts plus each corpus's vocabulary and document count.

    Only changed documents are tokenized, and only words whose frequency changes are written.
    """

    def vocabulary(self) -> DataFrame:
        """Return ``corpus``, ``word`` and ``doc_freq`` for words in at least one document."""
        return self._tables.read("vocabulary")

    def sizes(self) -> DataFrame:
        """Return ``corpus`` and ``num_docs`` for each non-empty corpus."""
        return self._tables.read("sizes")

    def moved_words(self) -> DataFrame:
        """Return words whose current ``new_doc_freq`` differs from the initial ``old_doc_freq``."""
        doc_freq = col("doc_freq")
        revision = col("revision")
        history = self._tables.history("vocabulary")
        updated_keys = history.where(revision > 0).select("corpus", "word")
        return (
            skew_aware_join(history, updated_keys, ["corpus", "word"], "left_semi")
            .groupBy("corpus", "word")
            .agg(
                F.sum(when(revision == 0, doc_freq).otherwise(0)).alias("old_doc_freq"),
                max_by(doc_freq, revision).alias("new_doc_freq"),
            )
            .where(col("old_doc_freq") != col("new_doc_freq"))
        )

    def _merges(self) -> dict[str, Merge]:
        return super()._merges() | {
            "vocabulary": make_upsert_merge(
                ["corpus", "word"], tombstone=col("doc_freq") == 0
            ),
            "sizes": make_upsert_merge(["corpus"], tombstone=col("num_docs") == 0),
        }

    def _initial_rows(self, docs: DataFrame) -> dict[str, DataFrame]:
        return super()._initial_rows(docs) | {
            "vocabulary": compute_doc_frequencies(
                explode_distinct_words(docs), ["corpus"]
            ),
            "sizes": count_documents(docs, ["corpus"]),
        }

    def _changed_rows(self, changes: Snapshot) -> dict[str, DataFrame]:
        superseded_docs = self._stored_rows("documents", changes).where(
            col("change_kind") == PUT
        )
        corpus_deltas = compute_net_change(
            get_upserted_documents(changes.frame), superseded_docs, "corpus"
        )
        word_deltas = self._word_moves(changes, "corpus", "word")
        return super()._changed_rows(changes) | {
            "vocabulary": _build_upserts(self.vocabulary(), word_deltas, "doc_freq"),
            "sizes": _build_upserts(self.sizes(), corpus_deltas, "num_docs"),
        }


def _build_upserts(
    stored_df: DataFrame, deltas: DataFrame, count_col: str
) -> DataFrame:
    """Add the deltas to the stored counts and return the new count for each changed key."""
    keys = [name for name in stored_df.columns if name != count_col]
    delta_snapshot = snapshot(deltas)
    old_counts = skew_aware_join(stored_df, delta_snapshot, keys, "left_semi")
    combined_df = union_by_name(
        old_counts, delta_snapshot.frame.withColumnRenamed("change", count_col)
    )
    return combined_df.groupBy(*keys).agg(F.sum(count_col).alias(count_col))
