"""An incrementally maintained inverted index for a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wordheft.operators.counting import explode_distinct_words
from wordheft.operators.merging import make_upsert_merge
from wordheft.sources.revisions import Merge
from wordheft.sources.scratch import Snapshot
from wordheft.stores.counts import CountStore


class IndexStore(CountStore):
    """Word counts plus an inverted index with one row per (word, document) posting.

    Updates add and remove individual postings, so they never rewrite a common word's whole
    posting list. Files are sorted by word to enable data skipping on lookups.
    """

    def entries(self) -> DataFrame:
        """Return ``word`` and ``doc_id`` for every current posting."""
        return self._tables.read("index").drop("is_held")

    def _merges(self) -> dict[str, Merge]:
        index_merge = make_upsert_merge(["word", "doc_id"], tombstone=~col("is_held"))
        return super()._merges() | {"index": index_merge}

    def _initial_rows(self, docs: DataFrame) -> dict[str, DataFrame]:
        postings = explode_distinct_words(docs).select(
            "word", "doc_id", lit(True).alias("is_held")
        )
        return super()._initial_rows(docs) | {
            "index": postings.sortWithinPartitions("word")
        }

    def _changed_rows(self, changes: Snapshot) -> dict[str, DataFrame]:
        deltas = self._word_moves(changes, "word", "doc_id")
        postings = deltas.select("word", "doc_id", (col("change") > 0).alias("is_held"))
        return super()._changed_rows(changes) | {
            "index": postings.sortWithinPartitions("word")
        }
