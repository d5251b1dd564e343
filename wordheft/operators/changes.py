"""Change data capture for documents: ``put`` upserts a document and ``delete`` removes it.

For each ``doc_id``, the change with the latest ``changed_at`` wins, with ties broken by the
highest ``change_id``. Late and duplicate deliveries are therefore safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from wordheft.operators.joins import size_aware_join, union_by_name
from wordheft.operators.ordering import first_row

PUT, DELETE = "put", "delete"


def change_version() -> Column:
    """Return the sort key that orders the changes to a document."""
    return struct("changed_at", "change_id")


def _is_valid_change_kind() -> Column:
    return coalesce(col("change_kind").isin(PUT, DELETE), lit(False))


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes whose kind is neither ``put`` nor ``delete``."""
    return changes.where(~_is_valid_change_kind()).distinct()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each document."""
    return first_row(
        changes.where(_is_valid_change_kind()), ["doc_id"], [change_version().desc()]
    )


def get_upserted_documents(latest_changes: DataFrame) -> DataFrame:
    """Return the documents that ``latest_changes`` inserts or replaces."""
    return latest_changes.where(col("change_kind") == PUT).select(
        "doc_id", "corpus", "text"
    )


def apply_changes(docs: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``latest_changes`` to ``docs``."""
    unchanged = size_aware_join(
        docs, latest_changes.select("doc_id"), ["doc_id"], "left_anti"
    )
    return union_by_name(
        unchanged, get_upserted_documents(latest_changes).select(*docs.columns)
    )
