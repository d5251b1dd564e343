"""Merge strategies for ``sources.revisions`` that apply later revisions to a stored table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordheft.operators.joins import skew_aware_join, union_by_name
from wordheft.sources.revisions import Merge
from wordheft.sources.scratch import snapshot


def make_upsert_merge(keys: Sequence[str], tombstone: Column | None = None) -> Merge:
    """Create an upsert merge, where the rows of a key's latest revision replace all earlier ones.

    A row matching ``tombstone`` deletes the earlier rows and is not inserted. As long as the
    changes are small, the base table is filtered without a shuffle.
    """

    def merge(table: DataFrame, changes: DataFrame) -> DataFrame:
        latest_revisions = snapshot(
            changes.groupBy(*keys).agg(F.max("revision").alias("revision"))
        )
        unchanged_rows = skew_aware_join(
            table, latest_revisions.select(*keys), keys, "left_anti"
        )
        latest_rows = skew_aware_join(
            changes, latest_revisions, [*keys, "revision"], "left_semi"
        ).drop("revision")
        return union_by_name(
            unchanged_rows,
            latest_rows if tombstone is None else latest_rows.where(~tombstone),
        )

    return merge


def make_aggregate_merge(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> Merge:
    """Create a merge that combines partial aggregates per key, using one function per column."""

    def merge(table: DataFrame, changes: DataFrame) -> DataFrame:
        partials = union_by_name(table, changes.drop("revision"))
        return partials.groupBy(*keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
        )

    return merge
