"""Reconciliation of two result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from wordheft.operators.joins import union_by_name


def diff_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    side_labels: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the distinct keys present in only one table, with that table's label as ``side``."""
    tagged_df = union_by_name(
        left.select(*keys, lit(True).alias("on_left")),
        right.select(*keys, lit(False).alias("on_left")),
    )
    side = when(bool_and("on_left"), side_labels[0]).when(
        ~bool_or("on_left"), side_labels[1]
    )
    return tagged_df.groupBy(*keys).agg(side.alias("side")).dropna(subset="side")


def diff_results(
    actual: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    value_col: str = "score",
    tolerance: float = 1e-12,
) -> DataFrame:
    """Return the keys on which two tables differ, with ``actual``, ``expected`` and ``status``.

    Each table must have one non-null value per key. The status is ``missing`` if only ``expected``
    has the key, ``extra`` if only ``actual`` has it, and ``changed`` if the values differ by more
    than ``tolerance``.
    """
    joined_df = actual.select(*keys, col(value_col).alias("actual")).join(
        expected.select(*keys, col(value_col).alias("expected")), list(keys), "full"
    )
    status = (
        when(col("actual").isNull(), "missing")
        .when(col("expected").isNull(), "extra")
        .when(F.abs(col("actual") - col("expected")) > tolerance, "changed")
    )
    return joined_df.withColumn("status", status).dropna(subset="status")
