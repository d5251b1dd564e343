"""Rankings and running totals that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from wordheft.operators.joins import skew_aware_join
from wordheft.settings import shuffle_partitions
from wordheft.sources.scratch import snapshot


def top_k(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank as ``rank_no``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark limits each
    group to ``k`` rows per input partition before the shuffle, so skewed groups stay cheap.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).where(col("rank_no") <= k)


def first_row(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(rows, by, order_by, 1).drop("rank_no")


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column
) -> DataFrame:
    """Add a per-group cumulative sum column for each named amount, including the current row.

    ``order_by`` must have no ties within a group. Rows are range-partitioned and summed within
    each range; only the range totals, at most one per shuffle partition, go to a single task.
    An amount of ``lit(1)`` yields 1-based row numbers.
    """
    partitioned = rows.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = snapshot(partitioned).frame
    range_keys = [*by, "_range"]

    range_totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = range_totals.withColumns(
        {name: F.sum(name).over(preceding_ranges) for name in amounts}
    )
    offsets = offsets.dropna(how="all", subset=list(amounts))

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: coalesce(name, lit(0)) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        skew_aware_join(partitioned, offsets, range_keys, "left")
        .repartitionById(shuffle_partitions(rows.sparkSession), "_range")
        .withColumns(running_totals)
        .drop("_range")
    )
