"""Equi-joins that handle data skew, where one join key accounts for a large share of the rows.

Text is inherently skewed: a few words occur in most documents, and one corpus or file may be far
larger than the rest. Every join on such a key goes through :func:`skew_aware_join`.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from wordheft.session import ensure_safe_unions
from wordheft.settings import broadcast_bytes, rows_per_task, shuffle_partitions
from wordheft.sources.scratch import Snapshot, snapshot, total_bytes

# Floating-point sums can change when a task is retried, so they must not be used to derive a salt.
_STABLE_TYPES = (IntegralType, StringType, DateType, TimestampType)
# Enough to balance the shuffle partitions; more salts would only replicate more rows.
_SALTS_PER_PARTITION = 8


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame | Snapshot,
    on: Sequence[str],
    how: str = "inner",
    load: str | None = None,
    load_is_guess: bool = False,
) -> DataFrame:
    """Join the large side ``rows`` with ``table``. Null keys match, as they do in ``groupBy``.

    ``table`` is materialized first, and its measured size determines the join strategy:

    * If it fits the broadcast limit, it is broadcast and ``rows`` is not shuffled.
    * Otherwise, if ``load`` names a column of ``table`` with each key's row count, the hottest
      keys that fit are broadcast and only the rows of the long tail are shuffled.
    * Otherwise the keys are counted, and each hot key is salted across as many tasks as it needs.
      The long tail is also salted if its load requires it or if ``load_is_guess`` is set. Set that
      flag as well when a hot key may be missing from ``table``.

    All rows with the same key must have the same load. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    table = snapshot(table)
    if fits_broadcast(table):
        return _null_safe_join(rows, broadcast(table.frame), on, how)
    if load is None:
        return salted_join(rows, table.frame, on, how)

    is_hot_key, max_tail_load = _select_broadcastable_hot_keys(
        table.frame, load, copies=2
    )
    hot_table = table.frame.where(is_hot_key)
    tail_table = table.frame.where(~is_hot_key)
    tail_rows = _null_safe_join(rows, broadcast(hot_table.select(*on)), on, "left_anti")
    tail_may_be_skewed = load_is_guess or max_tail_load > rows_per_task(
        rows.sparkSession
    )
    joined_tail = (salted_join if tail_may_be_skewed else _null_safe_join)(
        tail_rows, tail_table, on, how
    )
    if how == "left_anti":
        return joined_tail
    joined_hot = _null_safe_join(
        rows, broadcast(hot_table), on, "inner" if how == "left" else how
    )
    return union_by_name(joined_hot, joined_tail)


def size_aware_join(
    rows: DataFrame, table: DataFrame | Snapshot, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`skew_aware_join`, for keys that cannot be skewed, such as a unique id."""
    table = snapshot(table)
    return _null_safe_join(
        rows, broadcast(table.frame) if fits_broadcast(table) else table.frame, on, how
    )


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls.

    Every union in the library goes through here, so ``session.ensure_safe_unions`` always applies.
    """
    ensure_safe_unions(tables[0].sparkSession)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def fits_broadcast(table: Snapshot) -> bool:
    """Return whether the table's measured size is within the broadcast limit."""
    return table.size_bytes <= broadcast_bytes(table.frame.sparkSession)


def _null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in on}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks. Both sides are read twice."""
    hot_keys = _find_hot_keys(rows, table, on)
    if hot_keys.rows == 0:
        return _null_safe_join(rows, table, on, how)
    salt_counts = broadcast(
        hot_keys.frame.where(
            _select_broadcastable_hot_keys(hot_keys.frame, "_salts")[0]
        )
    )
    num_salts = coalesce("_salts", lit(1))
    stable_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, _STABLE_TYPES)
    ]
    row_salt = pmod(xxhash64(*on, *stable_cols), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_rows = (
        _null_safe_join(rows, salt_counts, on, "left")
        .withColumn("_salt", row_salt)
        .drop("_salts")
    )
    replicated_table = (
        _null_safe_join(table, salt_counts, on, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return _null_safe_join(salted_rows, replicated_table, [*on, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> Snapshot:
    """Find keys whose join output is too large for one task, and how many salts each needs."""
    tagged_keys = union_by_name(
        rows.select(*on, lit(True).alias("_is_row")),
        table.select(*on, lit(False).alias("_is_row")),
    )
    left_count = count_if("_is_row")
    right_count = count_if(~col("_is_row"))
    num_tasks = ceil(
        left_count / rows_per_task(rows.sparkSession) * greatest(right_count, lit(1))
    )
    max_salts = lit(_SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession))
    salt_counts = tagged_keys.groupBy(*on).agg(
        least(num_tasks, left_count, max_salts).alias("_salts")
    )
    return snapshot(salt_counts.where(col("_salts") > 1))


def _select_broadcastable_hot_keys(
    table: DataFrame, load: str, copies: int = 1
) -> tuple[Column, int]:
    """Return a filter for the highest-``load`` rows that fit a broadcast, and a bound on the rest.

    The bound is the highest load an excluded row can have. The cutoff comes from a histogram of
    size in bytes by the bit length of the load, which has at most 64 rows. All ``copies`` share the
    limit: rows broadcast once for a join and once for an anti join are held in memory twice.
    """
    bit_length = length(F.bin(coalesce(load, lit(0))))
    histogram = table.groupBy(bit_length).agg(total_bytes(table)).collect()
    remaining_bytes = broadcast_bytes(table.sparkSession)
    for bits, size_bytes in sorted(histogram, reverse=True):
        remaining_bytes -= copies * size_bytes
        if remaining_bytes < 0:
            return bit_length > bits, 2**bits - 1
    return lit(True), 0
