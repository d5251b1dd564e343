"""Rounded comparisons that keep rankings independent of floating-point summation order."""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint

SCORE_DECIMALS = 12
COSINE_DECIMALS = 9


def to_fixed_point(value: Column, decimals: int) -> Column:
    """Scale a value by ``10**decimals`` and round it to the nearest integer.

    Sorts like ``round`` but avoids its per-row decimal conversion. The result is a double because
    scaled sums over entire clusters can overflow a 64-bit integer.
    """
    return rint(value * 10.0**decimals)


def desc_rounded(column: str, decimals: int = SCORE_DECIMALS) -> Column:
    """Return a descending sort expression on the rounded value."""
    return to_fixed_point(col(column), decimals).desc()


def meets_threshold(
    column: str, threshold: float, decimals: int = SCORE_DECIMALS
) -> Column:
    """Check whether the rounded value is at least ``threshold``."""
    return to_fixed_point(col(column), decimals) >= float(
        round(threshold * 10.0**decimals)
    )
