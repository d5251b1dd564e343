"""Tuning parameters, read from the Spark session so that they can be set with ``--conf``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.wordheft.broadcastBytes"
ROWS_PER_TASK = "spark.wordheft.rowsPerTask"
SPLIT_BYTES = "spark.wordheft.splitBytes"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, as a table's measured, uncompressed size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed join key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "2000000"))


def split_bytes(spark: SparkSession) -> int:
    """Return the target maximum input split size for text files, in bytes."""
    return int(spark.conf.get(SPLIT_BYTES, str(128 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
