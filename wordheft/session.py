"""Recommended Spark session defaults for these jobs. The library works with any session."""

import logging

from pyspark.sql import SparkSession

_UNION_PARTITIONING = "spark.sql.unionOutputPartitioning"

SETTINGS = {
    # The only setting required for correctness; see ensure_safe_unions.
    _UNION_PARTITIONING: "false",
    # Delete checkpoint files once the checkpoint is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One iteration generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str = "wordheft") -> SparkSession.Builder:
    """Return a builder with :data:`SETTINGS`; ``spark-submit`` sets master, memory and paths."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def ensure_safe_unions(spark: SparkSession) -> None:
    """Disable union output partitioning in an externally built session, warning if it was on.

    Spark 4.1 can skip a shuffle by assuming that a union preserves its inputs' partitioning, then
    execute the union without preserving it, which silently splits groups. Plans are evaluated
    lazily, after the library returns them, so the setting cannot be restored. It is the only
    setting that the library leaves changed.
    """
    if spark.conf.get(_UNION_PARTITIONING) != "false":
        logging.getLogger(__name__).warning(
            "switching off %s in this session", _UNION_PARTITIONING
        )
        spark.conf.set(_UNION_PARTITIONING, "false")
