"""Test helpers for collecting Spark shuffle metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle records and bytes written, and the maximum task count of any stage."""

    rows: int = 0
    size_bytes: int = 0
    most_tasks: int = 0


@contextmanager
def measured_traffic(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Collect shuffle metrics for jobs started in the ``with`` block, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = ShuffleMetrics()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store early, so they may be missing.
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.rows += stage.shuffleWriteRecords()
            metrics.size_bytes += stage.shuffleWriteBytes()
            metrics.most_tasks = max(metrics.most_tasks, stage.numTasks())
