"""Simulate executor loss by killing running tasks, forcing Spark to retry them."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark import TaskContext
from pyspark.sql import SparkSession

_EVERY_NTH_ATTEMPT = 3
_ATTEMPT_LOOKAHEAD = 150
_POLL_INTERVAL_SECONDS = 0.05


@contextmanager
def losing_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Kill every third task attempt if it is running, and yield a live list of the killed IDs."""
    sc = spark.sparkContext
    killed_ids = []
    stop_event = Event()
    baseline_id = (
        sc.parallelize([0], 1).map(lambda _: TaskContext.get().taskAttemptId()).first()
    )
    kill_task = sc._jsc.sc().killTaskAttempt

    def kill_tasks_until_stopped() -> None:
        while not stop_event.wait(_POLL_INTERVAL_SECONDS):
            start_id = max(killed_ids, default=baseline_id) + _EVERY_NTH_ATTEMPT
            attempts = range(
                start_id, start_id + _ATTEMPT_LOOKAHEAD, _EVERY_NTH_ATTEMPT
            )
            killed_ids.extend(
                attempt
                for attempt in attempts
                if kill_task(attempt, False, "lost in a test")
            )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(kill_tasks_until_stopped)
        try:
            yield killed_ids
        finally:
            stop_event.set()
        future.result()
