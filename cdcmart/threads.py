"""Submit Spark jobs from multiple threads so that small jobs do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def submit(
    spark: SparkSession, pool: ThreadPoolExecutor, task: Callable[[], object]
) -> Future:
    """Submit `task` with its own copy of the caller's job group, scheduler pool and tags."""
    return pool.submit(inheritable_thread_target(spark)(task))


def concurrently(spark: SparkSession, tasks: Iterable[Callable[[], object]]) -> list:
    """Run independent tasks concurrently and return their results.

    All tasks finish before any error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [submit(spark, pool, task) for task in tasks]
    return [future.result() for future in futures]
