"""Thread pool helpers that run independent steps concurrently to improve core utilization."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_REQUESTS = 16


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run all steps to completion; return their results or raise the first error in argument order.

    The steps inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(func: Callable, items: Iterable) -> list:
    """Apply a file system operation to each item concurrently and return the results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))
