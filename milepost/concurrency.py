"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    The threads inherit the caller's context and job group, so cancelling the group also cancels
    their Spark jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
