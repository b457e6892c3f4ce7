"""Run independent Spark jobs concurrently to make use of idle executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_in_parallel(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over items concurrently, preserving order. Jobs inherit the caller's job group and scheduler pool."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each call separately so that it gets its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(*jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs concurrently and return their results in argument order."""
    return map_in_parallel(lambda job: job(), jobs)
