"""Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently in the caller's job group and return their results in argument order.

    Waits for every step even if some fail, then raises the first exception in argument order.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def run_in_background(spark: SparkSession, step: Callable[[], Any]) -> Future:
    """Submit a step in the caller's job group and return its future without blocking."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
    pool.shutdown(wait=False)
    return future
