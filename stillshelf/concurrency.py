"""Submit independent Spark actions concurrently to improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run the actions in a thread pool and return their results in submission order.

    Threads inherit the caller's context variables and job group, so cancelling the job group also
    cancels their jobs. If an action fails, its exception is raised after the others finish.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
