"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_JOBS_SETTING = "spark.ledgercast.parallelJobs"


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int | None = None,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, inheriting the caller's job group and scheduler pool.

    Results are returned in input order. After a failure, items that have not started are cancelled.
    """
    with ThreadPoolExecutor(
        limit or int(spark.conf.get(PARALLEL_JOBS_SETTING, "16"))
    ) as pool:
        try:
            futures = [
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(func), item
                )
                for item in items
            ]
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps, len(steps))
