"""Task sizing and concurrent job submission to maximize cluster utilization."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 5

Item = TypeVar("Item")
Result = TypeVar("Result")


def task_count(spark: SparkSession) -> int:
    """Return the partition count for work that must not be coalesced into fewer, larger tasks."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def balanced_task_count(spark: SparkSession) -> int:
    """Round :func:`task_count` up so that every core gets the same number of tasks."""
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(task_count(spark) / cores) * cores


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to each item concurrently and return the results in input order.

    An iterative fit leaves the cluster idle between iterations; concurrent fits use that capacity.
    Jobs inherit the caller's job group, so cancelling the group cancels them all.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
