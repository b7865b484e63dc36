"""Repartitioning and threading helpers for work that Spark does not parallelize well by default."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def task_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame, for which Spark would use few tasks based on size alone."""
    return df.repartition(task_count(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run all steps concurrently to completion and return their results, or raise the first error in step order.

    The steps inherit the caller's job group, so cancelling the group also cancels them.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def parallel_for_each(
    func: Callable[[Any], None], items: Iterable, max_workers: int = 16
) -> None:
    """Apply an I/O-bound function, such as a file move, to each item using a thread pool."""
    with ThreadPoolExecutor(max_workers) as pool:
        list(pool.map(func, items))
