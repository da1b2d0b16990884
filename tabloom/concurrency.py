"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item], parallelism: int = 8
) -> dict[Item, Result]:
    """Return a dict mapping each item to ``func(item)``, using up to ``parallelism`` threads.

    An iterative fit leaves executors idle between its short jobs, so concurrent fits improve utilisation. The threads
    inherit the caller's job group and tags, so cancellation propagates to their jobs.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(parallelism) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
        try:
            return {item: future.result() for item, future in futures.items()}
        finally:
            pool.shutdown(cancel_futures=True)
