"""Submit independent Spark jobs concurrently so that small jobs don't leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item in a thread pool and return the results keyed by item.

    Threads inherit the caller's job group and tags. All calls run to completion before the first
    exception, in item order, is raised.
    """
    with ThreadPoolExecutor() as pool:
        # Wrap per item: a wrapper holds one copy of the local properties, which each query mutates.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
