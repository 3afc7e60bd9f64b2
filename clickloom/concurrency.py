"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run ``action`` in one thread per item, within the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Each thread needs its own copy of the caller's local properties, as Spark mutates them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
