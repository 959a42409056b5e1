"""Parallelism helpers for choosing task counts and submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maximum number of idle cores worth splitting one full-size task across.
_MAX_SPLIT_FACTOR = 32


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a task count that caps tasks at about ``rows_per_task`` rows and uses every core unless the input is small."""
    target_parallelism = min(
        ceil(_MAX_SPLIT_FACTOR * row_count / rows_per_task),
        spark.sparkContext.defaultParallelism,
    )
    return max(ceil(row_count / rows_per_task), target_parallelism, 1)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread that inherits the caller's job group and scratch scope."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    return map_concurrently(spark, lambda job: job(), jobs)
