"""Parallelism helpers for sizing task counts and running independent Spark jobs concurrently."""

import contextvars
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from larderline import settings


def task_count(
    spark: SparkSession, item_count: int = 0, items_per_task: int = 1
) -> int:
    """Return the task count: one per core, or more if needed to respect ``items_per_task``."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(item_count / items_per_task)
    )


def task_count_for_rows(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for processing rows in memory, or None if they fit in one task."""
    rows_per_task = settings.TASK_ROWS.get(spark)
    return (
        task_count(spark, row_count, rows_per_task)
        if row_count > rows_per_task
        else None
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs in threads and return results in order. Errors are raised after all jobs finish."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
    return [future.result() for future in futures]
