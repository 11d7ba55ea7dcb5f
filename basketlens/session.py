"""Spark session defaults, task sizing and concurrent execution of independent actions."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single job can exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Sorting or grouping this many narrow rows takes about 100 MB of memory.
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the default config, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("basketlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def get_default_task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage with a small input."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_task_count_for_rows(
    spark: SparkSession, rows: int, per_task: int | None = None
) -> int:
    """Return a task count that caps the rows per task for a stage holding ``rows`` in memory.

    Spark sizes tasks by compressed bytes, a poor estimate for repetitive rows or before a fan-out.
    """
    return max(
        math.ceil(rows / (per_task or ROWS_PER_TASK)),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs don't underutilize the cluster.

    Actions inherit the caller's job group and scheduler pool. Results are returned in input order.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
