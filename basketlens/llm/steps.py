"""Checkpoint and broadcast helpers that bound disk and memory use in corpus-wide jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from basketlens.sources.storage import materialize_with_cleanup

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BROADCAST_IDS = 1_000_000


def checkpoint_and_free_shuffles(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint ``df`` to the shared work directory and have Spark delete its shuffle files.

    Otherwise the files remain until the next garbage collection and accumulate over a long job.
    """
    return checkpoint_final_result(df.sparkSession, lambda: df, name)


def checkpoint_final_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Checkpoint the result of ``build_df`` and delete its shuffle files and temporary tables."""
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_with_cleanup(spark, build_df, name)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of ids if it is small enough.

    This avoids shuffling the texts when filtering by id. Larger inputs use a shuffle join.
    """
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
