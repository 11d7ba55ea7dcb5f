"""Reloads: batches that each replace all purchase lines in a day range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct

from basketlens.functions.days import day_sequence
from basketlens.operators.joins import splittable_join


def batch_precedence() -> Column:
    """Return the batch sort key: the latest ``received_at`` wins, then the highest ``batch_id``."""
    return struct("received_at", "batch_id")


def get_latest_batch_per_day(batches: DataFrame) -> DataFrame:
    """Return the ``batch_id`` of the latest batch for each ``day`` that any batch covers."""
    days = explode(day_sequence(col("start_day"), col("end_day")))
    batch_days = batches.withColumn("day", days)
    return batch_days.groupBy("day").agg(
        F.max(batch_precedence())["batch_id"].alias("batch_id")
    )


def filter_lines_in_batch_range(
    reload_lines: DataFrame, batches: DataFrame
) -> DataFrame:
    """Keep the lines within their batch's day range, and add the batch's ``received_at``."""
    return (
        splittable_join(reload_lines, batches, "batch_id", how="inner")
        .filter(col("day").between(col("start_day"), col("end_day")))
        .drop("start_day", "end_day")
    )


def filter_latest_batch_rows(df: DataFrame, latest_batches: DataFrame) -> DataFrame:
    """Keep the rows that belong to the latest batch for their day."""
    return splittable_join(df, latest_batches, "batch_id", "day", how="left_semi")
