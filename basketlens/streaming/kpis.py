"""Streaming KPIs for the promotion dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, sequence, struct

from basketlens.functions.coupons import line_total_aggs
from basketlens.functions.money import to_dollars, columns_to_dollars, sum_cents
from basketlens.operators.reloads import batch_precedence, filter_lines_in_batch_range
from basketlens.sources.storage import create_work_folder
from basketlens.sources.tables import Source, open_tables
from basketlens.streaming.runner import keep_current, open_stream


def stream_rolling_kpis(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    every: str | None = None,
    period_days: int = 7,
) -> DataFrame:
    """Maintain sales and coupon KPIs per store over sliding windows of ``period_days``.

    Windows are keyed by ``end_day``. A late line updates every window that contains its day.
    """
    rolling_kpis = (
        open_stream(spark, source, "transaction_data")
        .dropna(subset="day")
        .withColumn("days_left", explode(sequence(lit(0), lit(period_days - 1))))
        .groupBy("store_id", (col("day") + col("days_left")).alias("end_day"))
        .agg(*line_total_aggs(), sum_cents("coupon_disc").alias("coupon_disc"))
        .withColumns(columns_to_dollars("sales", "coupon_disc"))
    )
    root = root or create_work_folder(spark, "rolling-kpis")
    return keep_current(rolling_kpis, ["store_id", "end_day"], root, every)


def stream_latest_day_load(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each day's totals from its latest reload, even when reloads arrive interleaved.

    The state is one row per day and batch, regardless of line count. Late lines from an older
    batch only increase ``superseded_lines``.
    """
    batches = open_tables(spark, source)["refresh_batches"]
    loads = (
        filter_lines_in_batch_range(
            open_stream(spark, source, "refresh_lines"), batches
        )
        .groupBy("day", "batch_id", "received_at")
        .agg(*line_total_aggs())
    )
    root = root or create_work_folder(spark, "latest-loads")
    return keep_current(
        loads, ["day"], root, every, _get_latest_load_per_day, output_mode="complete"
    )


def _get_latest_load_per_day(loads: DataFrame) -> DataFrame:
    metrics = struct(
        "batch_id", "line_count", "coupon_lines", to_dollars("sales").alias("sales")
    )
    latest_per_day = loads.groupBy("day").agg(
        max_by(metrics, batch_precedence()).alias("newest"),
        F.sum("line_count").alias("all_lines"),
    )
    superseded = col("all_lines") - col("newest.line_count")
    return latest_per_day.select(
        "day", "newest.*", superseded.alias("superseded_lines")
    )
