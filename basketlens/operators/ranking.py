"""Global ranking without a single-partition sort of the table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from basketlens.operators.joins import splittable_join
from basketlens.sources.storage import materialize

BAND_BITS = 16


def with_rows_above(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``rows_above``, the count of rows with a greater integer ``value_col``, and ``all_rows``.

    Rows are counted per distinct value, and the values are ranked in parallel within bands of
    65,536 consecutive integers. Only the band totals go through a single partition.
    """
    value_counts = (
        df.groupBy(value_col)
        .count()
        .withColumn("band", shiftright(value_col, BAND_BITS))
    )
    band_counts = value_counts.groupBy("band").agg(F.sum("count").alias("count"))

    desc_window = Window.orderBy(desc("band"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = band_counts.select(
        "band",
        (F.sum("count").over(desc_window) - col("count")).alias("above_band"),
        F.sum("count").over(full_window).alias("all_rows"),
    )

    running_count = F.sum("count").over(
        Window.partitionBy("band").orderBy(desc(value_col))
    )
    rows_above = col("above_band") + running_count - col("count")
    ranked = value_counts.join(offsets, "band").select(
        value_col, rows_above.alias("rows_above"), "all_rows"
    )
    return splittable_join(df, ranked, value_col)


def with_row_index(df: DataFrame, index_col: str, *order_by: Column | str) -> DataFrame:
    """Add ``index_col``, a zero-based row index in the total order defined by ``order_by``.

    The rows are range-partitioned, sorted in parallel and materialized with their position in
    their partition, so a task retry cannot renumber them. Only the partition sizes go through a
    single task.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df, "sorted-rows")
    partition_stats = sorted_df.groupBy("_part").agg(
        count("*").alias("rows"), F.min("_id").alias("first_id")
    )
    rows_before = F.sum("rows").over(Window.orderBy("_part")) - col("rows")
    offsets = partition_stats.select(
        "_part", (rows_before - col("first_id")).alias("_shift")
    )
    with_offsets = splittable_join(sorted_df, offsets, "_part", how="inner")
    return with_offsets.select(
        *df.columns, (col("_id") + col("_shift")).alias(index_col)
    )
