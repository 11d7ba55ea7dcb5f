"""Storage for streaming micro-batches, partitioned by period so that short day ranges are cheap to read."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from basketlens.frames import create_empty_df, collect_bounded
from basketlens.functions.days import MAX_DAYS, period_start
from basketlens.sources.range_folders import (
    PERIOD_COLUMN,
    PERIOD_DAYS,
    parse_period_starts,
)
from basketlens.sources.storage import list_names


def period_start_expr() -> Column:
    """Return an expression for the start day of the storage period that contains ``day``."""
    return period_start(col("day"), PERIOD_DAYS)


def collect_period_starts(df: DataFrame) -> list[int]:
    """Collect the distinct start days of the periods present in ``df``."""
    periods = df.select(period_start_expr()).dropna().distinct()
    return [
        start
        for (start,) in collect_bounded(periods, MAX_DAYS, "periods in one micro-batch")
    ]


@dataclass(frozen=True)
class MicroBatchStore:
    """Parquet store for rows with a ``day`` column, partitioned by period and micro-batch."""

    spark: SparkSession
    folder: str
    schema: StructType

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently: a replay overwrites the same partitions."""
        with_period = df.select(
            *self.schema.names, period_start_expr().alias(PERIOD_COLUMN)
        )
        writer = (
            with_period.withColumn("batch", lit(batch_id))
            .hint("rebalance", PERIOD_COLUMN)
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite", partitionBy=[PERIOD_COLUMN, "batch"]
        )

    def periods(self) -> list[int]:
        """Return the start days of all non-empty periods."""
        return parse_period_starts(list_names(self.spark, self.folder))

    def read(self, periods: Iterable[int]) -> DataFrame:
        """Read the given periods without listing the files of other partitions."""
        folders = [
            f"{self.folder}/{PERIOD_COLUMN}={start}"
            for start in {*periods} & {*self.periods()}
        ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )
