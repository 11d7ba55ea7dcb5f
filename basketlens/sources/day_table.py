"""A large Parquet table that is partitioned by day and updated by partition overwrite."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlens.frames import collect_bounded
from basketlens.functions.days import MAX_DAYS
from basketlens.sources.storage import list_names, validate_folder_layout


@dataclass(frozen=True)
class DayTable:
    """A table of Hive-style ``day=N`` partitions, which any engine can read and prune.

    Any other folder layout is rejected.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def __post_init__(self) -> None:
        validate_folder_layout(self.spark, self.path, r"day=-?\d+")

    def read(self) -> DataFrame:
        """Read the table. Filters on ``day`` use partition pruning."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def write_days(self, df: DataFrame) -> None:
        """Overwrite only the day partitions present in ``df``.

        Rebalancing coalesces small days into one task and splits skewed days, such as promotions.
        """
        writer = df.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy="day")

    def replace_days(self, df: DataFrame, days_df: DataFrame) -> None:
        """Overwrite the partitions in ``df`` and truncate any other days listed in ``days_df``."""
        self.write_days(df)
        empty_days_df = days_df.select("day").subtract(df.select("day").distinct())
        existing_partitions = set(list_names(self.spark, self.path))
        for (day,) in collect_bounded(empty_days_df, MAX_DAYS, "days in one reload"):
            if f"day={day}" in existing_partitions:
                empty_df = df.drop("day").limit(0)
                empty_df.write.parquet(f"{self.path}/day={day}", mode="overwrite")
