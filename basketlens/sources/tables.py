"""The retail input tables for every job, keyed by name."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.days import DayRange
from basketlens.schemas import LINES_SCHEMA, SCHEMAS
from basketlens.sources.range_folders import select_days

Tables = Mapping[str, DataFrame]
Source = str | Tables


class ParquetTables(Mapping[str, DataFrame]):
    """Tables stored as ``<folder>/<name>.parquet``, read with their declared schemas.

    Tables are loaded lazily on first access, so the folder only needs to contain those in use.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self._folder}/{name}.parquet")
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


class _ProvidedTables(dict[str, DataFrame]):
    def __missing__(self, name: str) -> DataFrame:
        raise KeyError(
            f"this job needs the table {name}, but its source has only {sorted(self)}"
        )


class PartitionedTables(_ProvidedTables):
    """Tables whose purchase lines are read directly from period partitions, allowing pruning."""


class ModelTables(PartitionedTables):
    """A published model with one row per purchase line.

    ``fact`` has each line's stored campaign and basket flags, and replaces the coupon table.
    """

    def __init__(self, dimensions: Tables, fact_df: DataFrame) -> None:
        super().__init__(
            dimensions, transaction_data=fact_df.select(*LINES_SCHEMA.names)
        )
        self.fact = fact_df


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source``: a folder of Parquet tables, or DataFrames keyed by table name.

    In both cases each table is projected to its declared columns, so a published fact table can be
    passed as the purchase lines.
    """
    if not isinstance(source, Mapping):
        return ParquetTables(spark, str(source))
    if isinstance(source, ParquetTables | _ProvidedTables):
        return source
    return _ProvidedTables(
        {name: source[name].select(*SCHEMAS[name].names) for name in source}
    )


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the purchase lines from ``source``, for jobs that need no other table."""
    return open_tables(spark, source)["transaction_data"]


def read_lines_for_days(tables: Tables, days: DayRange | None) -> DataFrame:
    """Read purchase lines for ``days``, or null days if None, pruning partitions where possible."""
    lines_df = tables["transaction_data"]
    if isinstance(tables, PartitionedTables):
        return select_days(lines_df, days)
    return lines_df.filter(days.holds() if days else "day IS NULL")
