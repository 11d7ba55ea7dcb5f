"""The staging zone: one CSV folder per dataset, with typed catalog tables registered over them.

Purchase lines are partitioned by delivery and period, so that new days can be appended and a few
days can be read without scanning the rest.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from basketlens.functions.csv_text import parse_staged
from basketlens.operators.profiles import profile_columns
from basketlens.schemas import DATASET_SCHEMAS, LINES_SCHEMA
from basketlens.session import run_concurrently
from basketlens.sources.catalog import register_tables, declared_name
from basketlens.sources.csv_files import to_string_schema, read_csv, write_csv
from basketlens.sources.range_folders import PERIOD_COLUMN, with_period
from basketlens.sources.storage import exists, create_work_folder
from basketlens.sources.tables import Source, Tables, PartitionedTables, open_tables

STAGE_SCHEMA = "stage"

# The redemption log is landed but not registered: it omits most households that used a coupon.
STAGE_TABLES = {
    name: schema for name, schema in DATASET_SCHEMAS.items() if name != "coupon_redempt"
}


def stage_folder(stage_root: str, dataset: str) -> str:
    """Return a dataset's folder in the staging zone."""
    return f"{stage_root}/{dataset}"


def stage_dataset(df: DataFrame, stage_root: str, dataset: str) -> None:
    """Overwrite all staged data for ``dataset`` with ``df``."""
    folder = stage_folder(stage_root, dataset)
    if dataset == "transaction_data":
        write_csv(with_period(df), folder, replace=True, partition_by=PERIOD_COLUMN)
    else:
        write_csv(df, folder, replace=True)


def stage_delivery(lines: DataFrame, stage_root: str, delivery: str) -> DataFrame:
    """Add purchase lines to the staging zone, overwriting any earlier delivery with the same name.

    Returns the delivery read back from storage.
    """
    if not re.fullmatch(r"[\w.-]+", delivery):
        raise ValueError(
            "a delivery's name may hold only letters, digits, dots and hyphens"
        )
    folder = f"{stage_folder(stage_root, 'transaction_data')}/delivery-{delivery}"
    write_csv(
        with_period(lines.select(*LINES_SCHEMA.names)),
        folder,
        replace=True,
        partition_by=PERIOD_COLUMN,
    )
    return read_csv(lines.sparkSession, folder, LINES_SCHEMA)


def write_stage(spark: SparkSession, tables: Tables, stage_root: str) -> None:
    """Populate the staging zone from already typed tables instead of landing files."""
    run_concurrently(
        spark, lambda name: stage_dataset(tables[name], stage_root, name), STAGE_TABLES
    )


def read_stage(spark: SparkSession, stage_root: str) -> Tables:
    """Read the staged datasets as typed tables. Malformed numbers such as ``2d`` become null."""

    def read_typed_csv(folder: str, schema: StructType) -> DataFrame:
        parsed_columns = (
            parse_staged(col(f.name), f.dataType).alias(f.name) for f in schema
        )
        return read_csv(spark, folder, to_string_schema(schema)).select(*parsed_columns)

    folders = {
        dataset: stage_folder(stage_root, dataset) for dataset in DATASET_SCHEMAS
    }
    existing = (dataset for dataset, folder in folders.items() if exists(spark, folder))
    return PartitionedTables(
        {
            dataset: read_typed_csv(folders[dataset], DATASET_SCHEMAS[dataset])
            for dataset in existing
        }
    )


def declare_stage(
    spark: SparkSession, stage_root: str, schema_name: str = STAGE_SCHEMA
) -> Tables:
    """Register the six staging tables in the catalog. Idempotent; data files are not modified."""
    folders = {dataset: stage_folder(stage_root, dataset) for dataset in STAGE_TABLES}
    return register_tables(spark, schema_name, STAGE_TABLES, folders)


def register_stage_tables(
    spark: SparkSession,
    source: Source,
    stage_root: str | None = None,
    schema_name: str = STAGE_SCHEMA,
) -> DataFrame:
    """Set up a staging zone from ``source`` and profile its columns as read through the catalog.

    The tables are registered before the slow write, to fail fast on catalog errors, and again
    afterwards, to refresh stale file listings.
    """
    stage_root = stage_root or create_work_folder(spark, "stage")
    declare_stage(spark, stage_root, schema_name)
    write_stage(spark, open_tables(spark, source), stage_root)
    catalog_tables = declare_stage(spark, stage_root, schema_name)
    profile = profile_columns(
        {declared_name(name): df for name, df in catalog_tables.items()}
    )
    return profile.drop("repeated_values", "max_copies", "characters")
