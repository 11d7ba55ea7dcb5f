"""External tables over CSV folders, so that SQL clients can query a zone by name."""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from basketlens.schemas import SCHEMAS
from basketlens.sources.csv_files import READ_OPTIONS
from basketlens.sources.storage import make_folder
from basketlens.sources.tables import Tables


def declared_name(dataset: str) -> str:
    """Return the catalog table name for a dataset."""
    return "transactions" if dataset == "transaction_data" else dataset


def register_tables(
    spark: SparkSession,
    schema_name: str,
    table_schemas: Mapping[str, StructType],
    folders: Mapping[str, str],
) -> Tables:
    """Register one external table per dataset and return the tables keyed by dataset.

    The schema is created if needed and existing definitions are replaced. No files are modified.
    """
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", {"name": schema_name})
    drop_tables(spark, schema_name, map(declared_name, table_schemas))
    tables = {}
    for dataset, table_schema in table_schemas.items():
        # Use an absolute path: the catalog resolves relative paths against the schema location.
        location = make_folder(spark, folders[dataset])
        name = f"{schema_name}.{declared_name(dataset)}"
        tables[dataset] = spark.catalog.createTable(
            name, location, "csv", table_schema, header="true", **READ_OPTIONS
        )
    return tables


def load_registered_tables(spark: SparkSession, schema_name: str) -> Tables:
    """Load the datasets registered in a catalog schema, for use as any job's source."""
    names = {dataset: f"{schema_name}.{declared_name(dataset)}" for dataset in SCHEMAS}
    return {
        dataset: spark.table(name)
        for dataset, name in names.items()
        if spark.catalog.tableExists(name)
    }


def get_table_location(spark: SparkSession, table_name: str) -> str:
    """Return the storage location of a catalog table."""
    details_df = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": table_name})
    return details_df.filter("col_name = 'Location'").first().data_type


def drop_tables(
    spark: SparkSession, schema_name: str, table_names: Iterable[str]
) -> None:
    """Drop the given external tables if they exist, keeping their data files.

    Dropping a managed table would delete its data, so finding one raises before any is dropped.
    """
    qualified_names = (f"{schema_name}.{name}" for name in table_names)
    existing = [name for name in qualified_names if spark.catalog.tableExists(name)]
    managed = [
        name
        for name in existing
        if spark.catalog.getTable(name).tableType != "EXTERNAL"
    ]
    if managed:
        raise ValueError(
            f"refusing to drop tables that are not external: {', '.join(managed)}"
        )
    for name in existing:
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def drop_schema(spark: SparkSession, schema_name: str) -> None:
    """Drop a schema and its external tables if it exists, keeping their data files."""
    if spark.catalog.databaseExists(schema_name):
        tables = spark.catalog.listTables(schema_name)
        drop_tables(
            spark,
            schema_name,
            [table.name for table in tables if not table.isTemporary],
        )
        spark.sql("DROP SCHEMA IDENTIFIER(:name)", {"name": schema_name})
