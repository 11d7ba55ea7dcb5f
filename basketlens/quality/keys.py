"""Checks for null, duplicate and orphaned keys. Bad keys are cleaned and reported, never fatal."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from basketlens.frames import union_all
from basketlens.operators.keys import (
    apply_key_rule,
    drop_null_keys,
    count_key_violations,
    repeated_keys,
)
from basketlens.operators.profiles import profile_columns
from basketlens.schemas import DATASET_SCHEMAS, KEY_RULES, KeyRule
from basketlens.session import run_concurrently
from basketlens.sources.csv_files import read_csv, write_csv
from basketlens.sources.storage import create_work_folder
from basketlens.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

KEY_FIELDS = {
    "household_key",
    "basket_id",
    "product_id",
    "campaign",
    "coupon_upc",
    "day",
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = [
    ("transaction_data", "product_id", "product"),
    ("coupon", "product_id", "product"),
    ("campaign_table", "campaign", "campaign_desc"),
    ("coupon", "campaign", "campaign_desc"),
    ("coupon_redempt", "campaign", "campaign_desc"),
    ("coupon_redempt", "coupon_upc", "coupon"),
    ("campaign_table", "household_key", "transaction_data"),
]


def _find_all_duplicate_keys(tables: Tables, rules: Mapping[str, KeyRule]) -> DataFrame:
    return union_all(
        repeated_keys(tables[name], rule.column).select(
            lit(name).alias("table_name"), "*"
        )
        for name, rule in rules.items()
        if rule.unique
    )


def report_key_problems(
    tables: Tables, rules: Mapping[str, KeyRule], folder: str
) -> DataFrame:
    """Write the ``key_losses`` and ``repeated_keys`` reports under ``folder``.

    Logs a warning for each table with key violations and returns the ``key_losses`` report.
    """
    violation_counts = union_all(
        count_key_violations(tables[name], rule).select(
            lit(name).alias("table_name"), lit(rule.column).alias("key_column"), "*"
        )
        for name, rule in rules.items()
    )
    spark = violation_counts.sparkSession
    reports = {
        "key_losses": violation_counts,
        "repeated_keys": _find_all_duplicate_keys(tables, rules),
    }

    def write_report(name: str) -> None:
        write_csv(reports[name], f"{folder}/{name}", replace=True)

    run_concurrently(spark, write_report, reports)
    stored_counts = read_csv(spark, f"{folder}/key_losses", violation_counts.schema)
    for (
        table_name,
        key_column,
        _,
        null_count,
        duplicate_count,
    ) in stored_counts.collect():
        if null_count or duplicate_count:
            message = (
                "%s loses %d rows with a null %s and %d with a repeated one; see %s"
            )
            log.warning(
                message, table_name, null_count, key_column, duplicate_count, folder
            )
    return stored_counts


def enforce_keys(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Write the model's five tables with key rules applied and return a row count reconciliation.

    The tables are written as Parquet under ``root``, which other jobs can use as their source.
    ``rows_out`` is counted from the written files and equals ``rows_in`` minus the dropped rows.
    """
    root = root or create_work_folder(spark, "clean")
    tables = open_tables(spark, source)

    def write_cleaned_table(name: str) -> None:
        cleaned = apply_key_rule(tables[name], KEY_RULES[name])
        cleaned.write.parquet(f"{root}/{name}.parquet", mode="overwrite")

    run_concurrently(spark, write_cleaned_table, KEY_RULES)
    violation_counts = report_key_problems(tables, KEY_RULES, f"{root}/reports")
    output_tables = open_tables(spark, root)
    output_counts = union_all(
        output_tables[name].agg(
            lit(name).alias("table_name"), count("*").alias("rows_out")
        )
        for name in KEY_RULES
    )
    return violation_counts.join(output_counts, "table_name")


def drop_duplicate_keys(
    spark: SparkSession, source: Source, report_folder: str | None = None
) -> DataFrame:
    """Deduplicate the product dimension to one source row per product and report dropped rows."""
    tables = open_tables(spark, source)
    rule = KEY_RULES["product"]
    report_key_problems(
        tables, {"product": rule}, report_folder or create_work_folder(spark, "quality")
    )
    return apply_key_rule(tables["product"], rule)


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate dimension keys, distinguishing exact duplicates from conflicting rows."""
    return _find_all_duplicate_keys(open_tables(spark, source), KEY_RULES)


def key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and duplicate values in every key column of the seven datasets."""
    tables = open_tables(spark, source)
    keys_by_table = {
        name: tables[name].select(
            *(column for column in schema.names if column in KEY_FIELDS)
        )
        for name, schema in DATASET_SCHEMAS.items()
    }
    return profile_columns(keys_by_table).select(
        "table_name",
        "column_name",
        "row_count",
        col("null_count").alias("null_rows"),
        col("distinct_values").alias("distinct_keys"),
        col("repeated_values").alias("duplicated_keys"),
        "max_copies",
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """List foreign key values that reference a missing product, campaign, coupon or household."""
    tables = open_tables(spark, source)

    def find_orphans(table_name: str, column: str, parent_table: str) -> DataFrame:
        key_counts = drop_null_keys(tables[table_name], column).groupBy(column).count()
        parent_keys = (
            tables[parent_table]
            .select(column)
            .distinct()
            .withColumn("known", lit(True))
        )
        # Spark would push an anti join below the aggregation and shuffle every child row.
        orphans = key_counts.join(parent_keys, column, "left").filter(isnull("known"))
        return orphans.select(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("missing_value"),
            col("count").alias("row_count"),
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)
