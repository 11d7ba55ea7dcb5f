"""Extracts for downstream teams and previews of the published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    posexplode,
    struct,
    to_json,
)

from basketlens.frames import union_all
from basketlens.functions.money import to_dollars, sum_cents
from basketlens.operators.intervals import day_bounds_aggs
from basketlens.operators.keys import apply_key_rule
from basketlens.schemas import DIMENSION_RULES, KeyRule
from basketlens.sources.csv_files import read_csv, write_csv
from basketlens.sources.range_folders import input_folder_name, write_ranges
from basketlens.sources.storage import create_work_folder
from basketlens.sources.tables import Source, open_tables, read_lines


def headerless_csv_export(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    dataset: str = "product",
) -> DataFrame:
    """Export a table as headerless CSV and read it back, mapping columns by position.

    ``folder`` must not exist yet: an export never overwrites existing output.
    """
    folder = folder or f"{create_work_folder(spark, 'export')}/{dataset}.csv"
    table = open_tables(spark, source)[dataset]
    write_csv(table, folder, header=False)
    return read_csv(spark, folder, table.schema, header=False)


def export_day_ranges(
    spark: SparkSession, source: Source, root: str | None = None, range_days: int = 28
) -> DataFrame:
    """Export the purchases to one folder per day range under ``root``, which must not exist yet.

    Returns each folder's control totals, computed by reading the root back as one table.
    """
    root = root or f"{create_work_folder(spark, 'export')}/transactions"
    lines = read_lines(spark, source)
    write_ranges(lines, root, range_days)
    return (
        read_csv(spark, root, lines.schema)
        .groupBy(input_folder_name().alias("folder_name"))
        .agg(
            *day_bounds_aggs(),
            count("*").alias("line_count"),
            count_distinct("basket_id").alias("baskets"),
            to_dollars(sum_cents()).alias("sales"),
        )
    )


def preview_table(table: DataFrame, key_col: str, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` arbitrary rows as ``row_no``, ``key_value`` and the full row in JSON."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    sample = table.limit(rows).select(
        col(key_col).alias("key_value"), row_json.alias("row_json")
    )
    numbered = sample.agg(collect_list(struct("*")).alias("rows")).select(
        posexplode("rows")
    )
    return numbered.select((col("pos") + 1).alias("row_no"), "col.*")


def preview_tables(spark: SparkSession, source: Source, rows: int = 10) -> DataFrame:
    """Preview each dimension table after applying the key rules used for publishing."""
    tables = open_tables(spark, source)

    def preview_dimension(name: str, rule: KeyRule) -> DataFrame:
        preview = preview_table(apply_key_rule(tables[name], rule), rule.column, rows)
        return preview.select(lit(name).alias("table_name"), "*")

    return union_all(
        preview_dimension(name, rule) for name, rule in DIMENSION_RULES.items()
    )
