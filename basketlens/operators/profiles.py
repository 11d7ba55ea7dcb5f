"""Exact column profiling for multiple tables, with a single scan of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, get, isnotnull, length, lit, when
from pyspark.sql.types import DoubleType, IntegerType, StructField

from basketlens.frames import union_all
from basketlens.functions.money import sum_where
from basketlens.sources.tables import Tables


def profile_columns(tables: Tables) -> DataFrame:
    """Return one profile row per ``table_name`` and ``column_name``, even for empty tables.

    Each row has ``column_no``, ``data_type``, ``row_count`` and ``null_count``, plus statistics
    over the non-null values: ``distinct_values``, ``repeated_values``, ``max_copies`` and, for
    strings, ``characters``.
    """
    columns, unpivoted = [], []
    for table_name, table in tables.items():
        cell_exprs = []
        for column_no, field in enumerate(table.schema, start=1):
            cell_exprs.append(_build_cell_sql(len(columns), field))
            columns.append(
                (table_name, field.name, column_no, field.dataType.simpleString())
            )
        unpivoted.append(
            table.select(expr(f"stack({len(cell_exprs)}, {', '.join(cell_exprs)})"))
        )

    value_counts = (
        union_all(unpivoted)
        .toDF("id", "text", "number")
        .groupBy("id", "text", "number")
        .count()
    )
    column_ids = value_counts.sparkSession.range(len(columns), numPartitions=1)
    value_counts = value_counts.unionByName(
        column_ids.withColumn("count", lit(0)), allowMissingColumns=True
    )

    frequency = col("count")
    is_not_null = isnotnull("text") | isnotnull("number")
    stats = value_counts.groupBy("id").agg(
        F.sum(frequency).alias("row_count"),
        sum_where(frequency, ~is_not_null).alias("null_count"),
        count_if(is_not_null).alias("distinct_values"),
        count_if(is_not_null & (frequency > 1)).alias("repeated_values"),
        F.max(when(is_not_null, frequency).otherwise(0)).alias("max_copies"),
        sum_where(frequency * length("text"), isnotnull("text")).alias("characters"),
    )
    label_names = ["table_name", "column_name", "column_no", "data_type"]
    label_cols = [
        _lookup_label_by_id(labels).alias(name)
        for name, labels in zip(label_names, zip(*columns))
    ]
    return stats.select(*label_cols, *stats.columns[1:])


def _build_cell_sql(column_id: int, field: StructField) -> str:
    """Build the SQL for a column's id, text and number. As a number, -0.0 groups with 0.0."""
    if field.dataType in (IntegerType(), DoubleType()):
        return f"{column_id}, string(NULL), double(`{field.name}`)"
    return f"{column_id}, string(`{field.name}`), double(NULL)"


def _lookup_label_by_id(labels: tuple) -> Column:
    return get(lit(list(labels)), col("id").cast("int"))
