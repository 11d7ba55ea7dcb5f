"""Repair of missing and repeated keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from basketlens.operators.joins import splittable_join
from basketlens.schemas import KeyRule


def drop_null_keys(table: DataFrame, key: str) -> DataFrame:
    """Remove the rows without a key. Empty and blank keys are values and stay."""
    return table.filter(col(key).isNotNull())


def one_row_per_key(table: DataFrame, key: str) -> DataFrame:
    """Keep the least whole row of each non-null key, comparing columns in order, nulls last.

    The choice is the same on every run. It is an aggregate, so the copies of a hot key are
    reduced where they are read.
    """
    others = [name for name in table.columns if name != key]
    order = [part for name in others for part in (isnull(name), col(name))]
    least = (
        drop_null_keys(table, key)
        .groupBy(key)
        .agg(F.min(struct(*order)).alias("least"))
    )
    return least.select(
        *(name if name == key else f"least.{name}" for name in table.columns)
    )


def apply_key_rule(table: DataFrame, rule: KeyRule) -> DataFrame:
    """Remove the rows that break ``rule``: null keys first, then further rows of a unique key."""
    clean = one_row_per_key if rule.unique else drop_null_keys
    return clean(table, rule.column)


def count_key_violations(table: DataFrame, rule: KeyRule) -> DataFrame:
    """One row: ``rows_in``, and the ``null_rows`` and ``duplicate_rows`` that ``rule`` removes."""
    keyed_rows = count(rule.column)
    duplicates = keyed_rows - count_distinct(rule.column) if rule.unique else lit(0)
    return table.agg(
        count("*").alias("rows_in"),
        (count("*") - keyed_rows).alias("null_rows"),
        duplicates.cast("long").alias("duplicate_rows"),
    )


def repeated_keys(table: DataFrame, key: str) -> DataFrame:
    """List each ``key_value`` found in several rows, and how those rows differ.

    ``copies`` counts its rows, ``versions`` its distinct rows, and ``differing_columns`` names
    the columns that disagree. Null equals null and differs from every value.
    """

    def differs(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return when(partly_null | (F.min(name) != F.max(name)), name)

    repeated = table.groupBy(key).count().filter(col("count") > 1)
    rows = splittable_join(table, repeated, key, how="left_semi")
    versions = rows.groupBy(*table.columns).count()
    return versions.groupBy(col(key).alias("key_value")).agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        concat_ws(",", *map(differs, table.columns)).alias("differing_columns"),
    )
