"""Validate values and volumes against the data dictionary and the jobs' assumptions."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    median,
    octet_length,
    sequence,
    struct,
    try_divide,
)

from basketlens.frames import union_all
from basketlens.functions.money import to_dollars, sum_cents
from basketlens.operators.baskets import filter_basket_lines
from basketlens.operators.intervals import day_bounds_aggs, explode_days
from basketlens.schemas import DATASET_SCHEMAS, TEXT
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables, read_lines

# Allowed values and maximum text length from the data dictionary.
WEEK_RANGE = (1, 102)
CAMPAIGN_IDS = [str(number) for number in range(1, 31)]
CAMPAIGN_TYPES = ["TypeA", "TypeB", "TypeC"]
MARITAL_CODES = ["A", "B", "U"]
BRAND_LABELS = ["Private", "National"]
MAX_TEXT_BYTES = 45

# Column name -> (rule name, validity predicate). A rule applies wherever its column occurs.
VALUE_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "week_no": ("week_range", lambda value: value.between(*WEEK_RANGE)),
    "campaign": ("campaign_range", lambda value: value.isin(CAMPAIGN_IDS)),
    "description": ("campaign_type", lambda value: value.isin(CAMPAIGN_TYPES)),
    "marital_status_code": ("marital_code", lambda value: value.isin(MARITAL_CODES)),
    "brand": ("brand_label", lambda value: value.isin(BRAND_LABELS)),
}

DICTIONARY_TABLES = [name for name in DATASET_SCHEMAS if name != "coupon_redempt"]


def _iter_value_rules(table_name: str) -> Iterator[tuple[str, str, Column]]:
    for field in DATASET_SCHEMAS[table_name]:
        if field.name in VALUE_RULES:
            rule_name, predicate = VALUE_RULES[field.name]
            yield field.name, rule_name, predicate(col(field.name))
        if field.dataType == TEXT:
            yield field.name, "max_length", octet_length(field.name) <= MAX_TEXT_BYTES


def dictionary_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Count non-null values (``checked``) and ``violations`` per table, column and rule."""
    tables = open_tables(spark, source)

    def validate_table(table_name: str) -> DataFrame:
        rule_results = [
            struct(
                lit(table_name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(rule_name).alias("rule_name"),
                count(column).alias("checked"),
                count_if(~is_valid).alias("violations"),
            )
            for column, rule_name, is_valid in _iter_value_rules(table_name)
        ]
        return (
            tables[table_name]
            .agg(array(*rule_results).alias("all"))
            .select(inline("all"))
        )

    return union_all(map(validate_table, DICTIONARY_TABLES))


def basket_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find baskets that span multiple households, days or stores.

    Basket flags and per-day reloads both assume that a basket is a single purchase.
    """
    purchases = (
        filter_basket_lines(read_lines(spark, source))
        .groupBy("basket_id", "household_key", "day", "store_id")
        .agg(count("*").alias("line_count"), sum_cents().alias("sales"))
    )
    baskets = purchases.groupBy("basket_id").agg(
        count_distinct("household_key").alias("households"),
        count_distinct("day").alias("day_count"),
        count_distinct("store_id").alias("stores"),
        *day_bounds_aggs(),
        F.sum("line_count").alias("line_count"),
        to_dollars(F.sum("sales")).alias("sales"),
    )
    return baskets.filter(greatest("households", "day_count", "stores") > 1)


def daily_volume_check(
    spark: SparkSession, source: Source, trailing_days: int = 28
) -> DataFrame:
    """Compare each day's line count with the trailing median to identify days to reload.

    Days with no lines are included and count as 0 in later medians.
    """
    daily_volumes = (
        read_lines(spark, source)
        .dropna(subset="day")
        .groupBy("day")
        .agg(count("*").alias("line_count"), count_distinct("store_id").alias("stores"))
    )
    daily_volumes = materialize(daily_volumes, "daily-volumes")
    all_days = (
        explode_days(daily_volumes.agg(*day_bounds_aggs()))
        .join(daily_volumes, "day", "left")
        .fillna(0)
    )

    day = col("day").cast("long")
    following_days = explode(sequence(day + 1, day + trailing_days))
    trailing_medians = (
        all_days.select(following_days.alias("day"), "line_count")
        .groupBy("day")
        .agg(median("line_count").alias("usual_lines"))
    )
    comparison = all_days.join(trailing_medians, "day", "left")
    return comparison.withColumn(
        "volume_ratio", try_divide("line_count", "usual_lines")
    )


def dataset_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the dataset's exact counts and day range."""
    tables = open_tables(spark, source)
    transaction_stats = tables["transaction_data"].agg(
        count("*").alias("line_count"),
        count_distinct("household_key").alias("households"),
        count_distinct("basket_id").alias("baskets"),
        count_distinct("store_id").alias("stores"),
        count_distinct("product_id").alias("products_sold"),
        count_distinct("week_no").alias("weeks"),
        *day_bounds_aggs(),
    )
    return transaction_stats.withColumns(
        {
            "departments": tables["product"].agg(count_distinct("department")).scalar(),
            "campaigns": tables["campaign_desc"]
            .agg(count_distinct("campaign"))
            .scalar(),
        }
    )
