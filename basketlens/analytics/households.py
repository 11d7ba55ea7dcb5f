"""Household value, retention and coupon usage reports.

Lines are aggregated to at most one row per household and day before any window function runs, so
a household with a large share of all lines causes no more skew than any daily shopper.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    isnotnull,
    lead,
    lit,
    median,
)

from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.days import period_number
from basketlens.functions.money import to_dollars, sum_cents
from basketlens.operators.campaigns import get_campaign_contacts
from basketlens.operators.ranking import with_rows_above
from basketlens.operators.visits import aggregate_household_visits
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables, read_lines


def household_value_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute recency, frequency, spend and coupon usage per household for audience targeting.

    ``sales_decile`` is 1 for the top tenth of spenders; households with equal sales share a decile.
    """
    tables = open_tables(spark, source)
    household_totals = (
        tables["transaction_data"]
        .groupBy("household_key", "basket_id")
        .agg(
            F.max("day").alias("day"),
            bool_or(is_coupon_line()).alias("has_coupon"),
            sum_cents().alias("sales"),
        )
        .groupBy("household_key")
        .agg(
            F.max("day").alias("last_day"),
            count("basket_id").alias("baskets"),
            count_if(col("has_coupon") & isnotnull("basket_id")).alias(
                "coupon_baskets"
            ),
            F.sum("sales").alias("sales"),
        )
    )
    household_totals = materialize(household_totals, "household-totals")
    latest_day = household_totals.agg(F.max("last_day")).scalar()
    campaign_counts = (
        get_campaign_contacts(tables["campaign_table"]).groupBy("household_key").count()
    )
    ranked_households = with_rows_above(
        household_totals.dropna(subset="household_key"), "sales"
    )
    return ranked_households.join(campaign_counts, "household_key", "left").select(
        "household_key",
        (latest_day - col("last_day")).alias("recency_days"),
        "baskets",
        "coupon_baskets",
        to_dollars("sales").alias("sales"),
        coalesce("count", lit(0)).alias("campaigns"),
        expr("int(1 + 10 * rows_above DIV all_rows)").alias("sales_decile"),
    )


def coupon_cohort_retention(
    spark: SparkSession, source: Source, period_days: int = 28
) -> DataFrame:
    """Compute retention per household cohort, split by coupon usage in the first period.

    A household's cohort is the first period in which it shopped.
    """
    household_periods = (
        read_lines(spark, source)
        .dropna(subset=["household_key", "day"])
        .groupBy(
            "household_key", period_number(col("day"), period_days).alias("period")
        )
        .agg(bool_or(is_coupon_line()).alias("has_coupon"))
    )
    household_window = Window.partitionBy("household_key").orderBy("period")
    cohort = first("period").over(household_window)
    # Every member is active in the cohort's first period, so the maximum count is the cohort size.
    cohort_size = F.max("active_households").over(
        Window.partitionBy("cohort", "coupon_start")
    )
    return (
        household_periods.select(
            cohort.cast("int").alias("cohort"),
            first("has_coupon").over(household_window).alias("coupon_start"),
            (col("period") - cohort).cast("int").alias("periods_since"),
        )
        .groupBy("cohort", "coupon_start", "periods_since")
        .agg(count("*").alias("active_households"))
        .withColumn("cohort_households", cohort_size)
        .withColumn("retention", col("active_households") / col("cohort_households"))
    )


def return_gap_after_coupon(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the number of days to the next visit for visits with and without a coupon.

    The median is exact. Spark computes it from one count per distinct gap, without buffering visits.
    """
    household_window = Window.partitionBy("household_key").orderBy("day")
    has_coupon = col("coupon_lines") > 0
    return (
        aggregate_household_visits(read_lines(spark, source))
        .select(
            has_coupon.alias("with_coupon"),
            (lead("day").over(household_window).cast("long") - col("day")).alias("gap"),
            lead(has_coupon.cast("int"))
            .over(household_window)
            .alias("next_has_coupon"),
        )
        .groupBy("with_coupon")
        .agg(
            count("*").alias("visits"),
            count("gap").alias("followed_visits"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            avg("next_has_coupon").alias("next_coupon_rate"),
        )
    )
