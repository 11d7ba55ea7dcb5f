"""Reconciliation of the incomplete redemption log with coupon purchases in the transaction data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.money import to_dollars, sum_cents
from basketlens.operators.attribution import (
    get_attributed_lines,
    count_coupon_purchases,
    get_campaign_matches,
)
from basketlens.operators.campaigns import get_active_days, get_campaign_contacts
from basketlens.operators.joins import flag_members, splittable_join
from basketlens.operators.redemptions import COUPON_KEY, join_redeemed_coupons
from basketlens.schemas import DATASET_SCHEMAS
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables

LOG_COLUMNS = DATASET_SCHEMAS["coupon_redempt"].names
REDEMPTION_KEYS = ["household_key", "day", "campaign"]
PURCHASE_KEYS = ["household_key", "day", "product_id"]


def redemption_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return a one-row summary of the redemption log's coverage of coupon-using households."""
    tables = open_tables(spark, source)
    shoppers = (
        tables["transaction_data"]
        .dropna(subset="household_key")
        .groupBy("household_key")
        .agg(lit(True).alias("shops"), bool_or(is_coupon_line()).alias("uses_coupons"))
    )
    logged_households = (
        tables["coupon_redempt"].select("household_key").dropna().distinct()
    )
    uses_coupons = col("uses_coupons")
    is_logged = col("logged")
    return (
        shoppers.join(
            logged_households.withColumn("logged", lit(True)), "household_key", "full"
        )
        .fillna(False)
        .agg(
            count_if("shops").alias("households"),
            count_if(uses_coupons).alias("coupon_households"),
            count_if(is_logged).alias("logged_households"),
            count_if(uses_coupons & ~is_logged).alias("missing_households"),
            count_if(is_logged & ~uses_coupons).alias("log_only_households"),
        )
    )


def derived_redemptions(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the redemption table from attributed purchases instead of the log."""
    return (
        get_attributed_lines(open_tables(spark, source))
        .groupBy(*REDEMPTION_KEYS)
        .agg(
            count("*").alias("line_count"),
            count_distinct("product_id").alias("products"),
            to_dollars(sum_cents("coupon_disc")).alias("coupon_disc"),
        )
    )


def redemption_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile coupon purchases with the redemption log by household, day and campaign."""
    tables = open_tables(spark, source)
    purchases = get_campaign_matches(tables).select(
        *REDEMPTION_KEYS, lit(False).alias("logged")
    )
    log_entries = (
        tables["coupon_redempt"]
        .select(*REDEMPTION_KEYS, lit(True).alias("logged"))
        .dropna()
    )
    status = (
        when(col("log_rows") == 0, "purchases_only")
        .when(col("coupon_lines") == 0, "log_only")
        .otherwise("both")
    )
    is_logged = col("logged")
    return (
        purchases.unionByName(log_entries)
        .groupBy(*REDEMPTION_KEYS)
        .agg(
            count_if(~is_logged).alias("coupon_lines"),
            count_if(is_logged).alias("log_rows"),
        )
        .withColumn("status", status)
    )


def redemption_log_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate distinct log entries, setting ``status`` to the first failed check or ``valid``."""
    tables = open_tables(spark, source)
    reference_checks = {
        "unknown_campaign": tables["campaign_desc"].select("campaign"),
        "not_targeted": get_campaign_contacts(tables["campaign_table"]),
        "unknown_coupon": tables["coupon"].select("campaign", "coupon_upc"),
        "outside_period": get_active_days(tables["campaign_desc"]),
    }
    log_entries = (
        tables["coupon_redempt"].groupBy(*LOG_COLUMNS).agg(count("*").alias("copies"))
    )
    status = when(greatest(*map(isnull, LOG_COLUMNS)), "incomplete")
    for failure_status, valid_keys in reference_checks.items():
        log_entries = flag_members(log_entries, valid_keys, f"passes_{failure_status}")
        status = status.when(~col(f"passes_{failure_status}"), failure_status)
    return log_entries.select(
        *LOG_COLUMNS, "copies", status.otherwise("valid").alias("status")
    )


def coupon_code_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the coupon code for each coupon purchase that matches exactly one logged code."""
    tables = open_tables(spark, source)
    redemption_log = tables["coupon_redempt"]
    purchases = materialize(
        count_coupon_purchases(tables["transaction_data"]).dropna(), "purchases"
    )
    candidate_codes = (
        join_redeemed_coupons(purchases, redemption_log, tables["coupon"])
        .groupBy(*PURCHASE_KEYS)
        .agg(
            count_distinct("coupon_upc").alias("codes"),
            F.min("coupon_upc").alias("code"),
        )
    )
    purchases_with_codes = purchases.join(
        candidate_codes, PURCHASE_KEYS, "left"
    ).select(
        *PURCHASE_KEYS,
        "coupon_lines",
        coalesce("codes", lit(0)).alias("codes"),
        when(col("codes") == 1, col("code")).alias("coupon_upc"),
    )
    return flag_members(
        purchases_with_codes, redemption_log.select("household_key"), "household_logged"
    )


def coupon_code_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize eligible products, matched purchases and log entries per campaign and coupon code.

    Transactions do not record coupon codes, so a line counts toward every code that covers its
    product in a matching campaign. A code with no matched lines and no log entries went unused.
    """
    tables = open_tables(spark, source)
    redeemed_products = (
        get_campaign_matches(tables)
        .groupBy("campaign", "product_id")
        .agg(count("*").alias("lines"), sum_cents().alias("sales"))
    )
    eligible_products = (
        tables["coupon"].select(*COUPON_KEY, "product_id").dropna().distinct()
    )
    log_counts = (
        tables["coupon_redempt"].groupBy(*COUPON_KEY).agg(count("*").alias("log_rows"))
    )
    return (
        splittable_join(eligible_products, redeemed_products, "campaign", "product_id")
        .groupBy(*COUPON_KEY)
        .agg(
            count("*").alias("products"),
            count("lines").alias("redeemed_products"),
            F.sum("lines").alias("matched_lines"),
            to_dollars(F.sum("sales")).alias("sales"),
        )
        .join(log_counts, COUPON_KEY, "left")
        .fillna(0)
    )
