"""Side effects of coupons: cannibalization, stockpiling, brand switching and product returns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.days import period_number
from basketlens.functions.money import to_dollars, sum_cents, sum_where
from basketlens.operators.campaigns import (
    get_campaign_spans,
    get_campaign_contacts,
    get_offered_products,
)
from basketlens.operators.dimensions import with_product_attributes
from basketlens.operators.intervals import day_bounds_aggs
from basketlens.operators.joins import flag_members, splittable_join
from basketlens.sources.tables import Source, open_tables, read_lines

# Offset of each comparison period from the campaign start, in campaign lengths.
PERIOD_OFFSETS = {"before": -1, "during": 0, "after": 1}

# Range join bucket size. Purchases join only campaigns whose comparison periods overlap their bucket.
JOIN_BUCKET_DAYS = 28


def campaign_sales_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure whether a campaign added sales or only shifted them between products or weeks.

    The audience's sales in equal-length periods before, during and after the campaign are split
    by ``product_group``: ``offered``, ``same_commodity`` as an offered product, or ``other``. A
    drop in ``same_commodity`` during the campaign indicates substitution, and a drop in ``offered``
    afterwards indicates stockpiling. A period can extend past either end of the data, so each also
    reports its observed ``days`` and ``daily`` sales. Use the daily sales for comparisons; they
    are null if the period has no observed days.
    """
    tables = open_tables(spark, source)
    lines = tables["transaction_data"]
    campaign_spans = get_campaign_spans(tables["campaign_desc"])
    offered_products = get_offered_products(tables["coupon"])
    offered_commodities = with_product_attributes(
        offered_products, tables["product"], "commodity_desc"
    ).drop("product_id")

    first_day = col("first_day").cast("long")
    duration = col("last_day") - first_day + 1
    bucket_bounds = (
        period_number(day, JOIN_BUCKET_DAYS)
        for day in (first_day - duration, first_day + 2 * duration - 1)
    )
    campaign_buckets = campaign_spans.withColumn(
        "period", explode(sequence(*bucket_bounds))
    )
    audiences = splittable_join(
        get_campaign_contacts(tables["campaign_table"]), campaign_buckets, "campaign"
    )
    purchases = (
        lines.groupBy("household_key", "product_id", "day")
        .agg(sum_cents().alias("sales"))
        .withColumn("period", period_number(col("day"), JOIN_BUCKET_DAYS))
    )
    period_offset = floor((col("day") - first_day) / duration)
    sales = col("sales")
    product_sales = (
        splittable_join(purchases, audiences, "household_key", "period", how="inner")
        .filter(period_offset.isin(*PERIOD_OFFSETS.values()))
        .groupBy("campaign", "product_id")
        .agg(
            *(
                sum_where(sales, period_offset == offset).alias(name)
                for name, offset in PERIOD_OFFSETS.items()
            )
        )
    )
    product_sales = with_product_attributes(
        product_sales, tables["product"], "commodity_desc"
    )
    product_group = when(col("offered"), "offered").when(
        col("related"), "same_commodity"
    )
    data_bounds = lines.agg(struct(*day_bounds_aggs())).scalar()

    def count_observed_days(offset: int) -> Column:
        start = first_day + offset * duration
        end = least(start + duration - 1, data_bounds["last_day"])
        return greatest(end - greatest(start, data_bounds["first_day"]) + 1, lit(0))

    return (
        flag_members(
            flag_members(product_sales, offered_products, "offered"),
            offered_commodities,
            "related",
        )
        .groupBy("campaign", product_group.otherwise("other").alias("product_group"))
        .agg(
            *(to_dollars(F.sum(name)).alias(f"sales_{name}") for name in PERIOD_OFFSETS)
        )
        .join(campaign_spans, "campaign")
        .withColumns(
            {
                f"days_{name}": count_observed_days(offset)
                for name, offset in PERIOD_OFFSETS.items()
            }
        )
        .withColumns(
            {
                f"daily_{name}": try_divide(f"sales_{name}", f"days_{name}")
                for name in PERIOD_OFFSETS
            }
        )
        .drop("first_day", "last_day")
    )


def coupon_brand_switching(spark: SparkSession, source: Source) -> DataFrame:
    """Compute brand switching and retention rates per manufacturer, with and without a coupon.

    Purchases are keyed by household, commodity, manufacturer and day, excluding the household's
    first purchase day in the commodity. A purchase is a switch if the previous purchase day in the
    commodity included only other manufacturers. The household stayed if its next purchase day in
    the commodity includes the same manufacturer again.
    """
    tables = open_tables(spark, source)
    purchase_lines = tables["transaction_data"].filter(col("quantity") > 0)
    partition_keys = ["household_key", "commodity_desc"]
    purchases = (
        with_product_attributes(
            purchase_lines, tables["product"], "manufacturer", "commodity_desc"
        )
        .dropna(subset=[*partition_keys, "manufacturer", "day"])
        .groupBy(*partition_keys, "manufacturer", "day")
        .agg(bool_or(is_coupon_line()).alias("with_coupon"))
        .withColumn(
            "trip",
            dense_rank().over(Window.partitionBy(*partition_keys).orderBy("day")),
        )
    )
    trip_number = col("trip")
    manufacturer_window = Window.partitionBy(*partition_keys, "manufacturer").orderBy(
        "trip"
    )
    flagged_purchases = purchases.withColumns(
        {
            "switched": ~lag(trip_number)
            .over(manufacturer_window)
            .eqNullSafe(trip_number - 1),
            "repeated": lead(trip_number)
            .over(manufacturer_window)
            .eqNullSafe(trip_number + 1),
            "followed": trip_number
            < F.max(trip_number).over(Window.partitionBy(*partition_keys)),
        }
    )
    is_switch = col("switched")
    return (
        flagged_purchases.filter(trip_number > 1)
        .groupBy("manufacturer", "with_coupon")
        .agg(
            count("*").alias("purchases"),
            count_if(is_switch).alias("switches"),
            count_if(is_switch & col("followed")).alias("followed_switches"),
            count_if(is_switch & col("repeated")).alias("stayed"),
        )
        .withColumn("switch_rate", col("switches") / col("purchases"))
        .withColumn("stay_rate", try_divide("stayed", "followed_switches"))
    )


def returned_coupon_purchases(
    spark: SparkSession, source: Source, within_days: int = 28
) -> DataFrame:
    """Count each household's coupon purchases that were returned within ``within_days`` days.

    These purchases received a discount but were later reversed, so a high rate suggests misuse.
    Purchases are keyed by product and day, and a return is a line of that product with a negative
    quantity. Each return is matched only to the household's latest purchase of the product on or
    before the return day, whether or not that purchase used a coupon.
    """
    key_columns = ["household_key", "product_id"]
    lines = read_lines(spark, source).dropna(subset=[*key_columns, "day"])
    is_coupon_purchase = is_coupon_line() & (col("quantity") > 0)
    coupon_purchase_keys = (
        lines.filter(is_coupon_purchase).select(*key_columns).distinct()
    )
    daily_activity = (
        splittable_join(lines, coupon_purchase_keys, *key_columns, how="left_semi")
        .groupBy(*key_columns, "day")
        .agg(
            count_if(is_coupon_purchase).alias("coupon_lines"),
            sum_cents("coupon_disc", where=is_coupon_purchase).alias("coupon_disc"),
            F.min(when(col("quantity") > 0, col("day"))).alias("purchase_day"),
            F.min(when(col("quantity") < 0, col("day"))).alias("return_day"),
        )
    )
    same_or_later_days_window = Window.partitionBy(*key_columns).orderBy(desc("day"))
    later_days_window = same_or_later_days_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    return_cutoff_day = least(
        col("day").cast("long") + within_days,
        F.min("purchase_day").over(later_days_window) - 1,
    )
    is_returned = col("came_back")
    return (
        daily_activity.withColumn(
            "came_back",
            F.min("return_day").over(same_or_later_days_window) <= return_cutoff_day,
        )
        .filter(col("coupon_lines") > 0)
        .groupBy("household_key")
        .agg(
            count("*").alias("coupon_purchases"),
            count_if(is_returned).alias("returned_purchases"),
            to_dollars(sum_where(col("coupon_disc"), is_returned)).alias(
                "returned_coupon_disc"
            ),
        )
        .withColumn("return_rate", col("returned_purchases") / col("coupon_purchases"))
    )
