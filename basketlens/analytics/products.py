"""Sales and coupon discount reports across the product hierarchy.

Lines with unknown products are included in the sales reports with null product attributes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    lit,
    log,
    posexplode,
    rank,
    regr_sxx,
    regr_sxy,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.money import (
    AMOUNT_COLUMNS,
    to_dollars,
    columns_to_dollars,
    sum_cents,
    sum_where,
)
from basketlens.operators.baskets import filter_basket_lines
from basketlens.operators.dimensions import get_basket_items, with_product_attributes
from basketlens.sources.tables import Source, open_tables, read_lines

HIERARCHY_COLUMNS = ["department", "commodity_desc", "sub_commodity_desc"]

# Minimum sum of squared log-price deviations. Below this, prices vary too little to fit a slope.
MIN_PRICE_VARIATION = 1e-6


def department_sales_share(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by their share of total sales; ties share a rank."""
    tables = open_tables(spark, source)
    product_sales = (
        tables["transaction_data"].groupBy("product_id").agg(sum_cents().alias("sales"))
    )
    department_sales = (
        with_product_attributes(product_sales, tables["product"], "department")
        .groupBy("department")
        .agg(F.sum("sales").alias("sales"))
    )
    # Unpartitioned windows are safe here because there is only one row per department.
    rank_window = Window.orderBy(desc("sales"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return department_sales.withColumns(
        {
            "share": try_divide("sales", F.sum("sales").over(total_window)),
            "sales_rank": rank().over(rank_window),
        }
    ).withColumns(columns_to_dollars("sales"))


def department_coupon_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare average spend per department between baskets with and without a coupon.

    The coupon may have been used in any department. Averages include only baskets with at least
    one line in the department.
    """
    tables = open_tables(spark, source)
    basket_departments = (
        with_product_attributes(
            filter_basket_lines(tables["transaction_data"]),
            tables["product"],
            "department",
        )
        .groupBy("basket_id", "department")
        .agg(sum_cents().alias("sales"), bool_or(is_coupon_line()).alias("has_coupon"))
        .withColumn("flag", bool_or("has_coupon").over(Window.partitionBy("basket_id")))
    )
    department_totals = basket_departments.groupBy("department").agg(
        count_if("flag").alias("baskets_with"),
        count_if(~col("flag")).alias("baskets_without"),
        sum_where(col("sales"), col("flag")).alias("sales_with"),
        sum_where(col("sales"), ~col("flag")).alias("sales_without"),
    )
    avg_cents_with_coupon = try_divide("sales_with", "baskets_with")
    avg_cents_without_coupon = try_divide("sales_without", "baskets_without")
    return department_totals.select(
        "department",
        "baskets_with",
        "baskets_without",
        try_divide(to_dollars("sales_with"), "baskets_with").alias("avg_with"),
        try_divide(to_dollars("sales_without"), "baskets_without").alias("avg_without"),
        (avg_cents_with_coupon > avg_cents_without_coupon).alias("is_higher"),
    )


def product_hierarchy_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales and coupon sales from sub-commodities (``depth`` 3) to the grand total (0)."""
    tables = open_tables(spark, source)
    lines = tables["transaction_data"]
    products = tables["product"]
    product_totals = lines.groupBy("product_id").agg(
        lit(0).alias("from_depth"),
        count("*").alias("line_count"),
        sum_cents().alias("sales"),
        sum_cents(where=is_coupon_line()).alias("coupon_sales"),
    )
    basket_counts = _additive_basket_counts(
        get_basket_items(lines, products, *HIERARCHY_COLUMNS)
    )
    measures = ["line_count", "baskets", "sales", "coupon_sales"]

    depth = col("depth")
    parent_sales = F.sum("sales").over(
        Window.partitionBy(depth, *_hierarchy_columns_at_depth(depth - 1).values())
    )
    return (
        with_product_attributes(product_totals, products, *HIERARCHY_COLUMNS)
        .unionByName(basket_counts, allowMissingColumns=True)
        .withColumn(
            "depth", explode(sequence("from_depth", lit(len(HIERARCHY_COLUMNS))))
        )
        .withColumns(_hierarchy_columns_at_depth(depth))
        .groupBy(depth, *HIERARCHY_COLUMNS)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measures))
        .withColumn("parent_share", when(depth > 0, try_divide("sales", parent_sales)))
        .withColumns(columns_to_dollars("sales", "coupon_sales"))
    )


def _hierarchy_columns_at_depth(depth: Column) -> dict[str, Column]:
    """Return the hierarchy columns, with levels deeper than ``depth`` set to null."""
    return {
        name: when(depth >= level, col(name))
        for level, name in enumerate(HIERARCHY_COLUMNS, 1)
    }


def _additive_basket_counts(lines: DataFrame) -> DataFrame:
    """Compute ``baskets`` counts per sub-commodity that are additive at ``from_depth`` and deeper.

    Each basket's sub-commodities are sorted, and each is counted from the first depth at which it
    differs from the previous one. This shuffles the lines once, whereas a distinct count would
    shuffle them once per depth.
    """
    baskets = lines.groupBy("basket_id").agg(
        sort_array(collect_set(struct(*HIERARCHY_COLUMNS))).alias("leaves")
    )
    exploded_leaves = baskets.select(
        "leaves", posexplode("leaves").alias("place", "leaf")
    )
    previous_leaf = get("leaves", col("place") - 1)
    from_depth = when(col("place") == 0, 0)
    for depth, name in enumerate(HIERARCHY_COLUMNS, start=1):
        from_depth = from_depth.when(
            ~previous_leaf[name].eqNullSafe(col("leaf")[name]), depth
        )
    leaf_depths = exploded_leaves.select("leaf.*", from_depth.alias("from_depth"))
    return leaf_depths.groupBy(*leaf_depths.columns).agg(count("*").alias("baskets"))


def manufacturer_coupon_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the three discount types for each manufacturer and brand with any coupon lines."""
    tables = open_tables(spark, source)
    lines = tables["transaction_data"]
    coupon_household = when(is_coupon_line(), col("household_key")).alias(
        "coupon_household"
    )
    product_household_totals = lines.groupBy("product_id", coupon_household).agg(
        count("*").alias("line_count"),
        count_if(is_coupon_line()).alias("coupon_lines"),
        *(sum_cents(column).alias(name) for name, column in AMOUNT_COLUMNS.items()),
    )
    total_coupon_disc = lines.agg(sum_cents("coupon_disc")).scalar()
    return (
        with_product_attributes(
            product_household_totals, tables["product"], "manufacturer", "brand"
        )
        .groupBy("manufacturer", "brand")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("coupon_lines").alias("coupon_lines"),
            count_distinct("coupon_household").alias("coupon_households"),
            *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
        )
        .filter(col("coupon_lines") > 0)
        .withColumn("coupon_share", try_divide("coupon_disc", total_coupon_disc))
        .withColumns(columns_to_dollars(*AMOUNT_COLUMNS))
    )


def coupon_trial_repeat(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the repeat purchase rate per product, split by whether the trial used a coupon.

    A trial is the first day a household bought the product, and a repeat is a purchase on a later
    day without a coupon. Returns and lines with a zero or null quantity are excluded.
    """
    purchase_lines = (
        read_lines(spark, source)
        .dropna(subset=["household_key", "product_id", "day"])
        .filter(col("quantity") > 0)
    )
    trial_day = F.min("day")
    first_coupon_day = F.min(when(is_coupon_line(), col("day")))
    last_full_price_day = F.max(when(~is_coupon_line(), col("day")))
    return (
        purchase_lines.groupBy("product_id", "household_key")
        .agg(
            trial_day.eqNullSafe(first_coupon_day).alias("coupon_trial"),
            (last_full_price_day > trial_day).alias("repeats"),
        )
        .groupBy("product_id", "coupon_trial")
        .agg(count("*").alias("triers"), count_if("repeats").alias("repeaters"))
        .withColumn("repeat_rate", col("repeaters") / col("triers"))
    )


def discount_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate price elasticity per commodity by regressing log weekly units on log price paid.

    The regression uses only within-product variation, so price differences between products are
    not mistaken for a price effect. The slope is null where prices did not vary.
    """
    tables = open_tables(spark, source)
    has_valid_sales = (col("sales_value") > 0) & (col("sales_value") < float("inf"))
    weekly_observations = (
        tables["transaction_data"]
        .dropna(subset=["product_id", "week_no"])
        .filter((col("quantity") > 0) & has_valid_sales)
        .groupBy("product_id", "week_no")
        .agg(
            log(F.sum("quantity")).alias("units"),
            log(F.sum("sales_value") / F.sum("quantity")).alias("price"),
        )
    )
    product_stats = weekly_observations.groupBy("product_id").agg(
        count("*").alias("observations"),
        regr_sxy("units", "price").alias("covariation"),
        regr_sxx("units", "price").alias("variation"),
    )
    price_variation = F.sum("variation")
    slope = when(
        price_variation >= MIN_PRICE_VARIATION, F.sum("covariation") / price_variation
    )
    return (
        with_product_attributes(product_stats, tables["product"], "commodity_desc")
        .dropna(subset="commodity_desc")
        .groupBy("commodity_desc")
        .agg(
            count("*").alias("products"),
            F.sum("observations").alias("observations"),
            slope.alias("elasticity"),
        )
    )
