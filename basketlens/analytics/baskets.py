"""Coupon dashboard metrics comparing baskets with and without coupons."""

from collections.abc import Mapping
from itertools import compress, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    try_divide,
    when,
)

from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.days import is_valid_hhmm, day_of_week
from basketlens.functions.money import (
    AMOUNT_COLUMNS,
    to_dollars,
    columns_to_dollars,
    sum_cents,
)
from basketlens.operators.attribution import Offers
from basketlens.operators.baskets import (
    BASKET_FLAG_COLUMNS,
    aggregate_baskets,
    flag_campaign_baskets,
    flag_coupon_baskets,
    filter_basket_lines,
)
from basketlens.operators.dimensions import with_demographics
from basketlens.operators.joins import splittable_join
from basketlens.schemas import DATASET_SCHEMAS
from basketlens.session import get_task_count_for_rows
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables, read_lines

DEMOGRAPHIC_COLUMNS = [
    name for name in DATASET_SCHEMAS["hh_demographic"].names if name != "household_key"
]
WEEKS_PER_YEAR = 52


def _unit_and_amount_aggs() -> list[Column]:
    units = coalesce(F.sum("quantity"), lit(0)).alias("units")
    return [
        units,
        *(sum_cents(column).alias(name) for name, column in AMOUNT_COLUMNS.items()),
    ]


def basket_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per basket with its size, value, discounts, and coupon and campaign flags.

    If a basket's lines have conflicting household keys or days, the minimum of each is used.
    """
    tables = open_tables(spark, source)
    lines = filter_basket_lines(tables["transaction_data"])
    totals = lines.groupBy("basket_id").agg(
        F.min("household_key").alias("household_key"),
        F.min("day").alias("day"),
        count("*").alias("line_count"),
        *_unit_and_amount_aggs(),
        bool_or(is_coupon_line()).alias("basket_with_disc"),
    )
    # Count distinct products separately to shuffle two columns per line instead of all the totals.
    product_counts = lines.groupBy("basket_id").agg(
        count_distinct("product_id").alias("products")
    )
    size_columns = ["line_count", "products", "units"]
    return (
        flag_campaign_baskets(
            totals.join(product_counts, "basket_id"), lines, Offers.from_tables(tables)
        )
        .withColumns(columns_to_dollars(*AMOUNT_COLUMNS))
        .select(
            "basket_id",
            "household_key",
            "day",
            *size_columns,
            *AMOUNT_COLUMNS,
            *BASKET_FLAG_COLUMNS,
        )
    )


def basket_value_by_coupon(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the average value of baskets with and without a coupon."""
    return (
        aggregate_baskets(read_lines(spark, source))
        .groupBy("basket_with_disc")
        .agg(count("*").alias("baskets"), to_dollars(F.sum("sales")).alias("sales"))
        .withColumn("avg_basket_value", col("sales") / col("baskets"))
    )


def _coupon_rate_aggs() -> list[Column]:
    basket_count = count("*")
    coupon_basket_count = count_if("basket_with_disc")
    return [
        basket_count.alias("baskets"),
        coupon_basket_count.alias("coupon_baskets"),
        try_divide(coupon_basket_count, basket_count).alias("coupon_rate"),
    ]


def coupon_basket_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the share of baskets that contain at least one coupon."""
    return aggregate_baskets(read_lines(spark, source)).agg(*_coupon_rate_aggs())


def hourly_coupon_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate basket counts, coupon rate and sales by day of week and hour of day.

    A basket's timestamp comes from its earliest line with a day and a valid time. Baskets with no
    such line are grouped into one row with null ``week_day`` and ``hour_of_day``.
    """
    day_and_time = col("day").cast("long") * 10_000 + col("trans_time")
    earliest_time = F.min(when(is_valid_hhmm(col("trans_time")), day_and_time)).alias(
        "moment"
    )
    day = floor(col("moment") / 10_000)
    time = pmod("moment", lit(10_000))
    return (
        aggregate_baskets(read_lines(spark, source), earliest_time)
        .groupBy(
            day_of_week(day).alias("week_day"),
            (time / 100).cast("int").alias("hour_of_day"),
        )
        .agg(*_coupon_rate_aggs(), to_dollars(F.sum("sales")).alias("sales"))
    )


def compute_coupon_kpis(lines: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Compute KPIs for coupon baskets and all other lines, for every combination of dimensions.

    ``dimensions`` maps each dimension name to its column in ``lines``. ``grain`` concatenates the
    names a row is grouped by, or is ``total``, which distinguishes subtotals from null values.
    Distinct counts are exact at each grain: visits are repartitioned by basket or household into
    partitions of a fixed target size, and only then exploded across the grains.
    """
    columns = list(dimensions.values())
    flag_column = "basket_with_disc"
    visits = lines.groupBy("basket_id", "household_key", *columns).agg(
        count("*").alias("line_count"), *_unit_and_amount_aggs()
    )
    visits = materialize(flag_coupon_baskets(visits, lines), "flagged-visits")
    grouping_masks = list(product([True, False], repeat=len(dimensions)))
    grains = [
        "_".join(compress(dimensions, mask)) or "total" for mask in grouping_masks
    ]
    num_partitions = get_task_count_for_rows(
        lines.sparkSession, visits.count() * len(grains)
    )
    group_columns = ["grain_no", *columns, flag_column]

    def explode_grains(df: DataFrame) -> DataFrame:
        grain_ids = list(range(len(grains)))
        masked_columns = {
            column: when(col("grain_no").isin(*compress(grain_ids, mask)), col(column))
            for column, mask in zip(columns, zip(*grouping_masks))
        }
        return df.withColumn("grain_no", explode(lit(grain_ids))).withColumns(
            masked_columns
        )

    sum_aggs = (
        F.sum(name).alias(name) for name in ["line_count", "units", *AMOUNT_COLUMNS]
    )
    partial_totals = explode_grains(
        visits.groupBy(*columns, flag_column).agg(*sum_aggs)
    )
    for name, key in {"baskets": "basket_id", "households": "household_key"}.items():
        keyed_visits = (
            visits.select(key, *columns, flag_column)
            .dropna(subset=key)
            .repartition(num_partitions, key)
        )
        partial_counts = (
            explode_grains(keyed_visits)
            .distinct()
            .select(*group_columns, lit(1).alias(name))
        )
        partial_totals = partial_totals.unionByName(
            partial_counts, allowMissingColumns=True
        )

    measures = ["line_count", "baskets", "households", "units", *AMOUNT_COLUMNS]
    return (
        partial_totals.groupBy(*group_columns)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measures))
        .select(
            lit(grains)[col("grain_no")].alias("grain"),
            *columns,
            flag_column,
            *measures,
        )
        .withColumns(columns_to_dollars(*AMOUNT_COLUMNS))
    )


def coupon_impact_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute KPIs for coupon baskets and all other lines by week and store, with subtotals."""
    return compute_coupon_kpis(
        read_lines(spark, source), {"week": "week_no", "store": "store_id"}
    )


def demographic_coupon_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare coupon and non-coupon baskets for each value of each demographic attribute.

    Households without demographics are grouped under null, so each attribute covers all sales.
    """
    tables = open_tables(spark, source)
    household_totals = _preaggregate_by_household(tables["transaction_data"])
    enriched_totals = with_demographics(
        household_totals, tables["hh_demographic"], *DEMOGRAPHIC_COLUMNS
    )
    basket_count = F.sum("own_baskets") + count_distinct("shared_basket")
    return (
        enriched_totals.unpivot(
            household_totals.columns,
            DEMOGRAPHIC_COLUMNS,
            "attribute_name",
            "attribute_value",
        )
        .groupBy("attribute_name", "attribute_value", "basket_with_disc")
        .agg(
            count_distinct("household_key").alias("households"),
            basket_count.alias("baskets"),
            to_dollars(F.sum("sales")).alias("sales"),
        )
        .withColumn("avg_basket_value", try_divide("sales", "baskets"))
    )


def _preaggregate_by_household(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines to about two rows per household, preserving exact basket counts.

    Single-household baskets are additive and are counted in ``own_baskets``. Only the rare baskets
    that span households keep their ID, in ``shared_basket``, for a later distinct count.
    """
    household_baskets = lines.groupBy("basket_id", "household_key").agg(
        sum_cents().alias("sales"), bool_or(is_coupon_line()).alias("has_coupon")
    )
    flagged_baskets = (
        filter_basket_lines(household_baskets)
        .groupBy("basket_id")
        .agg(
            bool_or("has_coupon").alias("basket_with_disc"),
            (count("*") > 1).alias("shared"),
        )
        .filter(col("basket_with_disc") | col("shared"))
    )
    shared_basket_id = when(col("shared"), col("basket_id")).alias("shared_basket")
    return (
        splittable_join(household_baskets, flagged_baskets, "basket_id")
        .fillna(False)
        .groupBy("household_key", "basket_with_disc", shared_basket_id)
        .agg(
            count_if(isnotnull("basket_id") & ~col("shared")).alias("own_baskets"),
            F.sum("sales").alias("sales"),
        )
    )


def store_week_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly store sales with rolling, cumulative and prior-year sales and coupon share.

    Windows use range frames on the week number, so a week with no transactions does not shift them.
    """
    weekly_sales = (
        read_lines(spark, source)
        .dropna(subset=["store_id", "week_no"])
        .groupBy("store_id", "week_no")
        .agg(
            sum_cents().alias("sales"),
            sum_cents(where=is_coupon_line()).alias("coupon_sales"),
        )
    )
    store_window = Window.partitionBy("store_id").orderBy(col("week_no").cast("long"))
    rolling_window = store_window.rangeBetween(-3, 0)
    prior_year_window = store_window.rangeBetween(-WEEKS_PER_YEAR, -WEEKS_PER_YEAR)
    sales = F.sum("sales")
    coupon_sales = F.sum("coupon_sales")
    return weekly_sales.withColumns(
        {
            "sales_4w": to_dollars(sales.over(rolling_window)),
            "coupon_share_4w": try_divide(
                coupon_sales.over(rolling_window), sales.over(rolling_window)
            ),
            "sales_to_date": to_dollars(sales.over(store_window)),
            "sales_year_before": to_dollars(sales.over(prior_year_window)),
        }
    ).withColumns(columns_to_dollars("sales", "coupon_sales"))
