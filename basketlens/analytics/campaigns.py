"""Campaign dashboard metrics: reach, response and sales per campaign."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    try_divide,
)

from basketlens.functions.money import (
    to_dollars,
    columns_to_dollars,
    sum_cents,
    sum_where,
)
from basketlens.operators.attribution import (
    get_contact_responses,
    get_attributed_lines,
    build_contact_history,
    get_campaign_matches,
)
from basketlens.operators.baskets import aggregate_baskets, filter_basket_lines
from basketlens.operators.campaigns import (
    get_active_days,
    count_targeted_households,
    get_campaign_spans,
    get_campaign_contacts,
    get_offered_products,
)
from basketlens.operators.dimensions import (
    get_campaign_types,
    with_demographics,
    with_product_attributes,
)
from basketlens.operators.joins import splittable_join
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables


def campaign_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute reach, response, baskets, sales and discount per campaign; each line counts once."""
    tables = open_tables(spark, source)
    campaign_totals = (
        get_attributed_lines(tables)
        .groupBy("campaign")
        .agg(
            count_distinct("household_key").alias("responders"),
            count_distinct("basket_id").alias("baskets"),
            F.count("*").alias("line_count"),
            to_dollars(sum_cents()).alias("sales"),
            to_dollars(sum_cents("coupon_disc")).alias("coupon_disc"),
        )
    )
    return (
        get_campaign_types(tables["campaign_desc"])
        .join(count_targeted_households(tables["campaign_table"]), "campaign", "left")
        .join(campaign_totals, "campaign", "left")
        .fillna(0)
        .select(
            "campaign",
            "description",
            "targeted",
            "responders",
            try_divide("responders", "targeted").alias("response_rate"),
            "baskets",
            "line_count",
            "sales",
            "coupon_disc",
        )
    )


def campaign_response_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative response per campaign and active day, including days with no response."""
    tables = open_tables(spark, source)
    new_responders = (
        get_campaign_matches(tables)
        .groupBy("campaign", "household_key")
        .agg(F.min("day").alias("day"))
        .groupBy("campaign", "day")
        .agg(F.count("*").alias("new_responders"))
    )
    campaign_window = Window.partitionBy("campaign").orderBy("day")
    cumulative_responders = F.sum("new_responders").over(campaign_window)
    return (
        get_active_days(tables["campaign_desc"])
        .join(new_responders, ["campaign", "day"], "left")
        .join(count_targeted_households(tables["campaign_table"]), "campaign", "left")
        .fillna(0)
        .select(
            "campaign",
            "day",
            row_number().over(campaign_window).alias("day_no"),
            "new_responders",
            cumulative_responders.alias("responders_to_date"),
            try_divide(cumulative_responders, "targeted").alias("response_rate"),
        )
    )


def campaign_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each campaign's incremental spend per household using difference-in-differences.

    The campaign period is compared with a pre-period of equal length, for targeted shoppers and a
    control group of all other shoppers. Controls are never enumerated per campaign: their metrics
    are the overall totals minus those of the targeted group.
    """
    tables = open_tables(spark, source)
    daily_spend = (
        tables["transaction_data"]
        .dropna(subset="household_key")
        .groupBy("household_key", "day")
        .agg(sum_cents().alias("sales"))
    )
    daily_spend = materialize(daily_spend, "household-spend")

    day = col("day")
    first_day = col("first_day").cast("long")
    last_day = col("last_day")
    pre_period_start = 2 * first_day - last_day - 1
    spans = get_campaign_spans(tables["campaign_desc"])

    def period_sales_aggs(prefix: str) -> list[Column]:
        return [
            sum_where(col("sales"), day.between(pre_period_start, first_day - 1)).alias(
                f"{prefix}_before"
            ),
            sum_where(col("sales"), day.between(first_day, last_day)).alias(
                f"{prefix}_during"
            ),
        ]

    overall_totals = (
        spans.withColumn("day", explode(sequence(pre_period_start, last_day)))
        .join(
            daily_spend.groupBy("day").agg(F.sum("sales").alias("sales")), "day", "left"
        )
        .groupBy("campaign")
        .agg(*period_sales_aggs("all"))
    )
    targeted_totals = (
        splittable_join(
            get_campaign_contacts(tables["campaign_table"]),
            spans,
            "campaign",
            how="inner",
        )
        .join(daily_spend, "household_key")
        .groupBy("campaign")
        .agg(
            count_distinct("household_key").alias("targeted"), *period_sales_aggs("own")
        )
    )
    household_count = daily_spend.agg(count_distinct("household_key")).scalar()
    totals = overall_totals.join(targeted_totals, "campaign", "left").fillna(0)
    totals = totals.withColumn("controls", household_count - col("targeted"))

    def targeted_mean(period: str) -> Column:
        return try_divide(to_dollars(f"own_{period}"), "targeted").alias(
            f"targeted_{period}"
        )

    def control_mean(period: str) -> Column:
        sales = to_dollars(col(f"all_{period}") - col(f"own_{period}"))
        return try_divide(sales, "controls").alias(f"control_{period}")

    means = [
        targeted_mean("before"),
        targeted_mean("during"),
        control_mean("before"),
        control_mean("during"),
    ]
    lift = expr(
        "(targeted_during - targeted_before) - (control_during - control_before)"
    )
    return totals.select("campaign", "targeted", "controls", *means).withColumn(
        "lift", lift
    )


def campaign_basket_halo(spark: SparkSession, source: Source) -> DataFrame:
    """Split each campaign's basket sales into own, other-campaign and unattributed (halo) sales."""
    tables = open_tables(spark, source)
    attributed_sales = (
        filter_basket_lines(get_attributed_lines(tables))
        .groupBy("basket_id", "campaign")
        .agg(sum_cents().alias("own"))
        .withColumn("attributed", F.sum("own").over(Window.partitionBy("basket_id")))
    )
    return (
        attributed_sales.join(
            aggregate_baskets(tables["transaction_data"]), "basket_id"
        )
        .groupBy("campaign")
        .agg(
            F.count("*").alias("baskets"),
            to_dollars(F.sum("own")).alias("own_sales"),
            to_dollars(F.sum("attributed") - F.sum("own")).alias(
                "other_campaign_sales"
            ),
            to_dollars(F.sum("sales") - F.sum("attributed")).alias("halo_sales"),
            (to_dollars(F.sum("sales")) / F.count("*")).alias("avg_basket_value"),
        )
    )


def campaign_top_products(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by attributed sales for each campaign."""
    rank_window = Window.partitionBy("campaign").orderBy(desc("sales"), "product_id")
    return (
        get_attributed_lines(open_tables(spark, source))
        .groupBy("campaign", "product_id")
        .agg(
            F.count("*").alias("line_count"),
            count_distinct("household_key").alias("households"),
            sum_cents().alias("sales"),
        )
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= count)
        .withColumns(columns_to_dollars("sales"))
        .select(
            "campaign",
            "product_rank",
            "product_id",
            "line_count",
            "households",
            "sales",
        )
    )


def campaign_department_uptake(spark: SparkSession, source: Source) -> DataFrame:
    """Count the offered products bought with each campaign's coupons, by department."""
    tables = open_tables(spark, source)
    redeemed_products = (
        get_campaign_matches(tables)
        .groupBy("campaign", "product_id")
        .agg(sum_cents().alias("sales"))
    )
    offers = get_offered_products(tables["coupon"]).join(
        redeemed_products, ["campaign", "product_id"], "left"
    )
    return (
        with_product_attributes(offers, tables["product"], "department")
        .groupBy("campaign", "department")
        .agg(
            F.count("*").alias("offered_products"),
            F.count("sales").alias("redeemed_products"),
            (F.count("sales") / F.count("*")).alias("uptake"),
            to_dollars(coalesce(F.sum("sales"), lit(0))).alias("sales"),
        )
    )


def _compute_response_rate(responses: DataFrame, *group_columns: str) -> DataFrame:
    return (
        responses.groupBy(*group_columns)
        .agg(F.count("*").alias("contacts"), count_if("answered").alias("answered"))
        .withColumn("response_rate", col("answered") / col("contacts"))
    )


def campaign_type_audience_response(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the response rate by campaign type, age group and income group."""
    tables = open_tables(spark, source)
    campaign_types = get_campaign_types(tables["campaign_desc"])
    responses = splittable_join(
        get_contact_responses(tables), campaign_types, "campaign", how="inner"
    )
    enriched_responses = with_demographics(
        responses, tables["hh_demographic"], "age_desc", "income_desc"
    )
    return _compute_response_rate(
        enriched_responses, "description", "age_desc", "income_desc"
    )


def campaign_fatigue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the response rate by contact number and whether the household responded before."""
    return _compute_response_rate(
        build_contact_history(open_tables(spark, source)),
        "contact_no",
        "answered_before",
    )
