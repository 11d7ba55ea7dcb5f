"""Campaign attribution diagnostics for coupon purchases, and alternative attribution models."""

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    arrays_zip,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    when,
)

from basketlens.frames import collect_bounded, create_local_df
from basketlens.functions.money import (
    to_dollars,
    columns_to_dollars,
    sum_cents,
    sum_where,
)
from basketlens.operators.attribution import (
    Matches,
    Offers,
    build_contact_history,
    get_coupon_lines,
    attribute_coupon_lines,
    count_coupon_purchases,
    matched_campaigns,
    get_campaign_matches,
)
from basketlens.operators.campaigns import get_campaign_spans
from basketlens.operators.intervals import day_bounds_aggs
from basketlens.schemas import BIGINT, DOUBLE, TEXT, build_schema
from basketlens.sources.tables import Source, open_tables

# A Markov chain over n campaigns has at most about n * n / 2 transitions; this allows n = 1,400.
MAX_DISTINCT_TRANSITIONS = 1_000_000
REMOVAL_EFFECTS_SCHEMA = build_schema(
    campaign=TEXT, paths=BIGINT, successes=BIGINT, removal_effect=DOUBLE
)


def attribute_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """List all candidate campaigns for each coupon purchase to expose ambiguous attribution."""
    tables = open_tables(spark, source)
    purchases = count_coupon_purchases(tables["transaction_data"])
    campaigns = matched_campaigns()
    return (
        Offers.from_tables(tables)
        .match(purchases)
        .select(
            *purchases.columns,
            size(campaigns).cast("long").alias("candidates"),
            when(size("matches") > 0, array_join(campaigns, ",")).alias(
                "campaign_list"
            ),
        )
    )


def attribution_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the coupon lines that match a campaign, precede all campaigns or are unmatched."""
    tables = open_tables(spark, source)
    first_campaign_day = (
        get_campaign_spans(tables["campaign_desc"]).agg(F.min("first_day")).scalar()
    )
    status = (
        when(isnotnull("campaign"), "attributed")
        .when(col("day") < first_campaign_day, "before_first_campaign")
        .otherwise("unmatched")
    )
    return (
        attribute_coupon_lines(tables)
        .withColumn("status", status)
        .groupBy("status")
        .agg(
            count("*").alias("line_count"),
            to_dollars(sum_cents("coupon_disc")).alias("coupon_disc"),
            *day_bounds_aggs(),
        )
    )


def attribution_inflation(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the rows and sales that join fan-out adds to a fact table with one row per match.

    Coupon lines are grouped by ``match_rows`` and by the number of distinct ``campaigns`` matched,
    which separates overlapping campaigns from multiple coupon codes and duplicate input rows.
    """
    tables = open_tables(spark, source)
    match_rows = aggregate(
        "matches.copies", lit(0).cast("long"), lambda acc, x: acc + x
    )
    duplicates_per_line = greatest(col("match_rows") - 1, lit(0))
    return (
        Offers.from_tables(tables, Matches.EVERY)
        .match(get_coupon_lines(tables))
        .groupBy(
            match_rows.alias("match_rows"),
            size(matched_campaigns()).cast("long").alias("campaigns"),
        )
        .agg(count("*").alias("line_count"), sum_cents().alias("sales"))
        .withColumn("extra_rows", col("line_count") * duplicates_per_line)
        .withColumn("extra_sales", col("sales") * duplicates_per_line)
        .withColumns(columns_to_dollars("sales", "extra_sales"))
    )


def expired_coupon_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return each unmatched coupon purchase with its most recently expired offer.

    ``campaign`` and ``days_late`` are null if the household had never been offered the product.
    """
    tables = open_tables(spark, source)
    purchases = count_coupon_purchases(tables["transaction_data"]).dropna()
    with_started_offers = Offers.from_tables(tables).made_to(
        purchases, lambda period: period["first_day"] <= col("day")
    )
    latest_offer = array_max(arrays_zip("matches.last_day", "matches.campaign"))
    with_latest_offer = with_started_offers.select(
        *purchases.columns,
        latest_offer["campaign"].alias("campaign"),
        (col("day") - latest_offer["last_day"]).alias("days_late"),
    )
    return with_latest_offer.filter(isnull("days_late") | (col("days_late") > 0))


def shared_credit_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Split each coupon sale equally among its matching campaigns (linear attribution).

    ``sole_sales`` and ``matched_sales`` are the lower and upper bounds on a campaign's sales under
    any attribution rule.
    """
    candidate_count = col("candidates")
    return (
        get_campaign_matches(open_tables(spark, source))
        .groupBy("campaign", "candidates")
        .agg(count("*").alias("lines"), sum_cents().alias("sales"))
        .groupBy("campaign")
        .agg(
            F.sum("lines").alias("matched_lines"),
            to_dollars(F.sum("sales")).alias("matched_sales"),
            to_dollars(sum_where(col("sales"), candidate_count == 1)).alias(
                "sole_sales"
            ),
            F.sum(col("lines") / candidate_count).alias("shared_lines"),
            to_dollars(F.sum(col("sales") / candidate_count)).alias("shared_sales"),
        )
    )


def campaign_removal_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each campaign's removal effect: the share of first redemptions lost without it.

    A household's path is its sequence of campaigns, up to the first one it responds to.
    Spark counts the transitions across all paths. The resulting Markov chain has one state per
    campaign, regardless of the number of households, and is solved on the driver.
    """
    contact_window = Window.partitionBy("household_key").orderBy("contact_no")
    transitions = (
        build_contact_history(open_tables(spark, source))
        .filter(~col("answered_before"))
        .withColumn("previous", lag("campaign").over(contact_window))
        .groupBy("first_day", "campaign", "previous")
        .agg(count("*").alias("paths"), count_if("answered").alias("successes"))
    )
    effects = _compute_removal_effects(
        collect_bounded(transitions, MAX_DISTINCT_TRANSITIONS, "kinds of step")
    )
    return create_local_df(spark, effects, REMOVAL_EFFECTS_SCHEMA)


def _compute_removal_effects(transitions: list[Row]) -> list[tuple]:
    """Solve the Markov chain for each campaign's removal effect, with None as the start state.

    Transitions only lead to later campaigns, so the chain is acyclic. The loss from removing a
    campaign is therefore the probability of reaching it times the probability of success from it.
    """
    transitions = sorted(transitions, key=lambda row: (row.first_day, row.campaign))
    paths, successes = Counter(), Counter()
    for row in transitions:
        paths[row.campaign] += row.paths
        successes[row.campaign] += row.successes
    campaigns = list(paths)
    paths[None] = sum(row.paths for row in transitions if row.previous is None)

    p_reach = defaultdict(float, {None: 1.0})
    for row in transitions:
        p_reach[row.campaign] += p_reach[row.previous] * row.paths / paths[row.previous]
    p_success = defaultdict(
        float, {name: successes[name] / paths[name] for name in campaigns}
    )
    for row in reversed(transitions):
        p_success[row.previous] += (
            p_success[row.campaign] * row.paths / paths[row.previous]
        )

    p_overall = p_success[None]
    effects = {
        name: p_reach[name] * p_success[name] / p_overall if p_overall else None
        for name in campaigns
    }
    return [(name, paths[name], successes[name], effects[name]) for name in campaigns]
