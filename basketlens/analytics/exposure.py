"""Household exposure to campaigns over time, and purchases made during exposure."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    sort_array,
)

from basketlens.functions.coupons import line_total_aggs
from basketlens.functions.days import DayRange
from basketlens.functions.money import to_dollars, sum_where
from basketlens.operators.campaigns import (
    get_active_days,
    with_campaign_periods,
    merge_campaign_periods,
    get_campaign_contacts,
    get_offered_products,
)
from basketlens.operators.intervals import (
    clip,
    get_day_range,
    explode_days,
    sessionize_intervals,
    interval_bounds_aggs,
)
from basketlens.operators.joins import flag_members, splittable_join
from basketlens.operators.visits import aggregate_household_visits
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables


def campaign_days(
    spark: SparkSession, source: Source, days: DayRange | None = None
) -> DataFrame:
    """Explode ``campaign_desc`` rows by day within ``days`` (default: the transaction range)."""
    tables = open_tables(spark, source)
    periods = with_campaign_periods(tables["campaign_desc"])
    days = days or get_day_range(tables["transaction_data"])
    return explode_days(clip(periods, days) if days else periods.limit(0))


def campaign_households(spark: SparkSession, source: Source) -> DataFrame:
    """Build the contact calendar: one row per campaign period, day and mailing, keeping duplicates.

    A period with no mailings keeps its days with a null household. Days are exploded after the
    join, so the large result is never shuffled. An inner join is unioned with an anti join because
    an outer join could neither broadcast the periods nor split a skewed mailing partition.
    """
    tables = open_tables(spark, source)
    periods = with_campaign_periods(tables["campaign_desc"]).select(
        "campaign", "first_day", "last_day"
    )
    mailings = tables["campaign_table"].select("campaign", "household_key")
    matched_periods = splittable_join(mailings, periods, "campaign", how="inner")
    unmatched_periods = periods.join(
        mailings.select("campaign").distinct(), "campaign", "left_anti"
    )
    calendar = explode_days(
        matched_periods.unionByName(unmatched_periods, allowMissingColumns=True)
    )
    return calendar.select("campaign", "day", "household_key")


def _build_campaign_phases(campaign_desc: DataFrame) -> DataFrame:
    """Group days by their set of active ``campaigns``; ``phase`` is each group's first day."""
    return (
        get_active_days(campaign_desc)
        .groupBy("day")
        .agg(sort_array(collect_list("campaign")).alias("campaigns"))
        .groupBy("campaigns")
        .agg(F.min("day").alias("phase"), count("*").alias("days"))
    )


def campaign_eligibility(spark: SparkSession, source: Source) -> DataFrame:
    """Count the days and products for which each mailed household had a valid coupon.

    Within a phase, households with the same campaigns are eligible for the same products, and
    products with the same campaigns are interchangeable. Comparing only the distinct campaign
    sets avoids joining households to products.
    """
    tables = open_tables(spark, source)
    phases = _build_campaign_phases(tables["campaign_desc"])
    phase_campaigns = materialize(
        phases.select("phase", "days", explode("campaigns").alias("campaign")), "phases"
    )

    def collect_campaigns_by_phase(
        df: DataFrame, key: str, output_column: str
    ) -> DataFrame:
        return (
            splittable_join(df, phase_campaigns, "campaign", how="inner")
            .groupBy(key, "phase", "days")
            .agg(sort_array(collect_list("campaign")).alias(output_column))
        )

    households = collect_campaigns_by_phase(
        get_campaign_contacts(tables["campaign_table"]), "household_key", "mailed"
    )
    products = collect_campaigns_by_phase(
        get_offered_products(tables["coupon"]), "product_id", "offering"
    )

    mailing_sets = households.select("phase", "mailed").distinct()
    product_sets = products.groupBy("phase", "offering").count()
    is_first_shared_campaign = col("campaign") == array_min(
        array_intersect("mailed", "offering")
    )
    eligible_counts = (
        mailing_sets.withColumn("campaign", explode("mailed"))
        .join(
            product_sets.withColumn("campaign", explode("offering")),
            ["phase", "campaign"],
        )
        .filter(is_first_shared_campaign)
        .groupBy("phase", "mailed")
        .agg(F.sum("count").alias("products"))
    )
    totals = (
        splittable_join(households, eligible_counts, "phase", "mailed", how="inner")
        .groupBy("household_key")
        .agg(
            F.sum("days").alias("offer_days"),
            F.sum(col("days") * col("products")).alias("product_days"),
            F.max("products").alias("peak_products"),
        )
    )
    mailed_households = (
        tables["campaign_table"].select("household_key").dropna().distinct()
    )
    return mailed_households.join(totals, "household_key", "left").fillna(0)


def campaign_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of campaigns that ran on the same days for the same households.

    Candidate pairs come from the campaign calendar, so a household is checked only against
    campaigns that overlap one of its own in time.
    """
    tables = open_tables(spark, source)
    candidate_pairs = (
        _build_campaign_phases(tables["campaign_desc"])
        .withColumn("campaign_a", explode("campaigns"))
        .withColumn("campaign_b", explode("campaigns"))
        .filter(col("campaign_a") < col("campaign_b"))
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("days").alias("overlap_days"))
    )
    contacts = get_campaign_contacts(tables["campaign_table"])
    contacts_a, contacts_b = (
        contacts.toDF(column, "household_key") for column in candidate_pairs.columns[:2]
    )
    targeted_by_a = splittable_join(
        contacts_a, candidate_pairs, "campaign_a", how="inner"
    )
    targeted_by_both = splittable_join(
        targeted_by_a, contacts_b, "campaign_b", "household_key", how="left_semi"
    )
    return targeted_by_both.groupBy(*candidate_pairs.columns).agg(
        count("*").alias("households")
    )


def active_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate transactions on each campaign's active days, for targeted and other households."""
    tables = open_tables(spark, source)
    basket_totals = (
        tables["transaction_data"]
        .groupBy("day", "household_key", "basket_id")
        .agg(*line_total_aggs())
    )
    active_day_baskets = splittable_join(
        basket_totals, get_active_days(tables["campaign_desc"]), "day", how="inner"
    )
    return (
        flag_members(
            active_day_baskets,
            get_campaign_contacts(tables["campaign_table"]),
            "targeted",
        )
        .groupBy("campaign", "targeted")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("coupon_lines").alias("coupon_lines"),
            count_distinct("basket_id").alias("baskets"),
            count_distinct("household_key").alias("households"),
            to_dollars(F.sum("sales")).alias("sales"),
        )
    )


def exposure_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each household's campaign periods into contiguous intervals (spells) with their sales.

    ``peak_campaigns`` is the maximum number of concurrent campaigns. It is computed from a running
    sum of start and end events (sweep line), which avoids exploding each household's days.
    """
    tables = open_tables(spark, source)
    periods = merge_campaign_periods(tables["campaign_desc"])
    exposures = splittable_join(
        get_campaign_contacts(tables["campaign_table"]),
        periods,
        "campaign",
        how="inner",
    )
    boundary_events = expr(
        "stack(2, bigint(first_day), 1, last_day + 1L, -1) AS (moment, step)"
    )
    active_count = F.sum("step").over(
        Window.partitionBy("household_key").orderBy("moment")
    )
    spells = (
        sessionize_intervals(exposures, "household_key")
        .select("*", boundary_events)
        .withColumn("running", active_count)
        .groupBy("household_key", "spell_no")
        .agg(
            *interval_bounds_aggs(),
            count_distinct("campaign").alias("campaigns"),
            F.max("running").alias("peak_campaigns"),
        )
        .drop("spell_no")
    )
    in_spell = col("day").between(col("first_day"), col("last_day"))
    return (
        spells.join(
            aggregate_household_visits(tables["transaction_data"]),
            "household_key",
            "left",
        )
        .groupBy(*spells.columns)
        .agg(to_dollars(sum_where(col("sales"), in_spell)).alias("sales"))
    )
