"""Campaign periods, targeted households and offered products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, greatest, least

from basketlens.operators.intervals import (
    explode_days,
    sessionize_intervals,
    interval_bounds_aggs,
)


def with_campaign_periods(campaign_desc: DataFrame) -> DataFrame:
    """Add each row's period as ``first_day`` and ``last_day``.

    Reversed bounds are swapped, and rows with a null bound are dropped.
    """
    return campaign_desc.dropna(subset=["start_day", "end_day"]).withColumns(
        {
            "first_day": least("start_day", "end_day"),
            "last_day": greatest("start_day", "end_day"),
        }
    )


def _get_valid_periods(campaign_desc: DataFrame) -> DataFrame:
    return (
        with_campaign_periods(campaign_desc)
        .select("campaign", "first_day", "last_day")
        .dropna()
    )


def get_active_days(campaign_desc: DataFrame) -> DataFrame:
    """Return one row per campaign and ``day`` that falls in any of its periods."""
    return explode_days(_get_valid_periods(campaign_desc)).distinct()


def merge_campaign_periods(campaign_desc: DataFrame) -> DataFrame:
    """Merge each campaign's overlapping or adjacent periods into disjoint intervals."""
    periods = sessionize_intervals(
        _get_valid_periods(campaign_desc).distinct(), "campaign"
    )
    return (
        periods.groupBy("campaign", "spell_no")
        .agg(*interval_bounds_aggs())
        .drop("spell_no")
    )


def get_campaign_spans(campaign_desc: DataFrame) -> DataFrame:
    """Return the first and last active day of each campaign that has a valid period."""
    return (
        _get_valid_periods(campaign_desc)
        .groupBy("campaign")
        .agg(*interval_bounds_aggs())
    )


def get_campaign_contacts(campaign_table: DataFrame) -> DataFrame:
    """Return the distinct pairs of campaign and targeted household."""
    return campaign_table.select("campaign", "household_key").dropna().distinct()


def count_targeted_households(campaign_table: DataFrame) -> DataFrame:
    """Count the distinct households ``targeted`` by each campaign."""
    return (
        get_campaign_contacts(campaign_table)
        .groupBy("campaign")
        .agg(count("*").alias("targeted"))
    )


def get_offered_products(coupon: DataFrame) -> DataFrame:
    """Return the distinct pairs of campaign and product that have a coupon."""
    return coupon.select("campaign", "product_id").dropna().distinct()
