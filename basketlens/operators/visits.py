"""Visits: the days on which a household shopped."""

from pyspark.sql import DataFrame

from basketlens.functions.coupons import line_total_aggs


def aggregate_household_visits(lines: DataFrame) -> DataFrame:
    """Aggregate ``line_count``, ``coupon_lines`` and ``sales`` in cents per household and day.

    The result has at most one row per household and day, regardless of the number of lines.
    """
    valid_lines = lines.dropna(subset=["household_key", "day"])
    return valid_lines.groupBy("household_key", "day").agg(*line_total_aggs())
