"""Basket aggregates and flags. A basket is the purchase lines sharing a non-null ``basket_id``.

Flags are aggregated per basket and joined back. A window function would do this in one step, but
it would sort all lines of an oversized basket, or with a null ``basket_id``, in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, lit, size

from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.money import sum_cents
from basketlens.operators.attribution import Offers, split_by_coupon
from basketlens.operators.joins import flag_members, splittable_join
from basketlens.operators.screening import split_by_bloom_filter
from basketlens.sources.storage import materialize

BASKET_FLAG_COLUMNS = ["basket_with_disc", "basket_with_camp"]

# Up to about this many coupon lines, Spark broadcasts the flags and avoids shuffling the lines.
FEW_COUPON_LINES = 50_000


def filter_basket_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``basket_id``."""
    return lines.filter(col("basket_id").isNotNull())


def get_matching_basket_ids(lines: DataFrame, condition: Column) -> DataFrame:
    """Return the distinct ``basket_id`` values of the lines that satisfy ``condition``."""
    return filter_basket_lines(lines).filter(condition).select("basket_id").distinct()


def aggregate_baskets(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per basket with ``sales`` in cents, ``basket_with_disc`` and ``extra_aggs``."""
    return (
        filter_basket_lines(lines)
        .groupBy("basket_id")
        .agg(
            sum_cents().alias("sales"),
            bool_or(is_coupon_line()).alias("basket_with_disc"),
            *extra_aggs,
        )
    )


def flag_coupon_baskets(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``basket_with_disc`` to ``df``: whether ``lines`` has a coupon line in the basket."""
    return flag_members(
        df, get_matching_basket_ids(lines, is_coupon_line()), "basket_with_disc"
    )


def flag_campaign_baskets(df: DataFrame, lines: DataFrame, offers: Offers) -> DataFrame:
    """Add ``basket_with_camp`` to ``df``: whether a coupon line in the basket matches an offer."""
    matched = offers.match(lines.filter(is_coupon_line()))
    return flag_members(
        df, get_matching_basket_ids(matched, size("matches") > 0), "basket_with_camp"
    )


def assemble_fact(
    attributed_lines: DataFrame, non_coupon_lines: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Union attributed coupon lines with non-coupon lines and add the basket flags.

    ``basket_with_disc`` marks every line of a basket with a coupon line and ``basket_with_camp``
    every line of a basket with a campaign; both are false if ``basket_id`` is null. The ``within``
    columns identify separate loads, whose baskets must be flagged independently.

    When there are many coupon lines, a Bloom filter limits the join to lines that may share a
    basket with one. ``attributed_lines`` is read several times, so it should be materialized.
    """
    basket_keys = [*within, "basket_id"]
    flags = (
        filter_basket_lines(attributed_lines)
        .groupBy(*basket_keys)
        .agg(bool_or(isnotnull("campaign")).alias("basket_with_camp"))
        .withColumn("basket_with_disc", lit(True))
    )

    def union_and_flag(other_lines: DataFrame) -> DataFrame:
        lines = attributed_lines.unionByName(other_lines, allowMissingColumns=True)
        return splittable_join(lines, flags, *basket_keys)

    coupon_line_count = attributed_lines.count()
    if coupon_line_count <= FEW_COUPON_LINES:
        flagged = union_and_flag(non_coupon_lines)
    else:
        candidates, unmatched = split_by_bloom_filter(
            non_coupon_lines,
            filter_basket_lines(attributed_lines),
            "basket_id",
            coupon_line_count,
        )
        flagged = union_and_flag(candidates).unionByName(
            unmatched, allowMissingColumns=True
        )
    return flagged.fillna(False, BASKET_FLAG_COLUMNS).select(
        *attributed_lines.columns, *BASKET_FLAG_COLUMNS
    )


def enrich_lines(
    lines: DataFrame, offers: Offers, within: Sequence[str] = ()
) -> DataFrame:
    """Turn purchase lines into fact rows by adding ``campaign`` and the two basket flags.

    Coupon lines are a small subset, so they are attributed eagerly and materialized. This avoids
    matching them again for the flags and gives Spark their size before it plans the join. Flags
    small enough to broadcast are joined without shuffling the lines; otherwise the join needs one
    shuffle of little more than the coupon baskets.
    """
    coupon_lines, non_coupon_lines = split_by_coupon(lines)
    attributed_lines = materialize(offers.attribute(coupon_lines), "attributed-lines")
    return assemble_fact(attributed_lines, non_coupon_lines, within)
