"""Joins between the redemption log and point-of-sale purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from basketlens.operators.joins import splittable_join

VISIT_KEY = ["household_key", "day"]
COUPON_KEY = ["coupon_upc", "campaign"]


def join_redeemed_coupons(
    purchases: DataFrame, redemptions: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Return one row per purchase and matching redeemed ``coupon_upc`` and ``campaign``.

    A coupon matches if it is in ``redemptions`` for the purchase's household and day, and in
    ``coupons`` for its product. Either join can fan out: a shared card redeems many coupons a day,
    and many coupons apply to a staple product. Each purchase is joined to the side with fewer
    matches, then filtered by a semi join to the other.
    """
    redeemed = redemptions.select(*VISIT_KEY, *COUPON_KEY).dropna().distinct()
    eligible = coupons.select("product_id", *COUPON_KEY).dropna().distinct()

    redeemed_counts = redeemed.groupBy(*VISIT_KEY).agg(count("*").alias("logged_codes"))
    eligible_counts = eligible.groupBy("product_id").agg(
        count("*").alias("covering_codes")
    )
    with_counts = splittable_join(purchases, redeemed_counts, *VISIT_KEY, how="inner")
    with_counts = splittable_join(
        with_counts, eligible_counts, "product_id", how="inner"
    )
    join_visit_first = col("logged_codes") <= col("covering_codes")

    via_visit = splittable_join(
        with_counts.filter(join_visit_first), redeemed, *VISIT_KEY, how="inner"
    )
    via_visit = splittable_join(
        via_visit, eligible, "product_id", *COUPON_KEY, how="left_semi"
    )
    via_product = splittable_join(
        with_counts.filter(~join_visit_first), eligible, "product_id", how="inner"
    )
    via_product = splittable_join(
        via_product, redeemed, *VISIT_KEY, *COUPON_KEY, how="left_semi"
    )
    return via_visit.unionByName(via_product).select(*purchases.columns, *COUPON_KEY)
