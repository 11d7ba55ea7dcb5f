"""Column expressions for identifying and aggregating coupon lines."""

from pyspark.sql import Column
from pyspark.sql.functions import count, count_if, expr

from basketlens.functions.money import sum_cents


def is_coupon_line() -> Column:
    """Return true where ``coupon_disc`` is a nonzero number of either sign. Never returns null.

    Retailer discounts and coupon match discounts are ignored.
    """
    return expr(
        "coupon_disc IS NOT NULL AND coupon_disc != 0 AND NOT isnan(coupon_disc)"
    )


def line_total_aggs() -> list[Column]:
    """Return aggregate expressions for ``line_count``, ``coupon_lines`` and ``sales`` (in cents)."""
    return [
        count("*").alias("line_count"),
        count_if(is_coupon_line()).alias("coupon_lines"),
        sum_cents().alias("sales"),
    ]
