"""Money arithmetic in integer cents.

Sums of doubles depend on the order of addition, and therefore on partitioning and task retries.
Summing integer cents is exact, and much faster than summing decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

# Maps each amount's name in reports to its source column in the purchase lines.
AMOUNT_COLUMNS = {
    "sales": "sales_value",
    "retail_disc": "retail_disc",
    "coupon_disc": "coupon_disc",
    "coupon_match_disc": "coupon_match_disc",
}


def to_cents(amount_column: str) -> Column:
    """Convert dollars to cents, rounding half away from zero. Null, NaN and infinity become 0.

    Floating-point error can make an amount such as 1.005 round the wrong way after scaling, so
    amounts near a half cent are rounded as decimals first. That is too slow to apply to every row.
    """
    dollars = f"nanvl(`{amount_column}`, 0D)"
    nearest_cents = f"rint({dollars} * 100)"
    exact_cents = f"if(abs({dollars} * 100 - {nearest_cents}) > 0.49D, rint(round({dollars}, 2) * 100), {nearest_cents})"
    return expr(f"coalesce(try_cast({exact_cents} AS bigint), 0L)")


def sum_cents(
    amount_column: str = "sales_value", where: Column | None = None
) -> Column:
    """Sum a dollar column in cents, optionally over only the rows that satisfy ``where``."""
    return (
        F.sum(to_cents(amount_column))
        if where is None
        else sum_where(to_cents(amount_column), where)
    )


def sum_where(value: Column, where: Column) -> Column:
    """Sum ``value`` over the rows in the group that satisfy ``where``, returning 0 if none match."""
    return F.sum(when(where, value).otherwise(0))


def to_dollars(cents: Column | str) -> Column:
    """Convert cents to dollars."""
    return (col(cents) if isinstance(cents, str) else cents) / 100


def columns_to_dollars(*column_names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that converts the given cent columns to dollars in place."""
    return {name: to_dollars(name) for name in column_names}
