"""Attribution of coupon purchases to the campaigns that offered them.

A purchase matches a campaign that targeted its household, had a coupon for its product and was
active on the purchase day. A table of all such combinations would be far larger than the
purchases. Instead, each purchase is joined to two lookups, one row per household with its campaign
periods and one row per product with its campaigns, and the two collections are intersected. Each
holds a campaign calendar entry at most once, even with duplicate inputs, and the joins never fan out.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    map_from_entries,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from basketlens.functions.coupons import is_coupon_line
from basketlens.functions.days import DayRange
from basketlens.operators.campaigns import (
    with_campaign_periods,
    get_campaign_spans,
    get_campaign_contacts,
)
from basketlens.operators.intervals import clip
from basketlens.operators.joins import flag_members, salted_join, splittable_join
from basketlens.schemas import LINES_SCHEMA
from basketlens.sources.storage import materialize
from basketlens.sources.tables import ModelTables, Tables

# Fields of a match struct. Their order determines precedence among competing campaigns.
PERIOD_FIELDS = ["start_day", "campaign", "first_day", "last_day"]


class Matches(StrEnum):
    """How to attribute a coupon line that has multiple matches."""

    ONE = "one"
    """Keep one row so sales are not double-counted. Choose the match with the latest stored start
    day, breaking ties by the highest campaign."""

    EVERY = "every"
    """Emit one row per combination of period, mailing and coupon row."""


@dataclass(frozen=True)
class Offers:
    """Household and product lookups built from the three campaign tables."""

    by_household: DataFrame
    by_product: DataFrame
    matches: Matches
    join: Callable[[DataFrame, DataFrame, str], DataFrame] = splittable_join

    @classmethod
    def from_tables(
        cls, tables: Tables, policy: Matches = Matches.ONE, days: DayRange | None = None
    ) -> "Offers":
        """Build the lookups from ``tables``, optionally limited to campaigns active in ``days``."""

        def select_with_copies(df: DataFrame, *columns: str) -> DataFrame:
            non_null = df.select(*columns).dropna()
            if policy == Matches.ONE:
                return non_null.withColumn("copies", lit(1))
            return non_null.groupBy(*columns).agg(count("*").alias("copies"))

        calendar = with_campaign_periods(tables["campaign_desc"])
        periods = select_with_copies(
            clip(calendar, days) if days else calendar, *PERIOD_FIELDS
        )

        mailings = select_with_copies(
            tables["campaign_table"], "household_key", "campaign"
        )
        household_periods = splittable_join(
            mailings.withColumnRenamed("copies", "mailings"),
            periods,
            "campaign",
            how="inner",
        )
        period = struct(
            *PERIOD_FIELDS, (col("copies") * col("mailings")).alias("copies")
        )

        coupons = select_with_copies(tables["coupon"], "product_id", "campaign")
        valid_coupons = splittable_join(coupons, calendar, "campaign", how="left_semi")
        coupon_rows = map_from_entries(collect_set(struct("campaign", "copies")))

        return cls(
            household_periods.groupBy("household_key").agg(
                collect_set(period).alias("periods")
            ),
            valid_coupons.groupBy("product_id").agg(coupon_rows.alias("coupon_rows")),
            policy,
        )

    def stored(self) -> "Offers":
        """Materialize both lookups for reuse across batches.

        The merge hints prevent broadcasting. The collections repeat a few campaigns and compress
        well, so Spark's file-based size estimate would be far below their size in memory.
        """
        return replace(
            self,
            by_household=materialize(self.by_household, "household-offers").hint(
                "merge"
            ),
            by_product=materialize(self.by_product, "product-offers").hint("merge"),
        )

    def salted(self, ways: int) -> "Offers":
        """Salt both lookup joins into ``ways`` buckets, for when Spark cannot split skewed keys."""
        return replace(self, join=partial(salted_join, ways=ways))

    def made_to(
        self, purchases: DataFrame, period_filter: Callable[[Column], Column]
    ) -> DataFrame:
        """Add ``matches``: the periods in which each row's product was offered to its household.

        ``period_filter`` selects the periods to consider. Each match has the ``PERIOD_FIELDS`` and
        ``copies``, which under ``Matches.EVERY`` is the number of input row combinations
        that produced it. The array is empty, never null, when nothing matches.
        """

        def get_coupon_count(period: Column) -> Column:
            return try_element_at("coupon_rows", period["campaign"])

        matches = F.filter(
            "periods",
            lambda period: period_filter(period) & get_coupon_count(period).isNotNull(),
        )
        if self.matches == Matches.EVERY:
            matches = transform(
                matches,
                lambda match: match.withField(
                    "copies", match["copies"] * get_coupon_count(match)
                ),
            )
        with_periods = self.join(purchases, self.by_household, "household_key")
        with_offers = self.join(with_periods, self.by_product, "product_id")
        return with_offers.select(
            *purchases.columns, coalesce(matches, array()).alias("matches")
        )

    def match(self, purchases: DataFrame) -> DataFrame:
        """Add ``matches``: the offers that were active on each row's ``day``."""
        return self.made_to(
            purchases,
            lambda period: col("day").between(period["first_day"], period["last_day"]),
        )

    def attribute(self, purchases: DataFrame) -> DataFrame:
        """Add ``campaign``, which is null for rows without a match."""
        matched = self.match(purchases)
        if self.matches == Matches.ONE:
            top_campaign = array_max("matches")["campaign"]
            return matched.select(*purchases.columns, top_campaign.alias("campaign"))
        return (
            matched.withColumn("match", explode_outer("matches"))
            .withColumn("copy_no", explode_outer(sequence(lit(1), col("match.copies"))))
            .select(*purchases.columns, "match.campaign")
        )


def matched_campaigns() -> Column:
    """Return the distinct campaigns in ``matches``, in ascending order."""
    return sort_array(array_distinct("matches.campaign"))


def split_by_coupon(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into coupon and non-coupon lines; every line appears in exactly one result."""
    return lines.filter(is_coupon_line()), lines.filter(~is_coupon_line())


def get_coupon_lines(tables: Tables) -> DataFrame:
    """Return the purchase lines on which a coupon was used."""
    return tables["transaction_data"].filter(is_coupon_line())


def count_coupon_purchases(lines: DataFrame) -> DataFrame:
    """Count ``coupon_lines`` per household, product and day, including groups with null keys."""
    return (
        lines.filter(is_coupon_line())
        .groupBy("household_key", "product_id", "day")
        .agg(count("*").alias("coupon_lines"))
    )


def attribute_coupon_lines(tables: Tables) -> DataFrame:
    """Return one row per coupon line with its attributed ``campaign``, or null if unmatched.

    For ``ModelTables``, read the precomputed attribution from the fact table.
    """
    if isinstance(tables, ModelTables):
        return tables.fact.filter(is_coupon_line()).select(
            *LINES_SCHEMA.names, "campaign"
        )
    return Offers.from_tables(tables).attribute(get_coupon_lines(tables))


def get_attributed_lines(tables: Tables) -> DataFrame:
    """Return one row per matched coupon line with its attributed ``campaign``."""
    return attribute_coupon_lines(tables).dropna(subset="campaign")


def get_campaign_matches(tables: Tables) -> DataFrame:
    """Return one row per coupon line and matching ``campaign``, with a ``candidates`` count."""
    matched = Offers.from_tables(tables).match(get_coupon_lines(tables))
    return matched.select(
        "*",
        size(matched_campaigns()).alias("candidates"),
        explode(matched_campaigns()).alias("campaign"),
    ).drop("matches")


def get_contact_responses(tables: Tables) -> DataFrame:
    """Return each campaign and targeted household, flagged ``answered`` if a coupon line matches."""
    responses = get_campaign_matches(tables).select("campaign", "household_key")
    return flag_members(
        get_campaign_contacts(tables["campaign_table"]), responses, "answered"
    )


def build_contact_history(tables: Tables) -> DataFrame:
    """Return ``get_contact_responses`` for campaigns that ran, with their span and contact order.

    ``contact_no`` numbers each household's contacts from 1 by first active day, then campaign.
    ``answered_before`` is true if the household responded to an earlier contact.
    """
    spans = get_campaign_spans(tables["campaign_desc"])
    household_window = Window.partitionBy("household_key").orderBy(
        "first_day", "campaign"
    )
    preceding_window = household_window.rowsBetween(Window.unboundedPreceding, -1)
    return splittable_join(
        get_contact_responses(tables), spans, "campaign", how="inner"
    ).withColumns(
        {
            "contact_no": row_number().over(household_window),
            "answered_before": count_if("answered").over(preceding_window) > 0,
        }
    )
