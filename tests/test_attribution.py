"""Tests for attribution and basket flags, using ten lines with hand-computed results."""

import pytest

from basketlens.functions.days import DayRange
from basketlens.operators.attribution import Matches, Offers, split_by_coupon
from basketlens.operators.baskets import BASKET_FLAG_COLUMNS, enrich_lines
from basketlens.schemas import FACT_SCHEMA
from basketlens.sources.tables import open_tables
from tests.support import assert_rows_equal, write_tables

LINE_COLUMNS = [
    "household_key",
    "basket_id",
    "day",
    "product_id",
    "sales_value",
    "coupon_disc",
]

# Each case: input line, matching campaign rows (highest precedence last) and two basket flags.
CASES = {
    "start day counts": (("h1", "b1", 10, "p1", 4.0, -1.0), ["1"], True, True),
    "same key without a coupon": (("h1", "b1", 10, "p1", 6.0, 0.0), [None], True, True),
    "end day and overlap": (("h1", "b2", 20, "p1", 5.0, -0.5), ["1", "2"], True, True),
    "two codes for a product": (
        ("h2", "b3", 12, "p2", 3.0, -0.25),
        ["1", "1"],
        True,
        True,
    ),
    "before any campaign": (("h2", "b4", 9, "p1", 2.0, -1.0), [None], True, False),
    "untargeted and no basket": (
        ("h3", None, 12, "p1", 7.0, -1.0),
        [None],
        False,
        False,
    ),
    "one day, positive discount": (("h2", "b6", 30, "p1", 8.0, 0.5), ["3"], True, True),
    "period stored backwards": (("h2", "b7", 41, "p1", 1.0, -0.5), ["4"], True, True),
    "period without an end": (("h2", "b8", 50, "p1", 2.0, -0.5), [None], True, False),
    "null discount": (("h1", "b9", 12, "p1", 9.0, None), [None], False, False),
}

# Campaign ID -> (period, targeted households, coupons).
CAMPAIGNS = {
    "1": ((10, 20), ["h1", "h2"], [("u1", "p1"), ("u3", "p2"), ("u4", "p2")]),
    "2": ((15, 25), ["h1"], [("u2", "p1")]),
    "3": ((30, 30), ["h2"], [("u5", "p1")]),
    "4": ((42, 40), ["h2"], [("u6", "p1")]),
    "5": ((50, None), ["h2"], [("u7", "p1")]),
    "6": ((60, 61), [], []),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    campaigns = CAMPAIGNS.items()
    folder = write_tables(
        tmp_path_factory.mktemp("by-hand"),
        transaction_data=[dict(zip(LINE_COLUMNS, line)) for line, *_ in CASES.values()],
        campaign_desc=[("TypeA", name, *period) for name, (period, _, _) in campaigns],
        campaign_table=[
            ("TypeA", key, name) for name, (_, keys, _) in campaigns for key in keys
        ],
        coupon=[
            (*offer, name) for name, (_, _, offers) in campaigns for offer in offers
        ],
    )
    return open_tables(spark, folder)


def test_default_policy_attributes_each_line_to_latest_campaign(tables):
    fact_df = enrich_lines(tables["transaction_data"], Offers.from_tables(tables))
    assert fact_df.schema.simpleString() == FACT_SCHEMA.simpleString()
    assert_rows_equal(
        fact_df.select(*LINE_COLUMNS, "campaign", *BASKET_FLAG_COLUMNS),
        [(*line, campaigns[-1], *flags) for line, campaigns, *flags in CASES.values()],
    )


def test_every_match_policy_returns_one_row_per_match(tables):
    fact_df = enrich_lines(
        tables["transaction_data"], Offers.from_tables(tables, Matches.EVERY)
    )
    assert_rows_equal(
        fact_df.select(*LINE_COLUMNS, "campaign", *BASKET_FLAG_COLUMNS),
        [
            (*line, name, *flags)
            for line, campaigns, *flags in CASES.values()
            for name in campaigns
        ],
    )


def test_clipping_campaigns_to_day_range_preserves_precedence(tables):
    days = DayRange(20, 30)
    lines_df = tables["transaction_data"].filter(days.holds())
    attributed_df = Offers.from_tables(tables, days=days).attribute(lines_df)
    assert_rows_equal(attributed_df.select("day", "campaign"), [(20, "2"), (30, "3")])


def test_split_by_coupon_preserves_all_lines(tables):
    coupon_df, non_coupon_df = split_by_coupon(tables["transaction_data"])
    assert (coupon_df.count(), non_coupon_df.count()) == (8, 2)
