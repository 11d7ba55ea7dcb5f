"""Tests for reports on small datasets with hand-calculated expected results."""

from datetime import datetime

import pytest

from basketlens.jobs import JOBS
from tests.support import assert_rows_equal, write_tables

# Two overlapping campaigns: household "a" is in both, "b" in the first and "c" in the second.
CAMPAIGNS = {
    "campaign_desc": [("TypeA", "1", 11, 20), ("TypeB", "2", 16, 25)],
    "campaign_table": [(None, *contact) for contact in ("a1", "a2", "b1", "c2")],
    "coupon": [("u", "p", "1"), ("u", "q", "1"), ("v", "q", "2"), ("v", "r", "2")],
}


def make_line(
    household: str, day: int, sales: float = 1.0, product: str = "p", **overrides
) -> dict:
    base_fields = {
        "household_key": household,
        "day": day,
        "sales_value": sales,
        "product_id": product,
    }
    return base_fields | {"quantity": 1} | overrides


@pytest.fixture
def report(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def test_campaign_lift_is_difference_in_differences(report):
    lines = [
        make_line("a", 5, 10),
        make_line("a", 12, 30),
        make_line("b", 10, 10),
        make_line("c", 1, 8),
    ]
    lines += [make_line("c", 20, 10), make_line("d", 99, 50)]
    result_df = report("campaign_lift", transaction_data=lines, **CAMPAIGNS).filter(
        "campaign = '1'"
    )
    assert_rows_equal(result_df, [("1", 2, 2, 10.0, 15.0, 4.0, 5.0, 4.0)])


def test_eligibility_deduplicates_offered_products_per_day(report):
    expected = [("a", 15, 5 * 2 + 5 * 3 + 5 * 2, 3), ("b", 10, 20, 2), ("c", 10, 20, 2)]
    assert_rows_equal(report("campaign_eligibility", **CAMPAIGNS), expected)


def test_overlapping_campaigns_merge_into_one_exposure_interval(report):
    lines = [
        make_line("a", 10, 1),
        make_line("a", 18, 2),
        make_line("a", 25, 4),
        make_line("b", 21, 8),
    ]
    assert_rows_equal(
        report("exposure_spells", transaction_data=lines, **CAMPAIGNS),
        [("a", 11, 25, 2, 2, 6.0), ("b", 11, 20, 1, 1, 0.0), ("c", 16, 25, 1, 1, 0.0)],
    )


def test_removal_effect_is_share_of_conversion_probability_lost(report):
    # Transition probabilities: start -> 1 is 2/3, start -> 2 is 1/3, 1 -> 2 is 1/2, 2 -> conversion is 1/2.
    lines = [make_line("a", 22, product="r", coupon_disc=-1.0)]
    result_df = report("campaign_removal_effect", transaction_data=lines, **CAMPAIGNS)
    assert_rows_equal(result_df, [("1", 2, 0, 0.5), ("2", 2, 1, 1.0)])


def test_control_weights_match_audience_age_distribution(report):
    ages = dict(a="young", b="young", c="young", d="old", e="old", f="old")
    result_df = report(
        "balanced_control_weights",
        hh_demographic=[
            {"household_key": key, "age_desc": age} for key, age in ages.items()
        ],
        campaign_table=[(None, key, "1") for key in "abd"],
    )
    assert_rows_equal(
        result_df, [("1", "young", None, 1, 2, 2.0), ("1", "old", None, 2, 1, 0.5)]
    )


def test_constant_sales_show_no_shift_when_post_period_is_truncated(report):
    lines = [make_line("b", day, 5) for day in range(1, 23)]
    assert_rows_equal(
        report("campaign_sales_shift", transaction_data=lines, **CAMPAIGNS),
        [("1", "offered", 50.0, 50.0, 10.0, 10, 10, 2, 5.0, 5.0, 5.0)],
    )


def test_return_matches_only_latest_purchase(report):
    lines = [make_line("a", day, coupon_disc=-day / 10) for day in (1, 2, 3)]
    lines += [
        make_line("b", 1, coupon_disc=-1.0),
        make_line("b", 2),
        make_line("c", -25, coupon_disc=-1.0),
    ]
    lines += [make_line(household, 4, quantity=-1) for household in "abc"]
    assert_rows_equal(
        report("returned_coupon_purchases", transaction_data=lines),
        [("a", 3, 1, -0.3, 1 / 3), ("b", 1, 0, 0.0, 0.0), ("c", 1, 0, 0.0, 0.0)],
    )


def test_store_that_stops_reporting_has_open_feed_gap(report):
    store_days = {"steady": range(1, 31), "silent": [*range(1, 5), *range(6, 12)]}
    lines = [
        make_line("a", day, store_id=store)
        for store in store_days
        for day in store_days[store]
    ]
    assert_rows_equal(
        report("store_feed_gaps", transaction_data=lines),
        [("silent", 5, 5, False, 0.25), ("silent", 12, 30, True, 19 * 0.25)],
    )


def test_day_is_incomplete_until_last_late_line_arrives(report):
    arrivals = [(1, "03 23:00"), (1, "04 23:59"), (1, "07 00:00"), (2, "05 12:00")]
    feed = [
        make_line("a", day, received_at=datetime.fromisoformat(f"2021-01-{time}"))
        for day, time in arrivals
    ]
    result_df = report("late_line_profile", transaction_feed=feed)
    assert_rows_equal(result_df, [(0, 3, 0, 3.0, 0.75, 0.5), (3, 1, 0, 1.0, 1.0, 1.0)])


def test_duplicate_count_excludes_first_occurrence(report):
    lines = [make_line("a", 1, 2.5)] * 3 + [make_line("b", 1), make_line("a", 2)]
    assert_rows_equal(
        report("repeated_lines", transaction_data=lines), [(1, None, 4, 2, 5.0, 0.5)]
    )


def test_consistency_violations_are_counted_per_rule(report):
    lines = [
        make_line("a", 8, week_no=1),
        make_line("a", 8, -1, trans_time=1260),
        make_line("a", 8, quantity=0),
    ]
    result_df = report("line_consistency_checks", transaction_data=lines)
    assert_rows_equal(result_df, [(None, 3, 1, 1, 1, 1, 0, 0)])


def test_line_is_attributed_to_every_matching_coupon_code(report):
    result_df = report(
        "coupon_code_performance",
        transaction_data=[make_line("a", 18, 3, "q", coupon_disc=-1.0)],
        coupon_redempt=[("a", 18, "v", "2")],
        **CAMPAIGNS,
    )
    assert_rows_equal(
        result_df, [("u", "1", 2, 1, 1, 3.0, 0), ("v", "2", 2, 1, 1, 3.0, 1)]
    )


def test_repurchase_after_coupon_brand_switch_counts_as_retained(report):
    lines = [
        make_line("a", 1),
        make_line("a", 2, 1, "q", coupon_disc=-1.0),
        make_line("a", 3, 1, "q"),
    ]
    products = [
        {"product_id": key, "manufacturer": key, "commodity_desc": "tea"}
        for key in "pq"
    ]
    assert_rows_equal(
        report("coupon_brand_switching", transaction_data=lines, product=products),
        [("q", True, 1, 1, 1, 1, 1.0, 1.0), ("q", False, 1, 0, 0, 0, 0.0, None)],
    )
