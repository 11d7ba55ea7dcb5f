"""Tests that sketches, samples and confidence intervals stay within their error bounds."""

import math

import numpy as np
import pytest

from basketlens.analytics.estimates import (
    approx_basket_quantiles,
    approx_frequent_products,
    approx_household_reach,
    basket_sample,
    coupon_gap_interval,
)
from basketlens.sources.tables import read_lines
from tests.support import assert_rows_equal, collect_rows, run_sql


@pytest.fixture(params=["awkward", "large_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def make_repartitioned_source(spark, folder: str) -> dict:
    return {"transaction_data": read_lines(spark, folder).repartition(5, "product_id")}


def test_approx_reach_is_close_to_exact_distinct_counts(spark, folder):
    exact_rows = run_sql(
        folder,
        """SELECT
            ['department_week', 'department', 'week', 'total'][grouping(department, week_no) + 1],
            department, week_no, count(*),
            count(DISTINCT household_key), count(DISTINCT household_key) FILTER (is_coupon)
        FROM lines LEFT JOIN products USING (product_id) GROUP BY CUBE (department, week_no)""",
    )
    estimates = {
        row[:4]: row[4:] for row in collect_rows(approx_household_reach(spark, folder))
    }
    assert estimates.keys() == {row[:4] for row in exact_rows}
    expected = np.array([row[4:] for row in exact_rows])
    error = np.abs(np.array([estimates[row[:4]] for row in exact_rows]) - expected)
    assert (error <= np.maximum(0.05 * expected, 2)).all() and not error[
        expected == 0
    ].any()


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    exact_rows = run_sql(
        folder,
        """SELECT store, with_coupon, list(total::DOUBLE ORDER BY total) FROM (
            SELECT min(store_id) AS store, bool_or(is_coupon) AS with_coupon, sum(paid) AS total
            FROM lines WHERE basket_id IS NOT NULL GROUP BY basket_id
        ) GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:] for row in collect_rows(approx_basket_quantiles(spark, folder))
    }
    assert len(estimates) == len(exact_rows)
    for store, has_coupon, values in exact_rows:
        count, *quantiles = estimates[store, has_coupon]
        assert count == len(values)
        for probability, quantile in zip([0.5, 0.9, 0.99], quantiles):
            ranks = [rank for rank, value in enumerate(values, 1) if value == quantile]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def test_frequent_products_are_found_with_bounded_count_error(spark, folder):
    exact_rows = run_sql(
        folder,
        """SELECT is_coupon, product_id, count(*), sum(count(*)) OVER (PARTITION BY is_coupon)
        FROM lines WHERE product_id IS NOT NULL GROUP BY is_coupon, product_id""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(approx_frequent_products(spark, folder))
    }
    for is_coupon, product, count, total in exact_rows:
        if (is_coupon, product) in estimates:
            estimate, line_count = estimates.pop((is_coupon, product))
            assert (
                line_count == total
                and abs(estimate - count) <= 0.0005 * total <= count / 2
            )
        else:
            assert count < 0.002 * total
    assert not estimates


def test_sample_keeps_whole_baskets_and_is_deterministic(spark, folder):
    sample = collect_rows(basket_sample(spark, folder))
    weights = {row[1]: row[-1] for row in sample}
    coupon_flags = dict(
        run_sql(folder, "SELECT basket_id, basket_with_disc FROM baskets")
    )
    non_coupon_ids = [basket for basket, flag in coupon_flags.items() if not flag]
    sampled_ids = [basket for basket in non_coupon_ids if basket in weights]

    assert all(weights[basket] == 1 for basket, flag in coupon_flags.items() if flag)
    assert all(weights[basket] == 10 for basket in sampled_ids)
    assert abs(len(sampled_ids) - len(non_coupon_ids) / 10) <= 1.5 * math.sqrt(
        len(non_coupon_ids)
    )
    lines = run_sql(folder, "FROM transaction_data")
    expected = [(*line, weights[line[1]]) for line in lines if line[1] in weights]
    assert len(sample) == len(expected)
    assert_rows_equal(
        basket_sample(spark, make_repartitioned_source(spark, folder)), expected
    )


def test_confidence_interval_matches_reference_bootstrap(spark, folder):
    households = run_sql(
        folder,
        """SELECT sum(total * used), sum(used), sum(total * (1 - used)), sum(1 - used) FROM (
            SELECT min(household_key) AS owner, bool_or(is_coupon)::INT AS used, sum(paid) AS total
            FROM lines WHERE basket_id IS NOT NULL GROUP BY basket_id
        ) WHERE owner IS NOT NULL GROUP BY owner ORDER BY owner""",
    )
    count = len(households)
    resample_weights = np.random.default_rng(1).multinomial(
        count, np.full(count, 1 / count), 4_000
    )
    sums = np.vstack([np.ones(count), resample_weights]) @ np.array(households, float)
    gap, *bootstrap_gaps = sums[:, 0] / sums[:, 1] - sums[:, 2] / sums[:, 3]
    bounds = np.percentile(bootstrap_gaps, [0.5, 6, 94, 99.5])

    actual = coupon_gap_interval(spark, folder).first()
    assert (actual.households, actual.gap) == (count, pytest.approx(gap))
    assert (
        bounds[0] <= actual.gap_low <= bounds[1]
        and bounds[2] <= actual.gap_high <= bounds[3]
    )
    assert (
        coupon_gap_interval(spark, make_repartitioned_source(spark, folder)).first()
        == actual
    )


def test_coupon_gap_is_null_for_empty_input(spark, no_rows):
    assert_rows_equal(coupon_gap_interval(spark, no_rows), [(0, None, None, None)])
