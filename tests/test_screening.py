"""Tests that lines from non-coupon baskets are added to the fact table without a shuffle."""

import pytest

from basketlens.operators import baskets, screening
from basketlens.plans.publishing import enrich_transactions
from tests.support import assert_matches_definition, assert_rows_equal, shuffled_rows


def test_basket_flag_join_shuffles_only_coupon_baskets(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    campaign_expr = "if(id < 100, 'c', NULL) AS campaign"
    attributed_lines = spark.range(60_000).selectExpr(
        "string(id) AS basket_id", campaign_expr
    )
    non_coupon_lines = spark.range(600_000).selectExpr(
        "string(nullif(id, 0)) AS basket_id"
    )
    fact = baskets.assemble_fact(attributed_lines, non_coupon_lines)
    assert max(shuffled_rows(fact)) < 200_000
    assert_rows_equal(
        fact.groupBy(*baskets.BASKET_FLAG_COLUMNS).count(),
        [(True, True, 199), (True, False, 119_800), (False, False, 540_001)],
    )


@pytest.mark.parametrize("max_words", [1, screening.MAX_WORDS])
def test_fact_is_exact_at_any_bloom_filter_saturation(
    spark, awkward, monkeypatch, max_words
):
    monkeypatch.setattr(baskets, "FEW_COUPON_LINES", 0)
    monkeypatch.setattr(screening, "MAX_WORDS", max_words)
    assert_matches_definition(
        enrich_transactions(spark, awkward), awkward, "enrich_transactions"
    )
