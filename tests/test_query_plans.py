"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from basketlens.analytics.baskets import coupon_basket_rate
from basketlens.analytics.campaigns import campaign_top_products
from basketlens.functions.days import DayRange
from basketlens.operators.attribution import Offers
from basketlens.operators.baskets import enrich_lines
from basketlens.plans.publishing import enrich_transactions
from basketlens.sources.storage import materialize
from basketlens.sources.tables import open_tables
from tests.support import get_final_plan

# Simulate large tables by disabling automatic broadcast joins and lowering the AQE skew thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def hot_tables(spark, large_sample):
    """Skewed tables: one basket, one household and one product each have a third of the lines."""
    tables = dict(open_tables(spark, large_sample))
    hot_keys = {
        key: when(pmod(F.hash("*", lit(key)), lit(3)) == 0, "1").otherwise(col(key))
        for key in ("basket_id", "household_key", "product_id")
    }
    lines = tables["transaction_data"].withColumns(hot_keys).repartition(8)
    return tables | {"transaction_data": materialize(lines, "hot-lines")}


def get_skew_join_keys(plan: str) -> set[str]:
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))


def test_basket_flags_use_skew_join_for_hot_basket(spark, configure, hot_tables):
    configure(LARGE_DATA_CONF)
    plan = get_final_plan(enrich_transactions(spark, hot_tables))
    assert get_skew_join_keys(plan) == {"basket_id"} and "Window" not in plan


def test_hot_household_and_product_use_skew_joins_before_group_by(
    spark, configure, hot_tables
):
    configure(LARGE_DATA_CONF)
    plan = get_final_plan(campaign_top_products(spark, hot_tables))
    assert (
        get_skew_join_keys(plan) >= {"household_key", "product_id"}
        and "Broadcast" not in plan
    )


def test_daily_run_pushes_down_day_filter_and_does_not_shuffle_lines(spark, sample):
    tables = open_tables(spark, sample)
    days = DayRange(500, 504)
    lines = tables["transaction_data"].filter(days.holds())
    fact = enrich_lines(lines, Offers.from_tables(tables, days=days))
    physical_plan = fact._jdf.queryExecution().sparkPlan()
    scans = physical_plan.collectLeaves()
    filters = [
        scans.apply(i).metadata().apply("PushedFilters") for i in range(scans.size())
    ]
    assert any(
        "GreaterThanOrEqual(day,500), LessThanOrEqual(day,504)" in text
        for text in filters
    )
    assert "BroadcastHashJoin" in physical_plan.toString()
    assert get_final_plan(fact).count("Exchange hashpartitioning") == 1


def test_report_prunes_unused_columns(spark, sample):
    plan = get_final_plan(coupon_basket_rate(spark, sample))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<basket_id:string,coupon_disc:double>"
    ]
