"""Tests that streaming jobs do not broadcast household-level or product-level lookup tables."""

import pytest

from basketlens.operators.attribution import Offers
from basketlens.sources.tables import open_tables
from basketlens.streaming import campaigns
from tests.support import assert_matches_definition, get_final_plan


@pytest.fixture
def batch_plans(monkeypatch, configure) -> list[str]:
    """Run each stream as one batch and capture its plan, with AQE disabled as in stateful streaming."""
    plans = []

    def capture_plan(aggregated_df, *_):
        plans.append(get_final_plan(aggregated_df))
        return aggregated_df

    def read_batch(spark, source, table_name):
        return open_tables(spark, source)[table_name]

    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(campaigns, "open_stream", read_batch)
    monkeypatch.setattr(campaigns, "keep_current", capture_plan)
    return plans


def test_materialized_offers_are_not_broadcast(spark, awkward):
    tables = open_tables(spark, awkward)
    attributed_df = (
        Offers.from_tables(tables).stored().attribute(tables["transaction_data"])
    )
    assert "Broadcast" not in get_final_plan(attributed_df)


def test_basket_flags_do_not_broadcast_offers(spark, awkward, batch_plans):
    flags_df = campaigns.stream_basket_flags(spark, awkward)
    assert_matches_definition(flags_df, awkward, "stream_basket_flags")
    assert "Broadcast" not in batch_plans[0]


def test_responder_counts_do_not_broadcast_offers(spark, awkward, batch_plans):
    responders_df = campaigns.stream_campaign_responders(spark, awkward)
    assert_matches_definition(responders_df, awkward, "stream_campaign_responders")
    assert "Broadcast" not in batch_plans[0]
