"""Tests that the dashboard's distinct counts are exact without a shuffle per grain."""

from basketlens.analytics.baskets import coupon_impact_kpis
from tests.support import assert_matches_definition, shuffled_rows, write_tables


def test_visits_are_not_duplicated_per_grain_before_shuffle(
    spark, tmp_path, watch_stored
):
    lines = [
        {
            "basket_id": str(i // 2),
            "household_key": str(i % 301),
            "week_no": i % 3 or None,
            "store_id": str(i % 5),
            "coupon_disc": -float(i % 7 == 0),
        }
        for i in range(1_000)
    ]
    source = write_tables(tmp_path, transaction_data=lines)
    shuffles = watch_stored(shuffled_rows)
    kpis_df = coupon_impact_kpis(spark, source)
    assert max(sum(shuffles, shuffled_rows(kpis_df))) <= len(lines)
    assert_matches_definition(kpis_df, source, "coupon_impact_kpis")
