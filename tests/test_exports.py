"""Tests that day ranges are exported in a single pass, without sorting the lines."""

from basketlens.plans.exports import export_day_ranges
from tests.support import assert_matches_definition, write_tables


def test_exports_unsorted_days_directly_beyond_open_writer_limit(
    spark, tmp_path, watch_stored
):
    days = [*range(-56, 2_000, 28)] * 2 + [None]
    lines = [{"day": day, "basket_id": str(i)} for i, day in enumerate(days)]
    source = write_tables(tmp_path / "in", transaction_data=lines)
    materialized = watch_stored(repr)
    totals_df = export_day_ranges(spark, source, str(tmp_path / "out"))
    assert_matches_definition(totals_df, source, "export_day_ranges")
    assert materialized == []
