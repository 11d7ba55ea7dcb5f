"""Tests that a delivery's lines are parsed once and written without sorting."""

from basketlens.frames import with_default_settings
from basketlens.plans.updates import publish_delivery
from basketlens.sources.csv_files import PARTITION_SETTINGS
from basketlens.sources.published_fact import PublishedFact
from tests.support import assert_rows_equal, write_tables


def test_staged_lines_are_parsed_once_for_fact_table(
    spark, tmp_path, monkeypatch, watch_stored
):
    def reads_stage(df) -> bool:
        return any("/delivery-" in path for path in df.inputFiles())

    def spy_replace(fact, rows, run) -> None:
        stage_reads.append(reads_stage(rows))
        original_replace(fact, rows, run)

    stage_reads = watch_stored(reads_stage)
    original_replace = PublishedFact.replace
    monkeypatch.setattr(PublishedFact, "replace", spy_replace)
    lines = [
        {"day": 1, "sales_value": 2.0, "coupon_disc": discount}
        for discount in (0.0, -1.0)
    ]
    source = write_tables(tmp_path / "in", transaction_data=lines)
    summary_df = publish_delivery(
        spark, source, "1", f"{tmp_path}/stage", f"{tmp_path}/prod"
    )
    assert_rows_equal(summary_df, [(1, 2, 2, 0, 4.0)])
    assert sum(stage_reads) == 1


def test_write_settings_do_not_leak_into_caller_session(spark, configure):
    configure({"spark.sql.shuffle.partitions": "3"})
    original_conf = spark.conf.getAll
    settings = PARTITION_SETTINGS | {"spark.sql.shuffle.partitions": "5"}
    with with_default_settings(spark.range(2), settings) as df:
        assert_rows_equal(df, [(0,), (1,)])
        assert PARTITION_SETTINGS.items() <= df.sparkSession.conf.getAll.items()
        assert df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
        assert spark.conf.getAll == original_conf
