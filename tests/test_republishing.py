"""Tests for day overwrites, nightly incremental loads and reporting on the published model."""

import pytest
from pyspark.sql.functions import explode, expr, lit

from basketlens.analytics.campaigns import campaign_performance, campaign_top_products
from basketlens.analytics.redemptions import derived_redemptions
from basketlens.functions.days import DayRange, DaySet
from basketlens.operators.attribution import Matches
from basketlens.plans.audit import stale_days
from basketlens.plans.backfill import backfill
from basketlens.plans.model_reports import write_model_reports
from basketlens.plans.publishing import (
    PublishRun,
    PublishError,
    open_model,
    publish_model,
    read_published,
    retry_publish,
)
from basketlens.plans.refresh import refresh_days
from basketlens.plans.updates import publish_delivery, publish_reloaded_days
from basketlens.schemas import FACT_SCHEMA
from basketlens.sources import published_fact
from basketlens.sources.published_fact import PublishedFact, Run
from basketlens.sources.tables import open_tables
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    collect_rows,
    run_sql,
    unreadable,
    write_tables,
)

BASE_LINE = {
    "household_key": "h",
    "product_id": "p",
    "basket_id": "b",
    "sales_value": 1.0,
}
TWO_CAMPAIGNS = {
    "campaign_desc": [("TypeA", "1", 1, 9), ("TypeA", "2", 2, 9)],
    "campaign_table": [(None, "h", "1"), (None, "h", "2")],
    "coupon": [("u", "p", "1"), ("u", "p", "2")],
}


def replace(
    fact: PublishedFact, days: DayRange, store_expr: str, *row_days: int
) -> None:
    """Overwrite ``days`` with one row per day in ``row_days``; ``store_expr`` sets ``store_id``."""
    null_df = fact.spark.range(1).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA)
    )
    df = null_df.withColumn("day", explode(lit(list(row_days)).cast("array<int>")))
    fact.replace(df.withColumn("store_id", expr(store_expr)), Run(days, Matches.ONE))


def collect_day_store_pairs(fact: PublishedFact) -> list[tuple]:
    return sorted(collect_rows(fact.read().select("day", "store_id")))


def test_replace_overwrites_days_and_rewrites_only_affected_partitions(spark, tmp_path):
    fact = PublishedFact(spark, str(tmp_path))
    replace(fact, DayRange(1, 60), "'a'", 1, 30, 31, 60)
    replace(fact, DayRange(1, 61), "'b'", 1, 30, 31, 60, 61)
    assert fact.runs() == [Run(DayRange(1, 61), "one")]

    with unreadable(
        tmp_path / "transactions", lambda path: path.parent.name != "from_day=29"
    ):
        replace(fact, DayRange(30, 30), "'c'", 30)
    assert collect_day_store_pairs(fact) == [
        (1, "b"),
        (30, "c"),
        (31, "b"),
        (60, "b"),
        (61, "b"),
    ]

    replace(fact, DaySet.of([1, 30, 61]), "'d'", 1, 61)
    assert collect_day_store_pairs(fact) == [(1, "d"), (31, "b"), (60, "b"), (61, "d")]
    assert [path.name for path in (tmp_path / "transactions").iterdir()] == [
        "day1-day61_transactions.csv"
    ]


def test_failed_write_preserves_existing_files(spark, tmp_path):
    fact = PublishedFact(spark, str(tmp_path))
    replace(fact, DayRange(1, 3), "'a'", 1, 2, 3)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="broken"):
        replace(fact, DayRange(2, 2), "if(day = 2, raise_error('broken'), 'b')", 2)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_partition_swap_is_completed_on_next_read(
    spark, tmp_path, monkeypatch, moves
):
    fact = PublishedFact(spark, str(tmp_path))
    rename = published_fact.rename
    completed_renames = []
    replace(fact, DayRange(1, 3), "'a'", 1, 2, 3)

    def rename_until_interrupted(*args) -> None:
        if len(completed_renames) == moves:
            raise InterruptedError
        completed_renames.append(rename(*args))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(published_fact, "rename", rename_until_interrupted)
        replace(fact, DayRange(2, 2), "'b'", 2)
    assert collect_day_store_pairs(fact) == [(1, "a"), (2, "b"), (3, "a")]


def test_republish_adds_new_day_and_counts_lines_with_null_day(spark, tmp_path):
    lines = [BASE_LINE | {"day": day} for day in (1, 2, None, None)]
    root = str(tmp_path / "model")
    publish_model(spark, write_tables(tmp_path / "in", transaction_data=lines), root)
    source = write_tables(tmp_path / "in", transaction_data=[BASE_LINE | {"day": 3}])
    assert_rows_equal(
        publish_model(spark, source, root).select("day"), [(1,), (2,), (3,)]
    )
    assert PublishRun(spark, source, root).undated_lines() == 2

    mtimes_before = get_file_mtimes(tmp_path / "model")
    for incompatible_job in (refresh_days, backfill):
        with pytest.raises(ValueError, match="another kind of job"):
            incompatible_job(spark, source, root)
    assert get_file_mtimes(tmp_path / "model") == mtimes_before


def test_reloaded_days_are_published_from_latest_batch(spark, awkward, tmp_path):
    publish_model(spark, awkward, str(tmp_path), matches=Matches.ONE)
    fact = publish_reloaded_days(
        spark, awkward, str(tmp_path), DayRange(28, 41), Matches.ONE
    )
    expected_sql = """SELECT day, basket_id FROM lines WHERE day NOT BETWEEN 28 AND 41 UNION ALL
        SELECT day, basket_id FROM refresh_lines JOIN owners USING (batch_id, day)
        WHERE day BETWEEN 28 AND 41"""
    assert_rows_equal(fact.select("day", "basket_id"), run_sql(awkward, expected_sql))


def test_retry_reuses_match_policy_of_failed_run(spark, tmp_path, monkeypatch):
    line = BASE_LINE | {"day": 5, "coupon_disc": -1.0}
    root = str(tmp_path / "model")
    source = write_tables(tmp_path / "in", transaction_data=[line], **TWO_CAMPAIGNS)
    with monkeypatch.context() as patch, pytest.raises(
        PublishError, match="^transactions"
    ):
        patch.delattr(PublishedFact, "replace")
        publish_model(spark, source, root, matches=Matches.ONE)
    retry_publish(spark, source, root)
    assert_rows_equal(
        read_published(spark, root, "transaction_data").select("campaign"), [("2",)]
    )


def test_late_arriving_coupon_line_makes_basket_days_in_same_run_stale(spark, tmp_path):
    lines = [BASE_LINE | {"day": day} for day in (1, 2, 3)]
    root = str(tmp_path / "model")
    source = write_tables(tmp_path / "in", transaction_data=lines)
    publish_model(spark, source, root, DayRange(1, 2))
    publish_model(spark, source, root, DayRange(3, 3))
    write_tables(
        tmp_path / "in", transaction_data=[BASE_LINE | {"day": 2, "coupon_disc": -1.0}]
    )
    assert_rows_equal(stale_days(spark, source, root), [(1, 1, 1, 0.0), (2, 1, 2, 1.0)])


def test_nightly_load_reads_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    lake = tmp_path / "lake"

    def load_delivery(name: str, *days: int | None):
        lines = [BASE_LINE | {"day": day, "coupon_disc": -1.0} for day in days]
        input_dir = tmp_path / f"in-{len(list(tmp_path.iterdir()))}"
        source = write_tables(input_dir, transaction_data=lines, **TWO_CAMPAIGNS)
        return publish_delivery(
            spark, source, name, str(lake / "stage"), str(lake / "prod")
        )

    load_delivery("first", 1, 2, 40, 70)
    with unreadable(lake, lambda path: path.parent.name == "from_day=29"):
        for _ in range(2):
            summary = load_delivery("second", 2, 71, None)
            assert_rows_equal(
                summary, [(2, 1, 2, 2, 2.0), (71, 1, 1, 0, 1.0), (None, 1, 0, 0, 0.0)]
            )
    days = [(day,) for day in (1, 2, 2, 40, 70, 71)]
    assert_rows_equal(spark.table("prod.transactions").select("day"), days)
    assert_rows_equal(spark.table("stage.transactions").select("day"), [*days, (None,)])
    assert_rows_equal(load_delivery("empty"), [])
    assert_rows_equal(spark.table("prod.transactions").select("day"), days)

    load_delivery("second", 2)
    assert_rows_equal(spark.table("prod.transactions").select("day"), days[:-1])


def test_model_reports_match_source_reports(spark, awkward, tmp_path):
    publish_model(spark, awkward, str(tmp_path / "model"), matches=Matches.ONE)
    reports = write_model_reports(
        spark, str(tmp_path / "model"), str(tmp_path / "reports")
    )
    tables = dict(open_tables(spark, awkward))
    tables["transaction_data"] = tables["transaction_data"].dropna(subset="day")
    for job in (campaign_performance, derived_redemptions, campaign_top_products):
        assert_rows_equal(reports[job.__name__], collect_rows(job(spark, tables)))

    attributed = reports["attribution_coverage"].filter("status = 'attributed'")
    assert_rows_equal(
        attributed.select("line_count"),
        run_sql(awkward, "SELECT count(campaign) FROM attributed"),
    )
    flags_sql = """SELECT disc, camp, count(*), sum(paid)::DOUBLE FROM (
        SELECT bool_or(is_coupon) disc, bool_or(campaign IS NOT NULL) camp, sum(paid) paid
        FROM attributed WHERE day IS NOT NULL AND basket_id IS NOT NULL GROUP BY basket_id
    ) GROUP BY ALL"""
    assert_rows_equal(
        reports["baskets_by_flags"].drop("avg_basket_value"),
        run_sql(awkward, flags_sql),
    )


def test_open_model_raises_if_any_day_has_one_row_per_match(spark, awkward, tmp_path):
    publish_model(spark, awkward, str(tmp_path), DayRange(1, 20), Matches.EVERY)
    publish_model(spark, awkward, str(tmp_path), DayRange(1, 19), Matches.ONE)
    with pytest.raises(ValueError, match="day1-day20 .* one row per match"):
        open_model(spark, str(tmp_path))
    publish_model(spark, awkward, str(tmp_path), DayRange(20, 20), Matches.ONE)
    assert not open_model(spark, str(tmp_path)).fact.isEmpty()
