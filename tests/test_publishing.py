"""Tests for reruns, failure recovery and reporting in the jobs that publish the data model."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from basketlens.analytics.exposure import active_campaigns
from basketlens.functions.days import DayRange
from basketlens.operators.attribution import Matches
from basketlens.plans.audit import stale_days
from basketlens.plans.backfill import Backfill, backfill
from basketlens.plans.exports import preview_tables
from basketlens.plans.publishing import (
    PublishRun,
    PublishError,
    declare_model,
    publish_model,
    read_published,
    retry_publish,
)
from basketlens.quality.keys import enforce_keys
from basketlens.schemas import DATASET_SCHEMAS, DIMENSION_RULES
from basketlens.sources.csv_files import read_csv
from basketlens.sources.range_folders import select_days
from basketlens.sources.tables import open_tables
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    get_file_mtimes,
    collect_rows,
    run_sql,
)

PUBLISHED_TABLE_SQL = {
    "campaign_desc": """SELECT DISTINCT ON (campaign) * FROM campaign_desc
        WHERE campaign IS NOT NULL ORDER BY ALL""",
    "campaign_table": "FROM campaign_table WHERE campaign IS NOT NULL",
    "hh_demographic": "FROM demographics",
    "product": "FROM products",
}


def expected_attributed_lines(folder: str, start_day: int, end_day: int) -> list[tuple]:
    query = "SELECT basket_id, day, product_id, campaign FROM attributed"
    return run_sql(folder, f"{query} WHERE day BETWEEN {start_day} AND {end_day}")


@pytest.fixture(scope="module")
def model_root(spark, awkward, tmp_path_factory):
    """Publish two adjacent day ranges, republish the first, and return the model's root path."""
    root = tmp_path_factory.mktemp("model")
    for days in [DayRange(-5, 15), DayRange(16, 60), DayRange(-5, 15)]:
        publish_model(spark, awkward, str(root), days, Matches.ONE)
    return root


def test_fact_table_contains_each_published_day_once(spark, awkward, model_root):
    fact = declare_model(spark, str(model_root))["transaction_data"]
    assert_rows_equal(
        fact.select("basket_id", "day", "product_id", "campaign"),
        expected_attributed_lines(awkward, -5, 60),
    )
    folders = sorted(path.name for path in (model_root / "transactions").iterdir())
    assert folders == ["day-5-day15_transactions.csv", "day16-day60_transactions.csv"]
    assert not (model_root / "coupon").exists()


@pytest.mark.parametrize("dataset", PUBLISHED_TABLE_SQL)
def test_dimension_tables_are_cleaned_before_publishing(
    spark, awkward, model_root, dataset
):
    published = read_published(spark, str(model_root), dataset)
    assert_rows_equal(published, run_sql(awkward, PUBLISHED_TABLE_SQL[dataset]))


def test_reports_run_on_published_model(spark, awkward, model_root):
    model = declare_model(spark, str(model_root))
    tables = dict(open_tables(spark, awkward))
    tables["campaign_desc"] = model["campaign_desc"]
    tables["transaction_data"] = tables["transaction_data"].filter(
        DayRange(-5, 60).holds()
    )
    assert_rows_equal(
        active_campaigns(spark, model), collect_rows(active_campaigns(spark, tables))
    )
    with pytest.raises(KeyError, match="needs the table coupon"):
        stale_days(spark, model, str(model_root))


def test_duplicate_keys_are_reported(spark, model_root):
    report = read_csv(spark, str(model_root / "reports" / "repeated_keys"))
    assert_rows_equal(
        report.filter("table_name = 'campaign_desc'").select(
            "key_value", "differing_columns"
        ),
        [("1", ""), ("2", "description,start_day,end_day")],
    )


def test_select_days_prunes_partitions_outside_range(spark, awkward, tmp_path):
    publish_model(spark, awkward, str(tmp_path), DayRange(1, 30), Matches.ONE)
    # Write a malformed file so the query fails unless this partition is pruned.
    other_partition = (
        tmp_path / "transactions" / "day31-day60_transactions.csv" / "from_day=29"
    )
    other_partition.mkdir(parents=True)
    (other_partition / "part-0.csv").write_text("wrong,header\n1,2\n")
    fact = declare_model(spark, str(tmp_path))["transaction_data"]
    selected = select_days(fact, DayRange(10, 20))
    assert_rows_equal(
        selected.select("basket_id", "day", "product_id", "campaign"),
        expected_attributed_lines(awkward, 10, 20),
    )


def test_write_failure_is_isolated_and_only_failed_table_is_retried(
    spark, awkward, tmp_path
):
    blocking_file = tmp_path / "campaign_table"
    blocking_file.write_text("a file where the table's folder belongs")
    with pytest.raises(PublishError, match="^campaign_table: "):
        publish_model(spark, awkward, str(tmp_path))
    assert PublishRun(spark, awkward, str(tmp_path)).unfinished() == ["campaign_table"]

    completed_tables = ["transactions", "campaign_desc", "hh_demographic", "product"]
    mtimes = [get_file_mtimes(tmp_path / name) for name in completed_tables]
    blocking_file.unlink()
    summary = retry_publish(spark, awkward, str(tmp_path))
    assert_rows_equal(
        summary.drop("row_count"),
        [
            ("campaign_table", "failed", 2),
            *((name, "written", 1) for name in completed_tables),
        ],
    )
    assert (
        all(mtimes)
        and [get_file_mtimes(tmp_path / name) for name in completed_tables] == mtimes
    )
    published = read_published(spark, str(tmp_path), "campaign_table")
    assert_rows_equal(
        published, run_sql(awkward, PUBLISHED_TABLE_SQL["campaign_table"])
    )


def test_audit_detects_changed_days(spark, awkward, tmp_path):
    publish_model(spark, awkward, str(tmp_path))
    assert stale_days(spark, awkward, str(tmp_path)).isEmpty()

    tables = dict(open_tables(spark, awkward))
    tables["campaign_desc"] = tables["campaign_desc"].filter("campaign != '3'")
    tables["transaction_data"] = tables["transaction_data"].withColumns(
        {
            "store_id": expr("if(day = 7, 'moved', store_id)"),
            "day": expr("if(day = 365, 366, day)"),
        }
    )
    stale = {
        day: counts
        for day, *counts in collect_rows(stale_days(spark, tables, str(tmp_path)))
    }
    assert sorted(stale) == [7, 30, 365, 366]
    totals_query = "SELECT count(*), sum(paid)::DOUBLE FROM lines WHERE day = 365"
    [(row_count, sales)] = run_sql(awkward, totals_query)
    assert (stale[365], stale[366]) == ([row_count, 0, -sales], [0, row_count, sales])


def test_empty_source_publishes_empty_model(spark, no_rows):
    assert publish_model(spark, no_rows).isEmpty()


def test_interrupted_backfill_resumes(spark, awkward, tmp_path):
    job = Backfill(spark, awkward, str(tmp_path))
    job.run(max_ranges=2)
    mtimes = get_file_mtimes(tmp_path / "transactions")
    interrupted_range = job.pending()[0]
    job.range_rows(interrupted_range).limit(5).write.parquet(
        job.range_folder(interrupted_range)
    )

    assert_matches_definition(
        backfill(spark, awkward, str(tmp_path)), awkward, "backfill"
    )
    assert (
        mtimes and mtimes.items() <= get_file_mtimes(tmp_path / "transactions").items()
    )
    assert job.pending() == []
    with pytest.raises(ValueError, match="ranges of 91 days"):
        backfill(spark, awkward, str(tmp_path), range_days=28)


def test_enforce_keys_is_idempotent(spark, awkward, tmp_path):
    first_run = collect_rows(enforce_keys(spark, awkward, str(tmp_path)))
    expected = [
        (table, key, row_count, 0, 0, row_count)
        for table, key, *_, row_count in first_run
    ]
    assert_rows_equal(enforce_keys(spark, str(tmp_path)), expected)


def test_previews_contain_complete_published_rows(spark, awkward):
    previews = collect_rows(preview_tables(spark, awkward))
    for dataset, query in PUBLISHED_TABLE_SQL.items():
        published_counts = Counter(run_sql(awkward, query))
        rows = sorted(
            (i, key, json.loads(row))
            for name, i, key, row in previews
            if name == dataset
        )
        assert [i for i, _, _ in rows] == list(
            range(1, min(10, published_counts.total()) + 1)
        )
        assert all(list(row) == DATASET_SCHEMAS[dataset].names for _, _, row in rows)
        assert all(row[DIMENSION_RULES[dataset].column] == key for _, key, row in rows)
        assert Counter(tuple(row.values()) for _, _, row in rows) <= published_counts
