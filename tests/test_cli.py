"""Tests that the CLI supports every job and source type."""

import pytest

from basketlens.cli import build_parser, main
from basketlens.jobs import JOBS
from tests.support import assert_rows_equal, run_sql


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert not [name for name in JOBS if name not in help_text]


@pytest.mark.parametrize(
    "options",
    ["", "--tables a --stage b", "--tables a --days 9 3", "--tables a --matches some"],
)
def test_invalid_options_are_rejected_before_spark_starts(options):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["publish_model", "--model-root", "m", *options.split()]
        )


@pytest.mark.parametrize(
    "job", ["publish_model", "land_datasets", "stream_rolling_kpis"]
)
def test_jobs_that_write_tables_require_target_path(job, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "--tables", "a"])
    assert "arguments are required" in capsys.readouterr().err


def test_end_to_end_from_downloads_to_report_on_catalog_tables(
    spark, awkward, tmp_path
):
    downloads, stage, model, output = (str(tmp_path / name) for name in "dsmo")
    for *_, path, content in run_sql(awkward, "FROM source_files WHERE export_id = 1"):
        (tmp_path / "d" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "d" / path).write_bytes(content)

    main(["land_datasets", "--downloads", downloads, "--stage-root", stage])
    options = ["--model-root", model, "--days", "10", "20", "--matches", "one"]
    main(["publish_model", "--stage", stage, *options])
    main(["declare_stage", "--stage-root", stage, "--schema-name", "landed"])
    main(["declare_model", "--model-root", model, "--schema-name", "published"])
    main(["dataset_profile", "--schema", "published", "--output", output])
    main(["campaign_performance", "--schema", "published"])
    main(["attribution_coverage", "--model", model])

    staged_count = (
        spark.table("landed.transactions").filter("day BETWEEN 10 AND 20").count()
    )
    profile_df = spark.read.parquet(output).select(
        "line_count", "first_day", "last_day"
    )
    assert_rows_equal(profile_df, [(staged_count, 10, 20)])
    main(["drop_schema", "--schema-name", "published"])
    assert not spark.catalog.databaseExists("published")


def test_streams_purchase_files_from_directory(spark, awkward, tmp_path):
    input_dir, root, output = (tmp_path / name for name in ("inbox", "root", "out"))
    input_dir.mkdir()
    for _, path, text in run_sql(awkward, "FROM stage_files"):
        (input_dir / path).write_bytes(text.encode())
    options = [
        "--purchase-files",
        str(input_dir),
        "--root",
        str(root),
        "--output",
        str(output),
    ]
    main(["stream_ingest_files", *options])

    query = "SELECT count(*) - count(reason), count(reason) FROM checked_records GROUP BY file_id"
    counts_df = spark.read.parquet(str(output)).select("accepted", "rejected")
    assert_rows_equal(counts_df, run_sql(awkward, query))
