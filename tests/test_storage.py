"""Tests for CSV I/O, catalog operations and keyed table storage."""

import math
import os
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from basketlens.frames import collect_bounded
from basketlens.operators.components import connected_components
from basketlens.plans.exports import export_day_ranges, headerless_csv_export
from basketlens.plans.landing import land_datasets
from basketlens.plans.publishing import publish_model
from basketlens.plans.staging import STAGE_TABLES, declare_stage, write_stage
from basketlens.schemas import INT, TEXT, build_schema
from basketlens.sources.catalog import load_registered_tables, drop_schema, drop_tables
from basketlens.sources.csv_files import read_csv, write_csv
from basketlens.sources.keyed_table import KeyedTable
from basketlens.sources.storage import (
    CHECKPOINT_SETTING,
    interim_tables,
    materialize,
    materialize_with_cleanup,
    read_metadata,
    create_work_folder,
    write_metadata,
)
from basketlens.sources.tables import open_tables
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    make_df,
    collect_rows,
    run_sql,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    '"',
    '""',
    'a\\"b',
    ",",
    "x\ny",
    "x\r\ny",
    "\r",
    "#a",
    "é😀",
]
EDGE_CASE_TEXTS += ["\uffff", "\ufeffa"]


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, header):
    rows = list(
        product(
            EDGE_CASE_TEXTS,
            [None, -0.0, 0.1, 1e-9, math.nan, -math.inf],
            EDGE_CASE_TEXTS,
        )
    )
    df = make_df(spark, "a string, x double, b string", rows)
    write_csv(df, str(tmp_path / "out"), header=header)
    result_df = read_csv(spark, str(tmp_path / "out"), df.schema, header=header)
    assert sorted(map(repr, collect_rows(result_df))) == sorted(map(repr, rows))


def test_csv_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    df = make_df(spark, "a string, b string", [("\ufeffa", "\uffff")])
    write_csv(df, str(tmp_path / "out"), header=False)
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), df.schema, header=False),
        collect_rows(df),
    )


def test_failed_overwrite_preserves_existing_data(spark, tmp_path):
    original_df = spark.range(3)
    output_dir = str(tmp_path / "out")
    write_csv(original_df, output_dir, replace=True)
    with pytest.raises(Exception, match="broken"):
        write_csv(
            original_df.selectExpr("if(id = 2, raise_error('broken'), id) id"),
            output_dir,
            replace=True,
        )
    assert_rows_equal(
        read_csv(spark, output_dir, original_df.schema), collect_rows(original_df)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_read_csv_without_schema_uses_header_names_and_string_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("day,store_id\n007,x\n")
    assert read_csv(spark, str(tmp_path)).first().asDict() == {
        "day": "007",
        "store_id": "x",
    }


def test_read_csv_rejects_header_order_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), build_schema(a=TEXT, b=TEXT)).collect()


@pytest.mark.parametrize("export", [headerless_csv_export, export_day_ranges])
def test_export_fails_if_output_exists(spark, awkward, tmp_path, export):
    export(spark, awkward, str(tmp_path / "out"))
    original_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises((AnalysisException, FileExistsError), match="already exists"):
        export(spark, awkward, str(tmp_path / "out"))
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_registering_and_dropping_tables_preserves_data_files(spark, awkward, tmp_path):
    write_stage(spark, open_tables(spark, awkward), str(tmp_path))
    original_mtimes = get_file_mtimes(tmp_path)
    for _ in range(2):
        declare_stage(spark, str(tmp_path), "trial")
    assert load_registered_tables(spark, "trial").keys() == STAGE_TABLES.keys()
    assert_rows_equal(spark.table("trial.product"), run_sql(awkward, "FROM product"))

    drop_tables(spark, "trial", ["product", "never_declared"])
    assert not spark.catalog.tableExists("trial.product")
    drop_schema(spark, "trial")
    assert not spark.catalog.databaseExists("trial")
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_declare_stage_accepts_relative_path_with_space(spark, awkward, tmp_path):
    root = os.path.relpath(tmp_path / "stage zone")
    write_stage(spark, open_tables(spark, awkward), root)
    assert_rows_equal(
        declare_stage(spark, root, "nearby")["coupon"], run_sql(awkward, "FROM coupon")
    )


def test_declare_stage_does_not_drop_managed_table(spark, tmp_path):
    spark.sql("CREATE SCHEMA occupied")
    spark.range(3).write.saveAsTable("occupied.product")
    with pytest.raises(ValueError, match="not external"):
        declare_stage(spark, str(tmp_path), "occupied")
    assert spark.table("occupied.product").count() == 3


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), build_schema(key=TEXT, n=INT), ["key"], snapshot_every=2
    )
    assert table.read().isEmpty()
    expected = {}
    for change in [
        {"a": [1, 2], None: [3], "c": []},
        {"a": [4]},
        {"b": [5], None: []},
        {"a": []},
    ]:
        rows = [(key, n) for key, values in change.items() for n in values]
        keys_df = make_df(spark, "key string", [(key,) for key in change])
        table.upsert(make_df(spark, "key string, n int", rows), replaced=keys_df)
        expected |= change
        assert_rows_equal(
            table.read(), [(key, n) for key, values in expected.items() for n in values]
        )
    assert not [path for path in table.read().inputFiles() if "000-changes" in path]


def test_keyed_table_ignores_replays_and_uncommitted_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), build_schema(key=TEXT, n=INT), ["key"])
    df = make_df(spark, "key string, n int", [("a", 1)])
    table.upsert(df, 0)
    table.upsert(df.selectExpr("key", "2 AS n"), 0)
    uncommitted_df = df.selectExpr(
        "key", "3 AS n", "false AS _removed", "1L AS _version"
    )
    uncommitted_df.write.parquet(str(tmp_path / "000000000001-changes"))
    assert_rows_equal(table.read(), [("a", 1)])
    table.upsert(df.selectExpr("key", "4 AS n"), 1)
    assert_rows_equal(table.read(), [("a", 4)])
    with pytest.raises(ValueError, match="already past version 0"):
        table.upsert(df, 0)


def test_truncated_metadata_is_treated_as_missing(spark, tmp_path):
    path = tmp_path / "note.json"
    assert read_metadata(spark, str(path)) is None
    path.write_text('{"status": "wri')
    assert read_metadata(spark, str(path)) is None
    write_metadata(spark, str(path), {"status": "written"})
    assert read_metadata(spark, str(path)) == {"status": "written"}


def test_work_folders_are_created_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_dir = create_work_folder(spark, "trial")
    second_dir = create_work_folder(spark, "trial")
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


def test_interim_tables_cleans_up_only_its_own_tables_on_error(spark, new_work_folders):
    existing_df = materialize(spark.range(3), "earlier")
    with pytest.raises(ZeroDivisionError), interim_tables(spark):
        materialize(existing_df, "interim")
        create_work_folder(spark, "output")
        raise ZeroDivisionError
    materialize(existing_df, "later")
    assert new_work_folders() == ["earlier", "later", "output"]


def test_materialize_with_cleanup_keeps_only_result_until_outer_scope_exits(
    spark, new_work_folders
):
    with interim_tables(spark):
        result_df = materialize_with_cleanup(
            spark, lambda: materialize(spark.range(2), "step"), "outcome"
        )
        assert new_work_folders() == ["outcome"]
        assert_rows_equal(result_df, [(0,), (1,)])
    assert new_work_folders() == []


@pytest.mark.parametrize("job", [land_datasets, export_day_ranges, publish_model])
def test_write_job_cleans_up_interim_tables(
    spark, small_sample, tmp_path, new_work_folders, job
):
    assert not job(spark, small_sample, str(tmp_path / "out")).isEmpty()
    assert new_work_folders() == []


def test_connected_components_keeps_only_labels_materialized(spark, new_work_folders):
    edges_df = spark.range(20).selectExpr("id", "id + 1 AS next")
    assert_rows_equal(
        connected_components(edges_df), [(node, 0, 21) for node in range(21)]
    )
    assert new_work_folders() == ["component-labels"]


def test_create_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_work_folder(SimpleNamespace(conf={}, sparkContext=context), "trial")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
