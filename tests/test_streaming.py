"""Tests that streaming jobs match their reference results despite out-of-order data and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from basketlens.jobs import STREAM_JOBS
from basketlens.plans.intake import csv_scan_typed
from basketlens.plans.staging import declare_stage
from basketlens.sources.tables import open_tables
from basketlens.streaming import runner
from basketlens.streaming.closing import stream_close_days
from basketlens.streaming.households import (
    stream_redemption_match,
    stream_shopping_spells,
)
from basketlens.streaming.intake import stream_ingest_files
from basketlens.streaming.kpis import stream_rolling_kpis
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    collect_rows,
    unreadable,
    write_tables,
)

STREAMED_TABLES = ["transaction_data", "coupon_redempt", "refresh_lines", "stage_files"]


def delete_checkpoint_commit(output_dir, batch_id: int) -> None:
    """Delete a micro-batch's commit files to simulate a crash between its write and its commit."""
    for name in [str(batch_id), f".{batch_id}.crc"]:
        (output_dir / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda job: job.__name__)
def test_stream_matches_reference_after_out_of_order_input_and_crash(
    spark, tmp_path, job
):
    tables = make_edge_case_tables()
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    feed = tables.pop("transaction_feed")
    write_tables(
        input_dir,
        **{name: rows for name, rows in tables.items() if name not in STREAMED_TABLES},
    )
    for batch_id, ordered_rows in enumerate([feed[:200], feed[200:400], feed[400:]]):
        write_tables(input_dir, transaction_feed=ordered_rows)
        source = write_tables(
            input_dir, **{name: tables[name][batch_id::3] for name in STREAMED_TABLES}
        )
        result_df = job(spark, source, str(output_dir))
        if batch_id == 1:
            delete_checkpoint_commit(output_dir, batch_id)
    assert_matches_definition(result_df, source, job.__name__)


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    lines = make_edge_case_tables()["transaction_data"]
    for batch_id in range(3):
        source = write_tables(tmp_path / "inbox", transaction_data=lines[batch_id::3])
    result_df = stream_rolling_kpis(spark, source, str(tmp_path / "out"))
    assert_matches_definition(result_df, source, "stream_rolling_kpis")
    assert (tmp_path / "out" / "checkpoint" / "commits" / "2").exists()


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def write_transaction(day: int) -> str:
        line = {"household_key": "h", "day": day}
        return write_tables(tmp_path / "inbox", transaction_data=[line])

    def wait_for_commit(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "out" / "checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        output_dir = str(tmp_path / "out")
        future = pool.submit(
            stream_shopping_spells,
            spark,
            write_transaction(1),
            output_dir,
            every="1 second",
        )
        try:
            wait_for_commit(0)
            write_transaction(2)
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_rows_equal(future.result(), [("h", 1, 2, 2, 0, 0.0)])


def test_late_line_merges_two_shopping_sessions(spark, tmp_path):
    def ingest_batch(*days: int):
        lines = [{"household_key": "h", "day": day, "sales_value": 0.1} for day in days]
        source = write_tables(tmp_path / "inbox", transaction_data=lines)
        return stream_shopping_spells(spark, source, str(tmp_path / "out"))

    assert_rows_equal(
        ingest_batch(1, 57, 86), [("h", day, day, 1, 0, 0.1) for day in (1, 57, 86)]
    )
    assert_rows_equal(
        ingest_batch(29), [("h", 1, 57, 3, 0, 0.3), ("h", 86, 86, 1, 0, 0.1)]
    )


def test_late_purchase_matches_previously_unmatched_redemption(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    redemption = ("h", 10, "u", "1")
    source = write_tables(
        input_dir, coupon=[("u", "p", "1")] * 2, coupon_redempt=[redemption] * 2
    )
    assert_rows_equal(
        stream_redemption_match(spark, source, output_dir), [(*redemption, 0, None)]
    )

    line = {"household_key": "h", "product_id": "p", "coupon_disc": -1.0}
    write_tables(
        input_dir, transaction_data=[line | {"day": day} for day in (2, 3, 9, 9, 11)]
    )
    assert_rows_equal(
        stream_redemption_match(spark, source, output_dir), [(*redemption, 3, 9)]
    )


def test_small_batch_reads_only_affected_session_bucket(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    history = [
        {"household_key": str(household_id), "day": 1} for household_id in range(12)
    ]
    stream_shopping_spells(
        spark, write_tables(input_dir, transaction_data=history), str(output_dir)
    )
    [(bucket_id,)] = collect_rows(spark.sql("SELECT pmod(xxhash64('0'), 64)"))

    source = write_tables(
        input_dir, transaction_data=[{"household_key": "0", "day": 2}]
    )
    with unreadable(
        output_dir / "table", lambda path: path.parent.name != f"part={bucket_id}"
    ):
        sessions_df = stream_shopping_spells(spark, source, str(output_dir))
    expected = [
        (str(household_id), 1 if household_id else 2) for household_id in range(12)
    ]
    assert_rows_equal(sessions_df.select("household_key", "last_day"), expected)


def test_new_redemption_reads_only_purchases_from_nearby_days(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    line = {"household_key": "h", "product_id": "p", "coupon_disc": -1.0}
    source = write_tables(
        input_dir,
        coupon=[("u", "p", "1")],
        coupon_redempt=[("h", 10, "u", "1")],
        transaction_data=[line | {"day": day} for day in (10, 100, 200)],
    )
    stream_redemption_match(spark, source, str(output_dir))

    redemption = ("h", 101, "u", "1")
    write_tables(
        input_dir, coupon_redempt=[redemption], transaction_data=[line | {"day": 99}]
    )
    with unreadable(output_dir, lambda path: "=85/" not in str(path)):
        redemptions_df = stream_redemption_match(spark, source, str(output_dir))
    assert_rows_equal(
        redemptions_df, [("h", 10, "u", "1", 1, 10), (*redemption, 2, 100)]
    )


def test_streamed_files_are_loaded_into_registered_stage_table(
    spark, awkward, tmp_path
):
    stream_ingest_files(spark, awkward, str(tmp_path))
    staged_df = declare_stage(spark, str(tmp_path), "streamed")["transaction_data"]
    assert_rows_equal(
        staged_df, collect_rows(csv_scan_typed(spark, awkward).drop("file_id"))
    )


def test_late_data_does_not_change_closed_day_totals(spark, tmp_path):
    def ingest_batch(*arrivals: tuple[int, str], end_of_feed: bool = False):
        feed = [
            {
                "day": day,
                "received_at": datetime.fromisoformat(f"2021-01-{time}"),
                "sales_value": 1,
            }
            for day, time in arrivals
        ]
        source = write_tables(tmp_path / "inbox", transaction_feed=feed)
        totals_df = stream_close_days(
            spark, source, str(tmp_path / "out"), end_of_feed=end_of_feed
        )
        return totals_df.select("day", "line_count", "late_lines")

    def read_closed_days():
        return spark.read.parquet(str(tmp_path / "out" / "closed")).select(
            "day", "line_count"
        )

    first_df = ingest_batch(
        (1, "04 12:00"), (1, "05 06:59"), (1, "05 07:00"), (2, "05 07:00")
    )
    assert_rows_equal(first_df, [(1, 2, 1), (2, 1, 0)])
    assert_rows_equal(read_closed_days(), [(1, 2)])
    # The first row has an on-time received_at, but is ingested after its day has closed.
    second_df = ingest_batch(
        (1, "04 13:00"), (2, "05 09:00"), (None, "05 09:00"), end_of_feed=True
    )
    assert_rows_equal(second_df, [(1, 2, 2), (2, 2, 0), (None, 0, 1)])
    assert_rows_equal(read_closed_days(), [(1, 2), (2, 2)])


def test_stream_restores_spark_session_config(spark, no_rows):
    original_settings = [spark.conf.get(name, None) for name in runner.STATE_SETTINGS]
    assert stream_rolling_kpis(spark, no_rows).isEmpty()
    assert [
        spark.conf.get(name, None) for name in runner.STATE_SETTINGS
    ] == original_settings


def test_stream_rejects_static_dataframe(spark, awkward):
    with pytest.raises(ValueError, match="must be a streaming"):
        stream_rolling_kpis(spark, dict(open_tables(spark, awkward)))
