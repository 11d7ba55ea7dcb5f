"""Reloads give the same tables in whatever groups and order they are applied."""

import pytest

from basketlens.plans.refresh import LoadLog, refresh_days, upsert_daily_kpis
from tests.awkward import REFRESH_BATCHES, make_edge_case_tables
from tests.support import assert_matches_definition, get_file_mtimes, write_tables

parametrize_jobs = pytest.mark.parametrize("job", [refresh_days, upsert_daily_kpis])


def select_batches(*ids: int) -> list[tuple]:
    return [batch for batch in REFRESH_BATCHES if batch[0] in ids]


@pytest.fixture
def inbox(tmp_path):
    """All tables, but with no reload announced yet."""
    write_tables(
        tmp_path / "inbox", **make_edge_case_tables() | {"refresh_batches": []}
    )
    return tmp_path / "inbox"


@parametrize_jobs
def test_an_older_batch_that_turns_up_late_does_not_undo_a_newer(
    spark, inbox, tmp_path, job
):
    for delivery in [select_batches(3, 7), select_batches(5, 2, 4, 6, 8), []]:
        source = write_tables(inbox, refresh_batches=delivery)
        assert_matches_definition(
            job(spark, source, str(tmp_path / "out")), source, job.__name__
        )


@parametrize_jobs
def test_a_run_that_stops_before_logging_can_be_repeated(
    spark, inbox, tmp_path, monkeypatch, job
):
    def stop(*_):
        raise InterruptedError

    source = write_tables(inbox, refresh_batches=REFRESH_BATCHES)
    for step in ["record_first_load", "record"]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(LoadLog, step, stop)
            job(spark, source, str(tmp_path / "out"))
    assert_matches_definition(
        job(spark, source, str(tmp_path / "out")), source, job.__name__
    )


def test_a_batch_without_lines_empties_its_day_and_touches_no_other(
    spark, inbox, tmp_path
):
    def other_days() -> dict:
        stored = get_file_mtimes(tmp_path / "out" / "transactions")
        return {path: stamp for path, stamp in stored.items() if "day=502" not in path}

    assert (
        not refresh_days(spark, str(inbox), str(tmp_path / "out"))
        .filter("day = 502")
        .isEmpty()
    )
    before = other_days()
    source = write_tables(inbox, refresh_batches=select_batches(7))
    assert (
        refresh_days(spark, source, str(tmp_path / "out")).filter("day = 502").isEmpty()
    )
    assert other_days() == before
