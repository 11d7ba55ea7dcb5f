"""Tests that every batch job with a SQL definition returns the same result as that SQL.

Streaming jobs are checked against their definitions in ``test_streaming``.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from pathlib import Path

import pytest

from basketlens.definitions import get_job_sql
from basketlens.jobs import BATCH_JOBS, JOBS
from tests.support import assert_matches_definition, run_sql

SQL_FILES = Path(files("basketlens")).glob("*/sql/*.sql")
SQL_DEFINED_JOBS = sorted(
    path.stem for path in SQL_FILES if JOBS[path.stem] in BATCH_JOBS
)
MAIN_JOBS = [
    "enrich_transactions",
    "publish_model",
    "csv_scan_typed",
    "campaign_performance",
    "coupon_impact_kpis",
]

# Physical operators that compare all pairs of rows or call Python once per row.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def check(spark, folder: str, name: str) -> None:
    result_df = JOBS[name](spark, folder)
    assert_matches_definition(result_df, folder, name)
    assert run_sql(folder, get_job_sql(name)), "the tables give this job nothing to do"

    plan = result_df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checks(request, spark, awkward):
    """Run the selected checks concurrently, since one job on tiny tables leaves cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, spark, awkward, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition_on_edge_case_data(checks, name):
    checks[name].result()
