"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from rollbook.jobs import discover_jobs
from rollbook.plain_sql import load_job_sql
from tests.support.sessions import (
    FORCE_SHUFFLE_CONF,
    configured,
    get_physical_plan,
    recorded_writes,
)
from tests.support.tables import to_multiset, run_sql, write_tables

CONF_BY_DATASET = {
    "sample_dir": {},
    "repeating_dir": FORCE_SHUFFLE_CONF,
    "empty_dir": {},
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def repeating_dir(messy, tmp_path_factory):
    """Write the messy tables, with some approvals and ledger rows duplicated under new IDs."""
    approvals = [
        row | {"approval_id": 1000 + n, "passed": n % 3 == 0}
        for n, row in enumerate(messy["approvals"][::4])
    ]
    ledger = [
        row | {"ledger_id": 1000 + n, "total_credits": -n}
        for n, row in enumerate(messy["credit_ledger"][::3])
    ]
    input_dir = tmp_path_factory.mktemp("repeating")
    write_tables(input_dir, messy)
    write_tables(input_dir, {"approvals": approvals, "credit_ledger": ledger})
    return str(input_dir)


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def runs(request, spark):
    """Yield the input directory and a future per selected job. Jobs run concurrently for speed."""
    input_dir = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if item.module is request.module]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)

    def run_job(job):
        result_df = job(spark, input_dir)
        return result_df, result_df.collect()

    write_recorder = (
        recorded_writes() if CONF_BY_DATASET[request.param] else nullcontext([])
    )
    with configured(spark, CONF_BY_DATASET[request.param]), write_recorder as writes:
        with ThreadPoolExecutor(4) as pool:
            yield input_dir, {job: pool.submit(run_job, job) for job in jobs}
    # Jobs that write tables do most of their work in those writes, so check their plans too.
    assert not [
        write.folder
        for write in writes
        for operator in UNSCALABLE_OPERATORS
        if operator in write.plan
    ]


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if load_job_sql(job)]
)
def test_job_matches_reference_sql(runs, job, empty_dir):
    input_dir, futures = runs
    columns, expected = run_sql(input_dir, load_job_sql(job))
    result_df, rows = futures[job].result()

    assert result_df.columns == columns
    assert to_multiset(rows) == to_multiset(expected)
    assert expected or input_dir == empty_dir
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
