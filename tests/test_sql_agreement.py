"""Check that each job with a reference SQL query matches it and has a scalable physical plan."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import riskloom
from riskloom.cli import discover_table_jobs
from riskloom.streaming import aggregates, results_sql
from riskloom.streaming.backlog import Slicing
from tests.comparison import (
    assert_matches_sql,
    assert_same_table,
    get_physical_plan,
    run_sql,
)

JOBS = discover_table_jobs()
SQL_STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.walk_packages(riskloom.__path__, "riskloom.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in JOBS
}


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Yield a future of (DataFrame, Arrow table) for each selected job, keyed by job name.

    Small jobs spend most of their time waiting, so several run concurrently.
    """

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df, result_df.toArrow()

    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    selected_jobs = [
        spec.params["job_name"]
        for spec in callspecs
        if spec and "job_name" in spec.params
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job_name", sorted(SQL_STATEMENTS))
def test_job_matches_reference_sql(runs, data_dir, job_name):
    result_df, arrow_table = runs[job_name].result()
    assert_same_table(arrow_table, run_sql(SQL_STATEMENTS[job_name], data_dir))
    plan = get_physical_plan(result_df.select("*"))
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan
    assert (
        plan.count("ArrowEvalPython") <= 1
    ), "the optimizer has copied the scoring into a filter"


def test_event_time_windows_drop_no_rows_in_a_single_batch(spark, data_dir):
    windows_df = aggregates.stream_event_time_windows(
        spark, data_dir, slicing=Slicing(1000)
    )
    assert_matches_sql(windows_df, results_sql.CLOSED_WINDOWS_WITHOUT_DROPS, data_dir)
