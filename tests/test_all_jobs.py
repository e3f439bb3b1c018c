"""Run every job on sample, edge-case and empty tables, and compare it with its SQL definition if it has one."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from deskpulse.catalog import get_all_jobs
from deskpulse.sql_definitions import has_definition
from tests.checks import assert_rows_equal, run_sql_definition, inspecting_plans

JOBS = get_all_jobs()

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_scales(plan: str) -> None:
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def runs(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since jobs on such small inputs spend most of their time waiting.

    A run fails if the query plan of any intermediate write or checkpoint contains a slow operator.
    """

    def run_job(name: str, data_dir: str) -> tuple[list[str], list, str]:
        df = JOBS[name](spark, data_dir)
        return (
            df.columns,
            df.collect(),
            df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    with inspecting_plans(assert_scales):
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir", "sample_dir"])
def test_job(request, runs, tables, name):
    columns, rows, plan = runs[name, tables].result()

    assert_scales(plan)
    assert rows or tables == "empty_dir"
    if has_definition(name):
        expected = run_sql_definition(name, request.getfixturevalue(tables))
        assert columns == expected.columns
        assert_rows_equal(rows, expected.fetchall())
