"""Test helpers for comparing results, inspecting query plans and injecting failures."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from unittest import mock

import duckdb
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from deskpulse import Warehouse
from deskpulse.sources.schemas import SCHEMAS
from deskpulse.sql_definitions import build_statement


def run_sql_definition(
    name: str, data_dir: str, columns: str = "*", where: str = "true"
) -> duckdb.DuckDBPyRelation:
    """Run a SQL definition in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(
        f"SELECT {columns} FROM ({build_statement(name)}) WHERE {where}"
    )


def _sort_key(row: Sequence[object]) -> tuple[str, list[float]]:
    non_numeric = [
        value
        for value in row
        if not isinstance(value, int | float) or isinstance(value, bool)
    ]
    return repr(non_numeric), [
        round(value, 6) for value in row if isinstance(value, int | float)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence[object]], expected: Iterable[Sequence[object]]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def evaluate(
    spark: SparkSession, column: Column, schema: str, values: Iterable[object]
) -> list[object]:
    """Evaluate a column expression for each value of a single-column input."""
    df = spark.createDataFrame([(value,) for value in values], schema)
    return [row[0] for row in df.select(column).collect()]


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def measure_shuffle(
    run_job: Callable[[], DataFrame], metric: str = "shuffleRecordsWritten"
) -> int:
    """Run a job and sum a metric across its shuffles, including those upstream of checkpoints."""

    def sum_metric(node: JavaObject) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(index))
            for index in range(node.children().size())
        )

    with mock.patch.object(
        ClassicFrame, "checkpoint", autospec=True, side_effect=ClassicFrame.checkpoint
    ) as spy:
        result = run_job()
    result.collect()
    dfs = [result, *(call.args[0] for call in spy.call_args_list)]
    return sum(sum_metric(df._jdf.queryExecution().executedPlan()) for df in dfs)


@contextmanager
def inspecting_plans(inspect: Callable[[str], None]) -> Iterator[None]:
    """Call `inspect` with the physical plan of every DataFrame written or checkpointed inside the block."""

    def spy(method: Callable) -> Callable:
        def wrapper(
            target: DataFrame | DataFrameWriter, *args: object, **kwargs: object
        ) -> object:
            df = target._df if isinstance(target, DataFrameWriter) else target
            inspect(df._jdf.queryExecution().sparkPlan().toString())
            return method(target, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, name in (
            (DataFrameWriter, "save"),
            (DataFrameWriter, "parquet"),
            (ClassicFrame, "checkpoint"),
        ):
            patches.enter_context(mock.patch.object(cls, name, spy(getattr(cls, name))))
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at(table_suffix: str) -> Iterator[None]:
    """Inject a failure before writing a table whose name ends with `table_suffix`, and assert that the block raises."""
    original_replace = Warehouse.replace

    def replace_or_fail(
        warehouse: Warehouse, name: str, *args: object, **kwargs: object
    ) -> DataFrame:
        if name.endswith(table_suffix):
            raise OSError("stopped on purpose")
        return original_replace(warehouse, name, *args, **kwargs)

    with mock.patch.object(Warehouse, "replace", replace_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
