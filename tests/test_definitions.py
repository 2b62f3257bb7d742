"""Test each query against its SQL definition, where one exists, on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.definitions import assert_matches_definition
from tillhouse.queries.catalog import all_queries, definitions

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

CASES = [
    (name, tables) for tables in ("small", "awkward", "empty") for name in all_queries()
]


def check_plan(df: DataFrame) -> DataFrame:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Check the physical plan of each intermediate write and checkpoint, which the final plan does not show."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    original_checkpoint = dataframe_cls.checkpoint
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            dataframe_cls, "write", property(lambda df: original_write(check_plan(df)))
        )
        monkeypatch.setattr(
            dataframe_cls, "checkpoint", lambda df: original_checkpoint(check_plan(df))
        )
        yield


def check_query(spark, name: str, folder: str) -> None:
    result = all_queries()[name](spark, folder)
    if name in definitions():
        assert_matches_definition(result, folder, name)
    else:
        result.collect()
    check_plan(result)


@pytest.fixture(scope="module")
def running_checks(request, spark, checked_writes):
    """Run the selected cases concurrently and yield their futures; one case is too small to use all cores."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                check_query,
                spark,
                case["name"],
                request.getfixturevalue(case["tables"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_runs_and_matches_its_definition(running_checks, name, tables):
    running_checks[name, tables].result()
