"""Check each job that has a reference SQL definition against it, using sample tables with edge-case rows."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from hazeline.jobs import get_reference_sql
from hazeline.runtime import checkpoint

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every write and checkpoint, since the final result's plan omits them."""
    plans = []

    def with_plan_capture(method):
        def wrapper(df, *args):
            plans.append(get_physical_plan(df))
            return method(df, *args)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint)
    )
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
    )
    return plans


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_plan_check_detects_unscalable_operators_before_checkpoint(spark, stored_plans):
    checkpoint(spark.range(2).crossJoin(spark.range(2)))
    assert [
        operator for operator in UNSCALABLE_OPERATORS if operator in stored_plans[0]
    ]
