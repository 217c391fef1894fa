"""Plan shape: the range join is an equi-join, no Python runs per row, and the
checkout filter reaches the Parquet scan."""

from clickmart.plans.warehouse import Warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark, sf001):
    wh = Warehouse(spark, sf001)
    geo_plan = _plan(wh.ip_locations)
    assert "NestedLoopJoin" not in geo_plan and "CartesianProduct" not in geo_plan
    fact_plan = _plan(wh.fact_sales_order)
    for slow in ("BatchEvalPython", "ArrowEvalPython", "NestedLoopJoin", "CartesianProduct"):
        assert slow not in fact_plan
    stg_plan = _plan(wh.stg_sales_order)
    assert "EqualTo(collection,checkout_success)" in stg_plan
    assert "option:" not in stg_plan.split("ReadSchema:")[1].split("\n")[0]
