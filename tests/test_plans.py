"""Plan shape checks: every job stays inside Spark's own operators."""

import pytest
from compare import data_dir

from bizlens.plans import allocation, delivery, loyalty, retention, subscriptions

READ_ONLY_JOBS = [
    getattr(module, name)
    for module, prefix in ((loyalty, "diner_"), (delivery, "pizza_"),
                           (subscriptions, "subs_"), (retention, "subs_"), (allocation, "bank_"))
    for name in dir(module)
    if name.startswith(prefix) and callable(getattr(module, name))
]

# Compounding is a vectorised per-batch function (a sequential recurrence).
ARROW_BATCH_JOBS = {"bank_daily_interest_compound", "bank_provisioning_report"}


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_plan_has_no_cartesian_or_python_rows(spark, job):
    plan = _plan_text(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if job.__name__ not in ARROW_BATCH_JOBS:
        assert "MapInPandas" not in plan and "MapInArrow" not in plan and "ArrowEvalPython" not in plan


def test_scans_are_pruned_and_year_filter_pushed(spark):
    df = subscriptions.subs_plan_events(spark, data_dir("sf0.001"))
    plan = _plan_text(df)
    assert "PushedFilters: [IsNotNull(start_date), GreaterThanOrEqual(start_date" in plan
    scan = loyalty.diner_visit_days(spark, data_dir("sf0.001"))
    assert "ReadSchema: struct<customer_id:string,order_date:date>" in _plan_text(scan)
