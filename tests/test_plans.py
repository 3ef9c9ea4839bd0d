"""Physical plans of the warehouse jobs: no Python rows, no cartesian products, keyed windows."""

from __future__ import annotations

import pytest

from ladle import jobs

JOBS = ["fact_order_transactions", "mart_order_campaign", "mart_order_driver", "mart_zone_hour",
        "report_customer_acquisition", "report_incentive_impact", "report_restaurant_complaints",
        "report_retargeting_performance", "mart_retargeting_gap", "warehouse_quality_suite"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, tiny, name):
    plan = getattr(jobs, name)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_scans_prune_columns_and_push_filters(spark, tiny):
    plan = jobs.report_complaint_summary(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    ticket_scan = [ln for ln in plan.splitlines() if "support_tickets" in ln][0]
    assert "ticket_id" in ticket_scan
    assert "resolved_by_agent_id" not in ticket_scan and "channel" not in ticket_scan
    reach = jobs.approx_campaign_reach(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_id)]" in reach


@pytest.mark.parametrize("name", ["mart_order_campaign", "report_customer_acquisition"])
def test_customers_are_not_sent_through_the_driver(spark, tiny, name):
    """Joins deal out the customer dimension even where it is small enough to broadcast."""
    plan = getattr(jobs, name)(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    joins = [ln for ln in plan.splitlines() if "Join" in ln and ("customer_sk" in ln or ("_pit_key" in ln and "customer_id" in ln))]
    assert joins and all("strategy=merge" in ln for ln in joins)
