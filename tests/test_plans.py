"""Plan shape: batch jobs stay on the JVM, never pair rows blindly, and push scans down."""

from __future__ import annotations

import pytest

from hortiflow import jobs

BATCH_JOBS = [
    "harvest_daily_upsert", "harvest_attributed", "allocation_mart", "inbound_surrogate_check",
    "batch_interval_overlaps", "crew_harvest_attribution", "greenhouse_daily_occupancy", "packing_house_load",
    "cost_usage_conflicts", "weighing_outlier_flags", "inbound_rule_violations", "harvest_packing_reconciliation",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unwritten(monkeypatch):
    """Jobs that store their result return its plan instead, so that the plan can be looked at."""
    monkeypatch.setattr(jobs, "_load", lambda spark, name, flagged, staging: flagged)
    monkeypatch.setattr(jobs.reports, "publish_report", lambda table, report: report)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_flagship_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(jobs.harvest_daily_upsert(spark, sf001))
    scan = [line for line in plan.splitlines() if "daily_inbound" in line][0]
    assert "harvester_name" not in scan and "input_time" not in scan
    assert "IsNotNull(batch_number)" in scan
