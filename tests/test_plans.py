"""Plan shapes: the main jobs plan no nested-loop or Cartesian joins and run no Python code."""

from __future__ import annotations

import pytest

from proofdesk import runs

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["new_jobs", "reviewer_scorecard", "scorecard_weekly_history",
                                  "match_pricing", "timecard_overlaps", "pay_outliers",
                                  "proof_turnaround", "validate_records"])
def test_no_nested_loops_or_python(spark, small, name):
    text = plan_text(getattr(runs, name)(spark, small))
    assert not [f for f in FORBIDDEN if f in text], text


def test_scans_are_pruned(spark, small):
    text = plan_text(runs.reviewer_minutes_by_period(spark, small))
    assert "ReadSchema: struct<mgr_id:bigint,in_ts:timestamp_ntz,out_ts:timestamp_ntz>" in text


def test_overlapping_pairs_take_no_calendar_fields(spark, small):
    plan = runs.timecard_overlaps(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    above, join, below = plan.partition("Join Inner")
    assert join and "hour(" in below and "hour(" not in above, plan
