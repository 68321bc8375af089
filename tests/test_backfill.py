"""The rebuilt ledger equals a loop over the days, one append after the other."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from proofdesk.plans import backfill, pricing
from proofdesk.settings import STAGED_COLUMNS
from proofdesk.sources.tables import Tables

from helpers import config, day, staged, ts

OTHERS = [c for c in STAGED_COLUMNS if c != "job_id"]


def day_by_day(priced: list, export_days: int, lookback: int) -> list:
    """(run date, job, pricing row, due date) of every append, in a plain loop over the days."""
    dated = [r for r in priced if r.job_date is not None]
    ledger, found = defaultdict(list), []
    today, last = min(r.job_date for r in dated).date(), max(r.job_date for r in dated).date()
    while today <= last:
        jobs = defaultdict(list)
        for r in dated:
            if today - timedelta(days=export_days) < r.job_date.date() <= today:
                jobs[r.job_id].append(r)
        for job, copies in jobs.items():
            best = min(copies, key=lambda r: [(v is not None, v) for v in (r.spm_id, *(r[c] for c in OTHERS))])
            if job is None or not any(due is not None and due > today - timedelta(days=lookback) for due in ledger[job]):
                ledger[job].append(best.due_date)
                found.append((today, job, best.spm_id, best.due_date))
        today += timedelta(days=1)
    return sorted(found, key=str)


def rebuilt(table) -> list:
    return sorted(((r.run_date, r.job_id, r.spm_id, r.due_date) for r in table.collect()), key=str)


def test_small_history(spark):
    # made-up jobs: one that expires, one without due date, copies that take over from each other, none and no dates
    rows = [(1, 1, "2024-01-01", "2024-01-03"), (2, 1, "2024-01-02", None), (3, 2, "2024-01-01", "2024-01-20"), (3, 1, "2024-01-04", "2024-01-01"),
            (3, 9, "2024-01-06", "2024-01-02"), (None, 1, "2024-01-03", "2024-02-01"), (None, 9, "2024-01-05", None), (4, 1, None, "2024-01-01"),
            (5, 1, "2024-01-12", "2024-01-12")]
    jobs = staged(spark, [{"job_id": j, "client_id": 1, "survey_id": 1, "wave_id": w, "job_date": d and ts(d), "due_date": due and day(due)}
                          for j, w, d, due in rows])
    prices = config(spark, [(10, 1, 1, 1, "W", None, None), (20, 1, 1, 2, "W", None, None)])
    overrides = spark.createDataFrame([], "client_id bigint, survey_id bigint, wave_id bigint, spm_id bigint")
    want = day_by_day(pricing.match_pricing(jobs, prices, overrides).collect(), 5, 6)
    assert rebuilt(backfill.backfill_by_day(jobs, prices, overrides, 5, 6)) == want
    assert len([r for r in want if r[1] is None]) == 7 and len({r[0] for r in want if r[1] == 1}) == 1
    assert backfill.backfill_by_day(jobs.limit(0), prices, overrides).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_given_history(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    jobs = t.staged_jobs.where("job_id is null or job_id % 7 = 0")  # a loop over all of them takes long
    want = day_by_day(pricing.match_pricing(jobs, t.survey_config, t.match_overrides).collect(), backfill.EXPORT_DAYS, 94)
    assert rebuilt(backfill.backfill_by_day(jobs, t.survey_config, t.match_overrides)) == want
