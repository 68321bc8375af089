"""Hand-worked pricing cases: every match rule, NULL waves, overrides that lose, repeated and
NULL job ids, and the ledger lookback."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from helpers import OVERRIDE_SCHEMA, config, day, ledger, staged

from proofdesk.plans import pricing

AS_OF = datetime(2024, 11, 13, 14, 30)

# Pricing rows, overrides, staged jobs and ledger rows below are made up for the test.

CONFIG = [(1, 1, 10, 1, "W", True, "10"), (2, 1, 10, None, "W", True, "10"),
          (3, 1, 11, 7, "W", True, "10"), (4, 2, 20, 1, "W", True, "10"),
          (5, 2, 20, 2, "W", True, "10"), (9, 8, 80, 1, "W", True, "10")]
OVERRIDES = [(1, 10, 5, 2), (2, None, None, 9)]
JOBS = [(1, 1, 10, 1), (2, 1, 10, None), (3, 1, 10, -1), (4, 1, 11, 99), (5, 1, 10, 5),
        (6, 2, 20, 2), (7, 2, 21, 1), (8, 1, 10, 6), (9, 1, 10, 1), (9, 1, 10, 6),
        (None, 1, 10, 1), (None, 1, 10, 6)]
LEDGER = [(1, "2024-08-12"), (2, "2024-08-11"), (3, None)]


def _inputs(spark):
    jobs = staged(spark, [{"job_id": j, "client_id": c, "survey_id": s, "wave_id": w,
                           "phone1": "+1 555 0100 ext 123456789"} for j, c, s, w in JOBS])
    cfg = config(spark, CONFIG)
    over = spark.createDataFrame(OVERRIDES, OVERRIDE_SCHEMA)
    led = ledger(spark, [(j, None if d is None else day(d)) for j, d in LEDGER])
    return jobs, cfg, over, led


def test_match_rules_pick_least_offer(spark):
    jobs, cfg, over, _ = _inputs(spark)
    got = sorted(((r.job_id, r.wave_id), (r.spm_id, r.rule))
                 for r in pricing.match_pricing(jobs, cfg, over).collect() if r.job_id is not None)
    assert got == sorted([
        ((1, 1), (1, "wave")), ((2, None), (2, "wave")), ((3, -1), (2, "wave")),
        ((4, 99), (3, "sole")), ((5, 5), (2, "scoped")), ((6, 2), (5, "wave")),
        ((7, 1), (9, "client")), ((8, 6), (None, None)), ((9, 1), (1, "wave")),
        ((9, 6), (None, None))])


def test_new_jobs_rows(spark):
    jobs, cfg, over, led = _inputs(spark)
    rows = pricing.new_jobs(jobs, cfg, over, led, AS_OF).collect()
    got = {r.job_id: r for r in rows}
    assert sorted(got, key=lambda k: (k is None, k)) == [2, 3, 4, 5, 6, 7, 8, 9, None]
    assert [got[k].spm_id for k in (2, 3, 4, 5, 6, 7)] == [2, 2, 3, 2, 5, 9]
    assert got[8].spm_id is None and got[8].client_fee is None
    assert got[9].spm_id is None and got[9].wave_id == 6
    assert got[None].spm_id is None
    assert got[7].client_fee == Decimal("27") and got[7].approved_reimbursement == Decimal("0.9")
    assert all(len(r.phone1) == 20 for r in rows)


def test_override_beaten_and_unused_rows(spark):
    jobs, cfg, over, _ = _inputs(spark)
    beaten = {(r.job_id, r.override_spm_id, r.spm_id) for r in
              pricing.override_beaten(jobs, cfg, over).collect()}
    assert beaten == {(6, 9, 5)}
    priced = pricing.match_pricing(jobs, cfg, over)
    unused = {r.spm_id: r.offered for r in pricing.unused_config_rows(priced, jobs, cfg, over).collect()}
    assert unused == {4: False}
