"""Operators checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from proofdesk import runs
from proofdesk.functions.text import phone_key
from proofdesk.operators.windows import latest_moment
from proofdesk.sources.tables import Tables


def test_work_sessions_match_sequential_merge(spark, small):
    cards = Tables(spark, small).timecards.collect()
    valid = sorted((c for c in cards if c.in_ts and c.out_ts and c.out_ts >= c.in_ts),
                   key=lambda c: (c.mgr_id, c.in_ts, c.out_ts, c.job_id))
    want = []
    current = None
    for c in valid:
        if current and current[0] == c.mgr_id and c.in_ts <= current[2] + timedelta(minutes=15):
            current[2] = max(current[2], c.out_ts)
            current[3] += 1
            current[4].add(c.job_id)
        else:
            if current:
                want.append(current)
            current = [c.mgr_id, c.in_ts, c.out_ts, 1, {c.job_id}]
    want.append(current)
    want = sorted((m, s, e, n, len(j)) for m, s, e, n, j in want)
    got = sorted(tuple(r) for r in runs.reviewer_work_sessions(spark, small).collect())
    assert got == want


def test_overlap_pairs_match_all_pairs(spark, odd):
    cards = [c for c in Tables(spark, odd).timecards.collect()
             if c.in_ts and c.out_ts and c.out_ts > c.in_ts]
    by_reviewer = defaultdict(list)
    for c in cards:
        by_reviewer[c.mgr_id].append(c)
    want = 0
    for group in by_reviewer.values():
        group.sort(key=lambda c: c.in_ts)
        for i, a in enumerate(group):
            for b in group[i + 1:]:
                if b.in_ts >= a.out_ts:
                    break
                want += 1
    assert runs.timecard_overlaps(spark, odd).count() == want


def test_identity_clusters_match_union_find(spark, small):
    t = Tables(spark, small)
    links = []
    for df in (t.staged_jobs, t.job_ledger):
        keyed = df.where("shopper_id is not null").select(
            "shopper_id", phone_key(df.phone1).alias("k1"), phone_key(df.phone2).alias("k2")).collect()
        for r in keyed:
            links += [(r.shopper_id, k) for k in (r.k1, r.k2) if k is not None]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, k in links:
        a, b = find(("s", s)), find(("k", k))
        if a != b:
            parent[a] = b
    members = defaultdict(set)
    for s, _ in links:
        members[find(("s", s))].add(s)
    want = sorted((s, min(m), len(m)) for m in members.values() for s in m)
    got = sorted(tuple(r) for r in runs.shopper_identity_clusters(spark, small).collect())
    assert got == want


def test_shopper_master_equals_a_loop_over_people(spark, odd):
    t = Tables(spark, odd)
    person = {r.shopper_id: r.cluster_id for r in runs.shopper_identity_clusters(spark, odd).collect()}
    columns = ["shopper_id", "job_id", "job_date", "shopper_first_name", "shopper_last_name", "shopper_state", "shopper_zip"]
    people = defaultdict(list)
    for r in t.staged_jobs.select(*columns).unionByName(t.job_ledger.select(*columns)).where("shopper_id is not null").collect():
        people[person.get(r.shopper_id, r.shopper_id)].append(r)

    def latest(rows, column):
        known = [(r.job_date or datetime.min, r[column]) for r in rows if (r[column] or "").strip(" ")]
        last = max((d for d, _ in known), default=None)
        return min((v for d, v in known if d == last), key=str.encode, default=None)

    want = []
    for who, rows in people.items():
        days = [r.job_date.date() for r in rows if r.job_date]
        want.append((who, sorted({r.shopper_id for r in rows}), *(latest(rows, c) for c in columns[3:]),
                     len({r.job_id for r in rows} - {None}), min(days, default=None), max(days, default=None)))
    got = runs.shopper_master(spark, odd)
    assert got.columns[:2] == ["person_id", "shopper_ids"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])


def test_latest_moment_within_and_before_the_day(spark):
    draw = random.Random(3)
    def moment():
        return datetime(2024, 3, 1) + timedelta(hours=draw.randrange(24 * 12))
    moments, rows = [moment() for _ in range(9)] + [None], [(i, moment()) for i in range(200)] + [(200, None), (201, datetime(2020, 1, 1))]
    found = latest_moment(spark.createDataFrame(rows, "id int, at timestamp_ntz"), "at",
                          spark.createDataFrame([(m,) for m in moments], "since timestamp_ntz"))
    want = [(i, at, max((m for m in moments if m and at and m <= at), default=None)) for i, at in rows]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == want


def test_shared_time_reads_and_sorts_the_cards_once(spark, small):
    plan = runs.job_labour_minutes(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_jobs_of_several_reviewers_in_one_pass(spark, odd):
    t = Tables(spark, odd)
    jobs, staff = defaultdict(list), {r.mgr_id for r in t.reviewers.collect() if r.is_proofer}
    for c in t.timecards.collect():
        jobs[c.job_id].append(c)
    last = {r.job_id: r.mgr_id for r in runs.last_card_per_job(spark, odd).collect()}
    want = []
    for job, cards in jobs.items():
        who = {c.mgr_id for c in cards}
        if len(who) > 1:
            want.append((job, len(who), len(cards), len(who & staff), last[job]))
    found = runs.multi_reviewer_jobs(spark, odd)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet [job_id") == 1
