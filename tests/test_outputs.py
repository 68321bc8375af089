"""Results that depend on odd values: missing keys, blanks in texts, time zones, long-tailed labels."""

from __future__ import annotations

import math
import os
import random
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofdesk import runs
from proofdesk.operators.windows import rank_at_scale
from proofdesk.plans import models, pricing, reports, scorecard
from proofdesk.session import new_run_dir
from proofdesk.sinks import files
from proofdesk.sinks.catalog import BATCH, TableCatalog
from proofdesk.sources.delimited import field_check
from proofdesk.sources.tables import Tables
from conftest import rows_of, sort_key
from helpers import day, staged


def test_unmatched_jobs_groups_missing_keys(spark):
    priced = spark.createDataFrame(
        [(1, None, 5, 2, None), (1, None, 5, None, None), (2, None, 5, 1, None), (3, 9, None, 4, None), (4, 9, 1, 1, 77)],
        "job_id long, client_id long, survey_id long, wave_id long, spm_id long")
    assert rows_of(pricing.unmatched_jobs(priced)) == rows_of(spark.createDataFrame(
        [(None, 5, 3, 2, [1, 2]), (9, None, 1, 1, [4])], "a long, b long, c long, d long, e array<long>"))


def test_csv_keeps_texts_as_they_are(spark):
    # made-up names with blanks, quotes, commas, line breaks, an empty text and a missing one
    df = spark.createDataFrame([(i, t) for i, t in enumerate([" a ", "b,c", 'd"e', "f\ng", "", None])], "id long, name string")
    path = f"{new_run_dir(spark, 'csv')}/names"
    files.write_csv(df, path)
    assert sorted(map(tuple, files.read_csv(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_field_check_reads_to_the_end(spark):
    # made-up fields: an impossible second, and line breaks behind a value of each type
    cases = [("2024-01-02 03:04:60", T.TimestampNTZType()), ("2024-01-02 03:04:05\r", T.TimestampNTZType()),
             ("7\r", T.LongType()), ("1.5\n", T.DecimalType(19, 4)), ("2024-01-02\r", T.DateType()), ("1\r", T.BooleanType())]
    row = spark.range(1).select(*[field_check(F.lit(v), t)[0].alias(f"c{i}") for i, (v, t) in enumerate(cases)]).first()
    assert not any(row)


def test_readings_ignore_the_planning_machines_zone(spark, small):
    t, as_of, zone = Tables(spark, small), datetime(2024, 11, 2, 18), os.environ.get("TZ")
    single = scorecard.reviewer_scorecard(t.reviewers, t.timecards, t.staged_jobs, t.survey_config, as_of)
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        many = scorecard.reviewer_scorecards(t.reviewers, t.timecards, t.staged_jobs, t.survey_config, [(1, as_of)])
        assert rows_of(many.drop("key")) == rows_of(single)
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()


def test_minutes_far_out_reach_training(spark):
    labels = [r.label for r in models.with_label(spark.createDataFrame([(1,), (60,), (500_000,)], "actual long")).collect()]
    assert [round(math.sinh(x)) for x in labels] == [1, 60, 500_000]


def ledger_catalog(spark, tables_dir):
    """A catalog with a ledger, the arguments of an append to it, and what that has to add."""
    catalog, args = runs._ledger_workspace(spark, tables_dir, "test-ledger")
    return catalog, args, rows_of(runs.new_jobs(spark, tables_dir))


def test_ledger_keeps_its_rows_and_gains_the_new_jobs(spark, odd):
    catalog, args, added = ledger_catalog(spark, odd)
    before = rows_of(catalog.table("job_ledger"))
    rows, count = pricing.append_new_jobs(*args)
    assert rows_of(rows) == added and count == len(added) > 0
    assert rows_of(catalog.table("job_ledger")) == sorted(before + added, key=sort_key)


def test_ledger_is_as_before_until_an_append_completes(spark, odd, monkeypatch):
    catalog, args, added = ledger_catalog(spark, odd)
    before = rows_of(catalog.table("job_ledger"))

    def stopped(*_):
        raise KeyboardInterrupt
    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(catalog, "publish_batch", stopped)
            pricing.append_new_jobs(*args)
        assert rows_of(catalog.table("job_ledger")) == before
    pricing.append_new_jobs(*args)
    assert rows_of(catalog.table("job_ledger")) == sorted(before + added, key=sort_key)


def test_append_fails_whole(spark):
    catalog = TableCatalog.create(spark, new_run_dir(spark, "test-batches"))
    catalog.save_in_batches("notes", spark.createDataFrame([("kept", 1)], "note string, id long"))
    # the last of many made-up rows can't be computed
    broken = spark.range(0, 1000, 1, 4).select(F.expr("if(id = 999, raise_error('broken'), id)").cast("long").alias("id"))
    with pytest.raises(Exception, match="broken"):
        catalog.write_batch("notes", broken)
    with pytest.raises(ValueError, match="no column other"):
        catalog.write_batch("notes", spark.createDataFrame([(2,)], "other long"))
    assert rows_of(catalog.table("notes")) == [("kept", 1)]


def test_declared_defaults_fill_what_an_append_leaves_out(spark):
    catalog = TableCatalog.create(spark, new_run_dir(spark, "test-defaults"))
    spark.sql(f"CREATE TABLE {catalog.qualified('fees')} (id long, fee int DEFAULT 5, kind string DEFAULT 'new', note string, {BATCH} string) "
              f"USING parquet PARTITIONED BY ({BATCH})")
    rows = spark.createDataFrame([(None, 1), (7, 2)], "fee int, id long")
    catalog.publish_batch("fees", catalog.write_batch("fees", rows))
    assert rows_of(catalog.table("fees")) == [(1, None, "new", None), (2, 7, "new", None)]


def test_ranks_over_all_rows(spark):
    draw = random.Random(4)
    values = [draw.choice([None, 0.5, 1.0, *range(40)]) for _ in range(400)] + [1.0] * 300  # one value holds most rows
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)], "id long, v double").repartition(5)
    want = {i: 1 + sum(o is not None and (v is None or o > v) for o in values) for i, v in enumerate(values)}
    assert {r.id: r.place for r in rank_at_scale(df, {"v": "place"}).collect()} == want
    assert rank_at_scale(df.limit(0), {"v": "place"}).count() == 0


def test_shoppers_are_ranked_by_finished_jobs_and_share(spark):
    # made-up jobs: (shopper, status, due, survey); those without shopper, not yet due or of the QA survey don't count
    rows = [(1, "Locked ", "2024-01-01", 5), (1, "open", "2024-01-01", None), (2, "EMAILED", "2024-01-01", 5), (2, "finalized", "2024-01-02", 5),
            (2, None, "2024-01-01", 5), (2, "hold b", "2024-01-01", 5), (3, "open", "2024-01-01", 5), (None, "locked", "2024-01-01", 5),
            (3, "locked", "2024-02-01", 5), (3, "locked", None, 5), (3, "locked", "2024-01-01", 5731)]
    jobs = staged(spark, [{"job_id": i, "shopper_id": s, "job_status": status, "due_date": due and day(due), "survey_id": survey}
                          for i, (s, status, due, survey) in enumerate(rows)])
    assert rows_of(reports.shopper_ranking(jobs, day("2024-02-01"), 5731)) == [(1, 2, 1, 0.5, 2, 1), (2, 4, 2, 0.5, 1, 1), (3, 1, 0, 0.0, 3, 3)]


def test_error_risk_ranks_faulty_jobs_higher(spark, medium):
    t = Tables(spark, medium)
    risks = {r.job_id: r.error_risk for r in runs.qa_error_risk_model(spark, medium).collect()}
    asked = models.proofed_jobs(t.timecards, t.staged_jobs, t.reviewers).where("job_id % 5 = 0").select("job_id")
    assert sorted(risks) == sorted(r.job_id for r in asked.collect()) and all(0 <= r <= 1 for r in risks.values())
    wrong = {r.job_id for r in t.qa_findings.collect()}
    bad, good = ([risk for job, risk in risks.items() if (job in wrong) == faulty] for faulty in (True, False))
    above = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert len(bad) >= 30 and above / (len(bad) * len(good)) >= 0.65
