"""Streams end equal to their batch jobs, also when stopped and restarted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from proofdesk import runs
from proofdesk.plans import scorecard
from proofdesk.session import new_run_dir
from proofdesk.sources.tables import Tables
from proofdesk.streaming import credit
from proofdesk.streaming import jobs as stream_jobs
from proofdesk.streaming.timecard_import import LINES_SCHEMA, stream_timecard_files
from conftest import rows_of
from helpers import REVIEWER_SCHEMA, TIMECARD_SCHEMA, config, staged, ts


def test_minutes_stream_over_many_files_with_restart(spark, small):
    run_dir = new_run_dir(spark, "test-stream-minutes")
    source = f"{run_dir}/cards"
    cards = Tables(spark, small).timecards
    parts = cards.randomSplit([1.0, 1.0, 1.0], seed=5)
    parts[0].write.parquet(source)
    ckpt, sink = f"{run_dir}/ckpt", f"{run_dir}/sink"
    stream_jobs.stream_reviewer_minutes(spark, source, ckpt, sink, runs.RUN_AS_OF, files_per_batch=2)
    for p in parts[1:]:
        p.write.mode("append").parquet(source)
    got = stream_jobs.stream_reviewer_minutes(spark, source, ckpt, sink, runs.RUN_AS_OF,
                                              files_per_batch=2)
    want = scorecard.reviewer_minutes_by_period(cards, runs.RUN_AS_OF)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_timecard_file_stream_survives_a_failed_batch(spark, small):
    run_dir = new_run_dir(spark, "test-stream-import")
    t = Tables(spark, small)
    landing = f"{run_dir}/landing"
    names = [r.file_name for r in t.landed_files.where(F.col("size_bytes") > 0)
             .where(F.col("folder").startswith("/landing/time")).orderBy("landed_ts").collect()]
    for name in names:
        t.landed_lines.where(F.col("file_name") == name).select(*LINES_SCHEMA.fieldNames()) \
            .coalesce(1).write.mode("append").parquet(landing)
    schema = t.schema_of("timecards")
    args = (spark, landing, schema, f"{run_dir}/ckpt", f"{run_dir}/sink", f"{run_dir}/rejects")
    with pytest.raises(Exception):
        stream_timecard_files(*args, fail_on_batch=1)
    got = stream_timecard_files(*args)
    want = runs.load_timecards_from_files(spark, small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_new_jobs_stream_in_any_order_equals_the_batch_job(spark, odd):
    run_dir = new_run_dir(spark, "test-stream-new-jobs")
    t, source = Tables(spark, odd), f"{run_dir}/staged"
    first, second = t.staged_jobs.randomSplit([1.0, 1.0], seed=3)
    args = (spark, source, t.survey_config, t.match_overrides, t.job_ledger, runs.RUN_AS_OF, f"{run_dir}/ckpt", f"{run_dir}/sink")
    second.repartition(3).write.parquet(source)
    stream_jobs.stream_new_jobs(*args, files_per_batch=2)
    written = spark.read.parquet(f"{run_dir}/sink/batch_id=0").inputFiles()
    first.repartition(2).write.mode("append").parquet(source)
    got = stream_jobs.stream_new_jobs(*args, files_per_batch=1)
    assert rows_of(got) == rows_of(runs.new_jobs(spark, odd))
    assert spark.read.parquet(f"{run_dir}/sink/batch_id=0").inputFiles() == written


def test_qa_error_stream_equals_the_batch_job(spark, odd):
    assert rows_of(runs.streaming_qa_error_counts(spark, odd)) == rows_of(
        runs.qa_errors_by_month(spark, odd).select("mgr_id", "month", "errors", "jobs"))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_scorecard_stream_moves_credit_and_equals_the_batch_job(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    run_dir, t = new_run_dir(spark, "test-stream-scorecard"), Tables(spark, tables_dir)
    cards, exports = t.timecards.randomSplit([2.0, 1.0], seed=8), t.staged_jobs.randomSplit([1.0, 2.0], seed=8)
    args = (spark, f"{run_dir}/cards", f"{run_dir}/jobs", t.reviewers, t.survey_config, runs.RUN_AS_OF, run_dir)

    def scorecard_of(cards, exports):
        return rows_of(scorecard.reviewer_scorecard(t.reviewers, cards, exports, t.survey_config, runs.RUN_AS_OF))
    for number in (1, 0):  # the second part comes first, and both in several batches
        cards[number].repartition(2).write.mode("append").parquet(f"{run_dir}/cards")
        exports[number].repartition(2).write.mode("append").parquet(f"{run_dir}/jobs")
        got = rows_of(credit.stream_scorecard(*args, files_per_batch=1))
        assert got == (scorecard_of(cards[1], exports[1]) if number else scorecard_of(t.timecards, t.staged_jobs))


def test_credit_goes_to_the_last_card(spark):
    run_dir = new_run_dir(spark, "test-credit")
    staff = spark.createDataFrame([(1, "A", "a", True), (2, "B", "b", True), (3, "C", "c", False)], REVIEWER_SCHEMA)
    prices = config(spark, [(10, 1, 5, 1, "W", None, 30)])
    staged(spark, [{"job_id": 7, "survey_id": 5, "wave_id": 1, "job_status": "locked"}]).write.parquet(f"{run_dir}/jobs")
    finished = []
    # made-up cards of one job: each takes it from the one before, the third gives it to no proofer, the fourth comes too early
    for mgr, hour in ((1, 9), (2, 10), (3, 11), (1, 8)):
        cards = spark.createDataFrame([(7, mgr, ts(f"2024-11-04 0{hour - 8}:00:00"), ts(f"2024-11-04 {hour:02}:00:00"))], TIMECARD_SCHEMA)
        cards.write.mode("append").parquet(f"{run_dir}/cards")
        card = credit.stream_scorecard(spark, f"{run_dir}/cards", f"{run_dir}/jobs", staff, prices, runs.RUN_AS_OF, run_dir)
        finished.append([tuple(r) for r in card.orderBy("mgr_id").select("finished_ytd", "est_time_mtd").collect()])
    none, one = (None, None), (1, 30)
    assert finished == [[one, none], [none, one], [none, none], [none, none]]


def test_credit_state_holds_groups_of_jobs(spark):
    # made-up jobs, each with one card of one reviewer
    run_dir, jobs = new_run_dir(spark, "test-credit-groups"), 3 * credit.GROUPS
    spark.range(jobs).selectExpr("id AS job_id", "id % 2 AS mgr_id", "timestamp_ntz'2024-11-04 09:00:00' AS in_ts",
                                 "timestamp_ntz'2024-11-04 09:10:00' AS out_ts").write.parquet(f"{run_dir}/cards")
    exported = staged(spark, [{"survey_id": 5, "wave_id": 1, "job_status": "locked"}]).drop("job_id").crossJoin(spark.range(jobs).toDF("job_id"))
    exported.write.parquet(f"{run_dir}/jobs")
    staff = spark.createDataFrame([(0, "A", "a", True), (1, "B", "b", True)], REVIEWER_SCHEMA)
    card = credit.stream_scorecard(spark, f"{run_dir}/cards", f"{run_dir}/jobs", staff, config(spark, [(10, 1, 5, 1, "W", None, 30)]),
                                   runs.RUN_AS_OF, run_dir)
    assert [r.finished_ytd for r in card.collect()] == [jobs // 2] * 2
    assert 0 < spark.read.format("statestore").load(f"{run_dir}/credit-state").count() <= credit.GROUPS
