"""The proofer scorecard kept current while timecards and export rows stream in.

A job counts for the reviewer of its last card, so a new card can move the job from one reviewer to another. The stream's
state holds, per job, its last card so far and the sums of its export rows with their pricing rows. When either changes, the
job's old share is taken back from the old reviewer and the new share given to the new one. Jobs are kept in groups by a hash
of their id, so that a batch is worked through a group at a time instead of job by job. Per batch the changes are
added to the totals of the batch before, which are one row per reviewer; a batch that is replayed starts from the same
totals again. Minutes and QA errors need no such state and stream as plain sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from proofdesk.functions.dates import epoch_micros, in_period, period_bounds
from proofdesk.plans import scorecard
from proofdesk.plans.scorecard import PERIODS
from proofdesk.settings import QA_SURVEY_ID
from proofdesk.streaming import jobs as streams

# Stands for a missing time or reviewer in the state, where it sorts first.
NONE = -(1 << 62)
CARD = ("is_card", "out", "mgr", "began", "periods")
SUMS = ("rows", "finished", "estimate", "unestimated")
JOB = ("job_id", *CARD, *SUMS)
CHANGES = ", ".join(f"{c} long" for c in ("mgr", "periods", *SUMS))
# Groups that the jobs are dealt to. Fixed, because the state of a stream that goes on is kept by group.
GROUPS = 2048


def _micros(ts: str) -> Column:
    return F.coalesce(epoch_micros(F.col(ts)), F.lit(NONE))


def _card_events(cards: DataFrame, as_of) -> DataFrame:
    """Timecards with the periods that their out stamp lies in, one bit each."""
    bounds = period_bounds(as_of)
    periods = sum(F.when(in_period(F.col("out_ts"), bounds[p]), 1 << i).otherwise(0) for i, p in enumerate(PERIODS))
    return cards.where(F.col("job_id").isNotNull()).select(
        "job_id", F.lit(1).cast("long").alias("is_card"), _micros("out_ts").alias("out"), F.coalesce("mgr_id", F.lit(NONE)).alias("mgr"),
        _micros("in_ts").alias("began"), periods.cast("long").alias("periods"), *[F.lit(0).cast("long").alias(c) for c in SUMS])


def _export_events(jobs: DataFrame, config: DataFrame) -> DataFrame:
    """Export rows with each pricing row of their survey: whether finished, and estimated minutes in hundredths."""
    priced = scorecard.with_pricing(jobs.where(F.col("job_id").isNotNull()), config)
    return priced.select(
        "job_id", *[F.lit(0).cast("long").alias(c) for c in CARD], F.lit(1).cast("long").alias("rows"),
        F.col("finished").cast("long").alias("finished"), F.coalesce((F.col("est_minutes") * 100).cast("long"), F.lit(0)).alias("estimate"),
        F.col("est_minutes").isNull().cast("long").alias("unestimated"))


def _merged(rows: np.ndarray) -> np.ndarray:
    """One row per job of ``rows`` (columns ``JOB``): its last card and the sums of its export rows."""
    job, is_card, out, mgr, began = rows.T[:5]
    # The latest out stamp wins, then the lowest reviewer, then the earliest in stamp.
    rows = rows[np.lexsort((began, mgr, -out, -is_card, job))]
    first = np.unique(rows[:, 0], return_index=True)[1]
    cards = 1 + len(CARD)
    return np.hstack([rows[first, :cards], np.add.reduceat(rows[:, cards:], first)])


def _shares(jobs: np.ndarray, sign: int) -> np.ndarray:
    """What ``jobs`` count for the reviewers of their last cards (columns as in ``CHANGES``), times ``sign``."""
    column = JOB.index
    known = jobs[(jobs[:, column("is_card")] == 1) & (jobs[:, column("rows")] > 0)]
    return np.hstack([known[:, [column("mgr"), column("periods")]], sign * known[:, column("rows"):]])


def _moved(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new rows of a group of jobs change: their old shares with a minus for the old reviewers, the new ones for
    the new."""
    jobs = np.frombuffer(state.get[0] if state.exists else b"", "int64").reshape(-1, len(JOB))
    for batch in batches:
        rows = batch[list(JOB)].to_numpy("int64")
        merged = _merged(np.vstack([jobs, rows]))
        changes = [_shares(known[np.isin(known[:, 0], rows[:, 0])], sign) for known, sign in ((jobs, -1), (merged, 1))]
        yield pd.DataFrame(np.vstack(changes), columns=["mgr", "periods", *SUMS])
        jobs = merged
    state.update((jobs.tobytes(),))


def _totals(changes: DataFrame) -> DataFrame:
    """Changes added up per reviewer: rows, and per period finished jobs, estimates and rows without one."""
    within = {p: F.col("periods").bitwiseAND(F.lit(1 << i)) != 0 for i, p in enumerate(PERIODS)}
    sums = [F.sum(F.when(inside, F.col(c)).otherwise(0)).alias(f"{c}_{p}") for c in SUMS[1:] for p, inside in within.items()]
    return changes.groupBy("mgr").agg(F.sum("rows").alias("rows"), *sums)


def _productivity(totals: DataFrame) -> DataFrame:
    """The scorecard's columns on credited jobs; reviewers who have none left are absent. An estimate is NULL where all of a
    reviewer's rows lie in the period without one."""
    estimate = lambda p: F.when(F.col("rows") != F.col(f"unestimated_{p}"), (F.col(f"estimate_{p}") / F.lit(100)).cast("decimal(28,2)"))
    return totals.where("rows > 0").select(
        F.col("mgr").alias("mgr_id"), *[F.col(f"finished_{p}") for p in PERIODS], *[estimate(p).alias(f"est_time_{p}") for p in PERIODS])


def stream_scorecard(spark: SparkSession, cards_source: str, jobs_source: str, reviewers: DataFrame, config: DataFrame, as_of,
                     run_dir: str, qa_survey_id: int = QA_SURVEY_ID, files_per_batch: int | None = None) -> DataFrame:
    """Take in what has arrived in the two source folders since the last call; returns the scorecard.

    Rows may arrive in any order and late. Once all have, the result equals ``reviewer_scorecard``. State and totals lie
    under ``run_dir``; a call after a stop goes on from there.
    """
    cards = streams.file_stream(spark, cards_source, spark.read.parquet(cards_source).schema, files_per_batch)
    jobs = streams.file_stream(spark, jobs_source, spark.read.parquet(jobs_source).schema, files_per_batch)
    events = _card_events(cards, as_of).unionByName(_export_events(jobs, config))
    events = events.withColumn("group", F.pmod(F.xxhash64("job_id"), F.lit(GROUPS)))
    changes = events.groupBy("group").applyInPandasWithState(_moved, CHANGES, "jobs binary", "update", GroupStateTimeout.NoTimeout)
    sink = f"{run_dir}/credit"

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = _totals(batch)
        if batch_id:
            totals = totals.unionByName(spark.read.parquet(f"{sink}/batch_id={batch_id - 1}"))
        summed = totals.groupBy("mgr").agg(*[F.sum(c).alias(c) for c in totals.columns[1:]])
        summed.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (changes.writeStream.outputMode("update").option("checkpointLocation", f"{run_dir}/credit-state")
                    .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    minutes = streams.stream_reviewer_minutes(spark, cards_source, f"{run_dir}/minutes-state", f"{run_dir}/minutes", as_of, files_per_batch)
    errors = streams.stream_qa_errors_by_quarter(spark, jobs_source, f"{run_dir}/errors-state", f"{run_dir}/errors", as_of, qa_survey_id,
                                                 files_per_batch)
    written = spark.read.parquet(sink)
    totals = written.where(F.col("batch_id") == written.agg(F.max("batch_id")).first()[0]).drop("batch_id")
    return scorecard.assemble_scorecard(reviewers, errors, _productivity(totals), minutes)
