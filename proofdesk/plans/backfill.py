"""Rebuilding the job ledger: what a daily append would have added on every day of the export history.

A run per day would read the whole export hundreds of times. Instead each job is carried through its days at once:

1. Of the copies of a job with one job date only the first by the append's order can ever win.
2. A day's export covers the copies of the last ``EXPORT_DAYS`` days, so the copy that wins on a day is a sliding
   minimum. It only changes where a copy enters or leaves, which cuts a job's days into spans with one winner each.
3. Going through the spans in order, with the day up to which the ledger blocks the job, gives the days on which the winner
   is appended: once, and again on every day on which its due date no longer blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofdesk.operators.windows import first_per_key, full_row_order
from proofdesk.plans.pricing import match_pricing, to_ledger_rows
from proofdesk.session import stored
from proofdesk.settings import LEDGER_COLUMNS, LEDGER_LOOKBACK_DAYS, STAGED_COLUMNS

# Days of job dates that one export covers, its own day included.
EXPORT_DAYS = 93


def _daily_winners(priced: DataFrame) -> DataFrame:
    """Per job and job date the copy that an append prefers, with its place among the job's copies."""
    order = [F.col("spm_id").asc_nulls_first()] + full_row_order([c for c in STAGED_COLUMNS if c != "job_id"])
    dated = priced.where(F.col("job_date").isNotNull()).withColumn("day", F.unix_date(F.col("job_date").cast("date")))
    daily = first_per_key(dated, ["job_id", "day"], order).select(*STAGED_COLUMNS, "spm_id", "day")
    return daily.withColumn("place", F.row_number().over(Window.partitionBy("job_id").orderBy(*order)))


def _spans(daily: DataFrame, last_day: int, export_days: int) -> DataFrame:
    """(job_id, start, end, winner): spans of days on which one copy of a job wins; ``winner`` holds place and due date."""
    copy = F.struct("place", F.unix_date("due_date").alias("due"))
    leaves = F.col("day") + export_days
    changes = (daily.select("job_id", F.explode(F.array(
        F.struct(F.col("day").alias("start"), copy.alias("enters")), F.struct(leaves.alias("start"), F.lit(None).alias("enters")))).alias("at"))
                    .groupBy("job_id", "at.start").agg(F.min("at.enters").alias("enters")))
    by_day = Window.partitionBy("job_id").orderBy("start")
    return (changes.select("job_id", "start", F.min("enters").over(by_day.rangeBetween(1 - export_days, 0)).alias("winner"),
                           F.least(F.lead("start").over(by_day) - 1, F.lit(last_day)).alias("end"))
                   .where(F.col("winner").isNotNull() & (F.col("start") <= F.col("end"))))


def _appends(spans: Column, lookback: int) -> Column:
    """The (place, first, again, last) of each append from a job's spans in order: the winner is appended on day ``first``, and
    on every day from ``again`` to ``last``."""
    def step(state: Column, span: Column) -> Column:
        first = F.greatest(span["start"], state["free"])
        # A due date blocks while it lies after the day less the lookback; none never blocks.
        free = F.greatest(state["free"], span["winner"]["due"] + lookback)
        again = F.greatest(first + 1, free)
        run = F.struct(span["winner"]["place"].alias("place"), first.alias("first"), again.alias("again"), span["end"].alias("last"))
        return F.when(first > span["end"], state).otherwise(F.struct(free.alias("free"), F.concat(state["runs"], F.array(run)).alias("runs")))

    nothing = F.array().cast("array<struct<place:int,first:int,again:int,last:int>>")
    start = F.struct(F.lit(-(1 << 30)).alias("free"), nothing.alias("runs"))
    return F.aggregate(spans, start, step, lambda state: state["runs"])


def backfill_by_day(jobs: DataFrame, config: DataFrame, overrides: DataFrame, export_days: int = EXPORT_DAYS,
                    lookback: int = LEDGER_LOOKBACK_DAYS) -> DataFrame:
    """The ledger that daily appends build from nothing: ledger rows with ``run_date`` in front.

    There is one run per day from the least to the greatest job date. Each sees the staged rows whose job date
    falls on that day or the ``export_days`` - 1 days before it, and appends what ``new_jobs`` gives against the ledger so far.
    Rows without a job date are never exported. A job held only with NULL due dates is appended on every day it is
    exported; so is the NULL job id, which no ledger row blocks. No job has more spans than twice the days of the history.
    """
    daily = stored(_daily_winners(match_pricing(jobs, config, overrides)), "backfill-copies")
    last_day = daily.agg(F.max("day")).first()[0]
    spans = _spans(daily, last_day if last_day is not None else 0, export_days)
    # What is appended without a job id blocks nothing, as if it had no due date.
    winner = F.when(F.col("job_id").isNull(), F.struct(F.col("winner.place").alias("place"), F.lit(None).cast("int").alias("due"))
                    ).otherwise(F.col("winner"))
    per_job = spans.groupBy("job_id").agg(F.array_sort(F.collect_list(F.struct("start", "end", winner.alias("winner")))).alias("spans"))
    runs = per_job.select("job_id", F.explode(_appends(F.col("spans"), lookback)).alias("run"))
    again = F.when(F.col("run.again") <= F.col("run.last"), F.sequence("run.again", "run.last")).otherwise(F.array().cast("array<int>"))
    days = runs.select(F.col("job_id").alias("_job"), F.col("run.place").alias("_place"),
                       F.explode(F.concat(F.array("run.first"), again)).alias("_day"))
    appended = days.join(daily, F.col("job_id").eqNullSafe(F.col("_job")) & (F.col("place") == F.col("_place")))
    dated = to_ledger_rows(appended, config, keep=["_day"])
    return dated.select(F.date_from_unix_date("_day").alias("run_date"), *LEDGER_COLUMNS)
