"""The proofer scorecard and its building blocks.

The scorecard has three independent branches, each reduced to one row per reviewer before any
join, so the branches never multiply each other:

* productivity: each job's last timecard credits its proofer; finished jobs and estimated
  minutes are counted per period (``reviewer_finished_by_period``);
* time: minutes over all timecards, per period (``reviewer_minutes_by_period``);
* errors: QA rows of the export, per quarter (``qa_errors_by_quarter``).

They are left-joined to the proofers, then variances, ratios and five global ranks are derived.
Periods are computed from one ``as_of`` reading of the clock.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofdesk.functions.dates import (
    days_between, in_period, minutes_between, ntz, period_bounds, quarter_bounds, to_datetime,
)
from proofdesk.functions.scalar import guarded_ratio, is_finished, time_variance, typed_null
from proofdesk.functions.text import normalized
from proofdesk.operators.periods import period_counts, period_sums
from proofdesk.operators.windows import latest_per_key, rank_by
from proofdesk.session import small_side
from proofdesk.settings import QA_SURVEY_ID, SURVEY_ROLLUP

PERIODS = ("ytd", "mtd", "wtd", "lw")

SCORECARD_COLUMNS = (
    ["mgr_id", "first_name", "last_name",
     "errors_ytd", "errors_q1", "errors_q2", "errors_q3", "errors_q4", "days_since_error",
     "error_rank"]
    + [f"finished_{p}" for p in PERIODS]
    + [f"time_{p}" for p in PERIODS]
    + [f"est_time_{p}" for p in PERIODS]
    + [f"variance_{p}" for p in PERIODS]
    + [f"percent_{p}" for p in PERIODS]
    + [f"rank_{p}" for p in PERIODS]
    + ["error_cost", "productivity_cost", "total_cost", "total_rank"]
)


def proofers(reviewers: DataFrame) -> DataFrame:
    """Reviewers whose ``is_proofer`` flag is true; a NULL flag is not a proofer."""
    return reviewers.where(F.col("is_proofer") == F.lit(True))


def last_card_per_job(timecards: DataFrame) -> DataFrame:
    """Each job's latest timecard by out stamp: the card that decides who gets credit.

    A NULL out stamp ranks below every time. Ties go to the lowest reviewer id, then the earliest
    in stamp (NULL first). Cards of every reviewer compete, proofer or not.
    """
    cards = timecards.select("job_id", "mgr_id", "in_ts", "out_ts")
    return latest_per_key(cards, ["job_id"], "out_ts",
                          [F.col("mgr_id").asc_nulls_first(), F.col("in_ts").asc_nulls_first()])


def credited_jobs(last_cards: DataFrame, reviewers: DataFrame, jobs: DataFrame,
                  config: DataFrame) -> DataFrame:
    """Last cards of proofers joined to the job export and to the pricing rows of the job's survey.

    A pricing row matches on survey and on either the same wave (NULL matches nothing) or a
    survey-wide rollup type. Client is not compared and matches are not de-duplicated: a job
    matching two pricing rows is counted twice, one matching none drops out.
    """
    staff = small_side(proofers(reviewers).select("mgr_id"))
    cards = last_cards.select("job_id", "mgr_id", "out_ts").join(staff, "mgr_id")
    export = jobs.select("job_id", "survey_id", "wave_id", "job_status")
    return with_pricing(cards.join(export, "job_id"), config).select(
        "job_id", "mgr_id", "out_ts", "spm_id", "job_status", "est_minutes", "release_on_hold", "finished")


def with_pricing(rows: DataFrame, config: DataFrame) -> DataFrame:
    """Export rows joined to every pricing row of their survey, as ``credited_jobs`` matches them, and whether that makes
    them ``finished``."""
    pricing = small_side(config.select(
        "spm_id", F.col("survey_id").alias("_survey"), F.col("wave_id").alias("_wave"),
        "rollup_type", "release_on_hold", "est_minutes"))
    joined = rows.join(pricing, (F.col("survey_id") == F.col("_survey"))
                       & ((F.col("wave_id") == F.col("_wave"))
                          | (normalized(F.col("rollup_type")) == SURVEY_ROLLUP)))
    return joined.withColumn("finished", is_finished(F.col("job_status"), F.col("release_on_hold")))


def reviewer_finished_by_period(credited: DataFrame, as_of) -> DataFrame:
    """Per proofer: finished credited jobs and estimated minutes (finished or not) per period."""
    periods = period_bounds(as_of)
    out = F.col("out_ts")
    return credited.groupBy("mgr_id").agg(
        *period_counts(credited, ["mgr_id"], out, periods, "finished_", where=F.col("finished")),
        *period_sums(F.col("est_minutes"), out, periods, "est_time_"))


def card_minutes(timecards: DataFrame) -> Column:
    """Minute boundaries crossed by a timecard, negative when it ends before it starts."""
    return minutes_between(F.col("in_ts"), F.col("out_ts"))


def reviewer_minutes_by_period(timecards: DataFrame, as_of) -> DataFrame:
    """Per reviewer: minutes over all timecards, and minutes of cards closed in each period.

    ``time_ytd`` has no date filter at all; the other periods test the card's out stamp.
    """
    periods = period_bounds(as_of)
    minutes = card_minutes(timecards)
    out = F.col("out_ts")
    return timecards.groupBy("mgr_id").agg(
        F.sum(minutes).alias("time_ytd"),
        *period_sums(minutes, out, {k: v for k, v in periods.items() if k != "ytd"}, "time_"))


def qa_errors(jobs: DataFrame, qa_survey_id: int = QA_SURVEY_ID) -> DataFrame:
    """QA error rows of the export: the reviewer who erred (``mgr_id``) and when (``job_date``)."""
    return (jobs.where(F.col("survey_id") == F.lit(qa_survey_id))
                .select(F.col("user_loc_id").alias("mgr_id"), "job_date", "job_id"))


def qa_errors_by_quarter(jobs: DataFrame, as_of, qa_survey_id: int = QA_SURVEY_ID) -> DataFrame:
    """Per reviewer: QA errors in the year of ``as_of`` and in each quarter, and days since the
    latest error in any year (negative when it lies after ``as_of``)."""
    errors = qa_errors(jobs, qa_survey_id)
    ts = F.col("job_date")
    year_start = period_bounds(as_of)["ytd"]
    quarters = quarter_bounds(as_of)
    return errors.groupBy("mgr_id").agg(
        F.count_if(in_period(ts, year_start)).alias("errors_ytd"),
        *[F.count_if(in_period(ts, b)).alias(f"errors_{q}") for q, b in quarters.items()],
        days_between(F.max(ts), ntz(as_of)).alias("days_since_error"))


def assemble_scorecard(staff: DataFrame, errors: DataFrame, productivity: DataFrame,
                       minutes: DataFrame) -> DataFrame:
    """Left-join the three per-reviewer branches to the proofers and derive ratios and ranks.

    A reviewer absent from a branch keeps NULL in its columns.
    """
    base = (proofers(staff).select("mgr_id", "first_name", "last_name")
            .join(errors, "mgr_id", "left")
            .join(productivity, "mgr_id", "left")
            .join(minutes, "mgr_id", "left"))
    derived = [F.col(c) for c in base.columns]
    for p in PERIODS:
        derived.append(time_variance(F.col(f"time_{p}"), F.col(f"est_time_{p}")).alias(f"variance_{p}"))
        derived.append(guarded_ratio(F.col(f"time_{p}"), F.col(f"est_time_{p}")).alias(f"percent_{p}"))
    card = base.select(*derived)
    card = rank_by(card, "errors_ytd", "error_rank")
    for p in PERIODS:
        card = rank_by(card, f"percent_{p}", f"rank_{p}")
    for c in ("error_cost", "productivity_cost", "total_cost", "total_rank"):
        card = card.withColumn(c, typed_null("int"))
    return card.select(*SCORECARD_COLUMNS)


def reviewer_scorecard(reviewers: DataFrame, timecards: DataFrame, jobs: DataFrame,
                       config: DataFrame, as_of, qa_survey_id: int = QA_SURVEY_ID) -> DataFrame:
    """One scorecard row per proofer for the reading of the clock ``as_of``."""
    as_of = to_datetime(as_of)
    credited = credited_jobs(last_card_per_job(timecards), reviewers, jobs, config)
    return assemble_scorecard(
        reviewers,
        qa_errors_by_quarter(jobs, as_of, qa_survey_id),
        reviewer_finished_by_period(credited, as_of),
        reviewer_minutes_by_period(timecards, as_of))


def finished_not_credited(timecards: DataFrame, reviewers: DataFrame, jobs: DataFrame) -> DataFrame:
    """Finished jobs whose last card belongs to someone other than a proofer.

    Nobody is credited for such a job, even when proofers logged time on it.
    """
    staff = small_side(proofers(reviewers).select("mgr_id", F.lit(True).alias("_proofer")))
    last = last_card_per_job(timecards).select("job_id", F.col("mgr_id").alias("last_mgr_id"))
    finished = (jobs.where(is_finished(F.col("job_status")))
                    .select("job_id").distinct())
    proofer_cards = (timecards.select("job_id", "mgr_id").join(staff, "mgr_id")
                     .groupBy("job_id").agg(F.count(F.lit(1)).alias("proofer_cards")))
    uncredited = (last.join(staff, F.col("last_mgr_id") == F.col("mgr_id"), "left")
                      .where(F.col("_proofer").isNull())
                      .select("job_id", "last_mgr_id"))
    return (uncredited.join(finished, "job_id", "left_semi")
                      .join(proofer_cards, "job_id", "left")
                      .select("job_id", "last_mgr_id",
                              F.coalesce(F.col("proofer_cards"), F.lit(0)).cast("bigint")
                              .alias("proofer_cards")))


# ---------------------------------------------------------------- many readings of the clock

def _period_days(clock: DataFrame, period: str) -> DataFrame:
    """(key, lo, hi, day) for every day that ``period`` of each reading of the clock touches."""
    lo, hi = period_bounds(F.col("as_of"))[period]
    return (clock.select("key", lo.alias("_lo"), hi.alias("_hi"))
                 .select("key", "_lo", "_hi",
                         F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi"))).alias("_day")))


# The clock's readings and their days are broadcast; a century of weeks is within this bound.
MOST_READINGS = 10_000


def _in_windows(facts: DataFrame, ts: str, clock: DataFrame, period: str) -> DataFrame:
    """Fact rows paired with each reading of the clock whose ``period`` holds their ``ts``.

    Facts join a small table of (reading, day) on the day of ``ts``, then the exact bounds are
    tested; a fact meets only the readings whose period touches its day, and no fact is shuffled.
    """
    days = F.broadcast(_period_days(clock, period))
    t = F.col(ts)
    return (facts.join(days, F.to_date(t) == F.col("_day"))
                 .where((t >= F.col("_lo")) & (t <= F.col("_hi")))
                 .drop("_lo", "_hi", "_day"))


def _since_year_start(facts: DataFrame, ts: str, clock: DataFrame, aggs: dict,
                      years: list[int]) -> DataFrame:
    """Per (mgr_id, key): aggregates over fact rows from 1 January of the reading's year on,
    with no upper bound. Facts are reduced per (mgr_id, year) first; each yearly row is then
    listed under every requested reading year at or before its own year and summed there, so the
    readings are matched with an equi-join.

    ``aggs`` maps an output name to a per-row value whose sum is wanted; ``years`` are the years
    of the readings.
    """
    yearly = facts.groupBy("mgr_id", F.year(F.col(ts)).alias("_y")).agg(
        *[F.sum(v).alias(n) for n, v in aggs.items()])
    spread = yearly.select(
        "*", F.explode(F.filter(F.array(*[F.lit(y) for y in sorted(set(years))]),
                                lambda y: y <= F.col("_y"))).alias("_ay"))
    keys = F.broadcast(clock.select("key", F.year("as_of").alias("_ry")))
    return (spread.join(keys, F.col("_ay") == F.col("_ry"))
                  .groupBy("mgr_id", "key").agg(*[F.sum(n).alias(n) for n in aggs]))


def _conditional_sum(total_rows: str, rows_in: str, sum_in: str) -> F.Column:
    """A period sum that adds 0 for rows outside the period: NULL only when every row is in
    the period with a NULL value, 0 when no row is in it."""
    return (F.when(F.coalesce(F.col(rows_in), F.lit(0)) < F.col(total_rows),
                   F.coalesce(F.col(sum_in), F.lit(0)))
             .otherwise(F.col(sum_in)))


def reviewer_scorecards(reviewers: DataFrame, timecards: DataFrame, jobs: DataFrame,
                        config: DataFrame, readings: list[tuple], key_name: str = "key",
                        qa_survey_id: int = QA_SURVEY_ID) -> DataFrame:
    """The scorecard for many readings of the clock at once.

    ``readings`` lists (key, as_of) pairs. Each key's rows equal ``reviewer_scorecard`` at its
    ``as_of``, with the key in front as ``key_name``. Facts are scanned once: bounded periods
    are matched through a small table of (reading, day) windows, year-to-date figures through
    yearly partial sums, and ranks are taken within each reading.
    """
    if len(readings) > MOST_READINGS:
        raise ValueError(f"at most {MOST_READINGS} readings at once")
    spark = timecards.sparkSession
    # As text, the clock doesn't pass through the time zone of the machine that plans the job.
    clock = spark.createDataFrame([(k, str(to_datetime(a))) for k, a in readings],
                                  ["key", "as_of"]).select(
        "key", F.col("as_of").cast("timestamp_ntz").alias("as_of"))
    bounded = ("mtd", "wtd", "lw")

    # time: all timecards of every reviewer
    cards = timecards.select("mgr_id", "out_ts", card_minutes(timecards).alias("_m"))
    t_total = cards.groupBy("mgr_id").agg(F.count(F.lit(1)).alias("_t_rows"),
                                          F.sum("_m").alias("time_ytd"))
    t_parts = [(_in_windows(cards, "out_ts", clock, p).groupBy("mgr_id", "key")
                .agg(F.count(F.lit(1)).alias(f"_t_n_{p}"), F.sum("_m").alias(f"_t_s_{p}")))
               for p in bounded]

    # productivity: last cards credited to proofers
    credited = credited_jobs(last_card_per_job(timecards), reviewers, jobs, config).select(
        "mgr_id", "out_ts", "finished", "est_minutes")
    c_total = credited.groupBy("mgr_id").agg(F.count(F.lit(1)).alias("_c_rows"))
    years = [to_datetime(a).year for _, a in readings]
    c_parts = [_since_year_start(credited.where(F.col("out_ts").isNotNull()), "out_ts", clock,
                                 {"_c_n_ytd": F.lit(1), "_c_s_ytd": F.col("est_minutes"),
                                  "finished_ytd": F.col("finished").cast("long")}, years)]
    c_parts += [(_in_windows(credited, "out_ts", clock, p).groupBy("mgr_id", "key")
                 .agg(F.count(F.lit(1)).alias(f"_c_n_{p}"), F.sum("est_minutes").alias(f"_c_s_{p}"),
                      F.count_if("finished").alias(f"finished_{p}")))
                for p in bounded]

    # errors: QA rows of the export
    errs = qa_errors(jobs, qa_survey_id).select("mgr_id", "job_date")
    e_total = errs.groupBy("mgr_id").agg(F.count(F.lit(1)).alias("_e_rows"),
                                         F.max("job_date").alias("_last"))
    e_ytd = _since_year_start(errs.where(F.col("job_date").isNotNull()), "job_date", clock,
                              {"errors_ytd": F.lit(1)}, years)
    quarterly = _quarter_counts(errs)
    years = small_side(clock.select("key", F.year("as_of").alias("_ay")))
    e_quarters = quarterly.join(years, F.col("_y") == F.col("_ay")).drop("_y", "_ay")

    # one row per (reading, proofer): each proofer row is repeated for every requested reading
    keys = [k for k, _ in readings]
    grid = (proofers(reviewers).select("mgr_id", "first_name", "last_name",
                                       F.explode(F.array(*[F.lit(k) for k in keys])).alias("key"))
            .join(small_side(clock), "key"))
    out = grid
    for frame in [t_total, c_total, e_total]:
        out = out.join(frame, "mgr_id", "left")
    for frame in t_parts + c_parts + [e_ytd, e_quarters]:
        out = out.join(frame, ["mgr_id", "key"], "left")

    has_errors = F.col("_e_rows").isNotNull()
    has_credit = F.col("_c_rows").isNotNull()
    has_cards = F.col("_t_rows").isNotNull()

    def when_present(flag, value):
        return F.when(flag, value)

    cols = [F.col("key"), F.col("mgr_id"), F.col("first_name"), F.col("last_name")]
    cols += [when_present(has_errors, F.coalesce(F.col("errors_ytd"), F.lit(0))).cast("bigint")
             .alias("errors_ytd")]
    cols += [when_present(has_errors, F.coalesce(F.col(f"errors_q{i}"), F.lit(0))).cast("bigint")
             .alias(f"errors_q{i}") for i in range(1, 5)]
    cols += [days_between(F.col("_last"), F.col("as_of")).alias("days_since_error")]
    cols += [when_present(has_credit, F.coalesce(F.col(f"finished_{p}"), F.lit(0))).cast("bigint")
             .alias(f"finished_{p}") for p in PERIODS]
    cols += [F.col("time_ytd")]
    cols += [when_present(has_cards, _conditional_sum("_t_rows", f"_t_n_{p}", f"_t_s_{p}"))
             .cast("bigint").alias(f"time_{p}") for p in bounded]
    cols += [when_present(has_credit, _conditional_sum("_c_rows", f"_c_n_{p}", f"_c_s_{p}"))
             .cast("decimal(28,2)").alias(f"est_time_{p}") for p in PERIODS]
    card = out.select(*cols)
    derived = [F.col(c) for c in card.columns]
    for p in PERIODS:
        derived.append(time_variance(F.col(f"time_{p}"), F.col(f"est_time_{p}")).alias(f"variance_{p}"))
        derived.append(guarded_ratio(F.col(f"time_{p}"), F.col(f"est_time_{p}")).alias(f"percent_{p}"))
    card = card.select(*derived)
    for metric, name in [("errors_ytd", "error_rank")] + [(f"percent_{p}", f"rank_{p}") for p in PERIODS]:
        w = Window.partitionBy("key").orderBy(F.col(metric).asc_nulls_first())
        card = card.withColumn(name, F.rank().over(w).cast("bigint"))
    for c in ("error_cost", "productivity_cost", "total_cost", "total_rank"):
        card = card.withColumn(c, typed_null("int"))
    return card.select(F.col("key").alias(key_name), *SCORECARD_COLUMNS)


def _quarter_counts(errs: DataFrame) -> DataFrame:
    """QA errors per (mgr_id, year) in each quarter of that year, each bound at 00:00."""
    ts = F.col("job_date")
    return errs.groupBy("mgr_id", F.year(ts).alias("_y")).agg(
        *[F.count_if(in_period(ts, b)).alias(f"errors_{q}") for q, b in quarter_bounds(ts).items()])


def saturday_evenings(first: date, last: date, hour: int = 18) -> list[tuple[date, datetime]]:
    """(Saturday, Saturday at ``hour``:00) for every Saturday from ``first`` up to ``last``."""
    day = first + timedelta(days=(5 - first.weekday()) % 7)
    out = []
    while day <= last:
        out.append((day, datetime(day.year, day.month, day.day, hour)))
        day += timedelta(days=7)
    return out
