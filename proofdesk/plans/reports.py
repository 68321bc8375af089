"""Operational reports over the staged export and the timecards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofdesk.functions.dates import epoch_micros, month_start, seconds_between, week_start
from proofdesk.functions.scalar import is_finished
from proofdesk.functions.text import normalized, phone_key, zip_class
from proofdesk.operators import graph, intervals
from proofdesk.operators.quantiles import exact_quantiles
from proofdesk.operators.windows import rank_at_scale
from proofdesk.plans.scorecard import card_minutes, last_card_per_job, proofers, qa_errors
from proofdesk.session import small_side, stored
from proofdesk.settings import (
    FINISHED_STATUSES, HOLD_STATUS, LEDGER_TEXT_WIDTHS, QA_SURVEY_ID, SESSION_GAP_MINUTES, SHIFT_HOURS,
)


# ---------------------------------------------------------------- staged export

def job_status_by_client_month(jobs: DataFrame) -> DataFrame:
    """Distinct jobs per client, month of job date and normalized status."""
    return (jobs.where(F.col("job_id").isNotNull())
                .groupBy("client_id", month_start(F.col("job_date")).alias("month"),
                         normalized(F.col("job_status")).alias("status"))
                .agg(F.countDistinct("job_id").alias("jobs")))


def long_text_clipping_report(jobs: DataFrame,
                              widths: dict[str, int] = LEDGER_TEXT_WIDTHS) -> DataFrame:
    """For each width-limited column: rows and distinct values the limit would cut, and the
    longest value, counted in Unicode characters."""
    aggs = []
    for c, limit in widths.items():
        over = F.length(F.col(c)) > limit
        aggs += [F.count_if(over).alias(f"{c}__rows"),
                 F.max(F.length(F.col(c))).alias(f"{c}__max"),
                 F.countDistinct(F.when(over, F.col(c))).alias(f"{c}__distinct")]
    wide = jobs.agg(*aggs)
    parts = [wide.select(F.lit(c).alias("column"), F.lit(limit).cast("int").alias("limit"),
                         F.col(f"{c}__rows").alias("rows_over"),
                         F.col(f"{c}__max").cast("int").alias("max_length"),
                         F.col(f"{c}__distinct").alias("distinct_over"))
             for c, limit in widths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zip_code_check(jobs: DataFrame, columns=("shopper_zip", "loc_zip")) -> DataFrame:
    """Rows per ZIP column and form of code (missing, zip5, zip9, short, other)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), zip_class(F.col(c)).alias("class"))
                                for c in columns]))
    return (jobs.select(pairs.alias("_p"))
                .groupBy(F.col("_p.column").alias("column"), F.col("_p.class").alias("class"))
                .agg(F.count(F.lit(1)).alias("rows")))


def overdue_jobs(jobs: DataFrame, as_of_date) -> DataFrame:
    """Staged jobs past their due date whose status is not finished or on hold."""
    day = F.lit(as_of_date)
    open_status = ~is_finished(F.col("job_status"), finished=FINISHED_STATUSES + (HOLD_STATUS,))
    return (jobs.where(F.col("job_id").isNotNull() & (F.col("due_date") < day) & open_status)
                .select("job_id", "client_id", "survey_id", "due_date", "job_status",
                        F.datediff(day, F.col("due_date")).alias("days_overdue"))
                .distinct())


def pay_outliers(chosen: DataFrame, factor: int = 5) -> DataFrame:
    """Jobs paid more than ``factor`` times the median pay of their survey."""
    paid = chosen.where(F.col("job_id").isNotNull() & F.col("job_pay").isNotNull())
    medians = exact_quantiles(paid, ["survey_id"], "job_pay", [0.5], ["survey_median"])
    m = small_side(medians.select(F.col("survey_id").alias("_s"), "survey_median"))
    return (paid.join(m, F.col("survey_id").eqNullSafe(F.col("_s")))
                .where(F.col("job_pay") > F.col("survey_median") * factor)
                .select("job_id", "survey_id", "job_pay",
                        F.col("survey_median").cast("decimal(19,4)").alias("survey_median"),
                        F.when(F.col("survey_median") != 0,
                               F.col("job_pay").cast("double") / F.col("survey_median").cast("double"))
                        .alias("ratio")))


def approx_distinct_shoppers_by_client(jobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per client, and an estimate of its distinct shoppers from a HyperLogLog++ sketch
    (relative standard deviation ``rsd``), merged map-side instead of shuffling shopper ids."""
    return jobs.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("shopper_id", rsd).alias("shoppers_estimate"))


def qa_errors_by_month(jobs: DataFrame, qa_survey_id: int = QA_SURVEY_ID) -> DataFrame:
    """QA errors and distinct erring jobs per reviewer per month of the error."""
    return (qa_errors(jobs, qa_survey_id)
            .groupBy("mgr_id", month_start(F.col("job_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("errors"), F.countDistinct("job_id").alias("jobs")))


def scheduler_workload(jobs: DataFrame, reviewers: DataFrame,
                       qa_survey_id: int = QA_SURVEY_ID) -> DataFrame:
    """Distinct jobs and clients per scheduler per Sunday-to-Saturday week of job date."""
    known = small_side(reviewers.select(F.col("mgr_id").alias("_m")).distinct()
                       .withColumn("known", F.lit(True)))
    work = jobs.where(F.col("job_id").isNotNull()
                      & ~F.coalesce(F.col("survey_id") == qa_survey_id, F.lit(False)))
    agg = (work.groupBy("scheduler_mgr_id", week_start(F.col("job_date")).alias("week"))
               .agg(F.countDistinct("job_id").alias("jobs"),
                    F.countDistinct("client_id").alias("clients")))
    return (agg.join(known, F.col("scheduler_mgr_id") == F.col("_m"), "left")
               .select("scheduler_mgr_id", "week", "jobs", "clients",
                       F.coalesce(F.col("known"), F.lit(False)).alias("known")))


# ---------------------------------------------------------------- timecards

def reviewer_daily_minutes(timecards: DataFrame) -> DataFrame:
    """Cards and minutes per reviewer per day of card close; open cards left out."""
    return (timecards.where(F.col("out_ts").isNotNull())
                     .groupBy("mgr_id", F.to_date("out_ts").alias("day"))
                     .agg(F.count(F.lit(1)).alias("cards"),
                          F.sum(card_minutes(timecards)).alias("minutes")))


def reviewer_weekly_minutes(timecards: DataFrame) -> DataFrame:
    """Cards, distinct jobs and minutes per reviewer per Sunday-to-Saturday week of card close."""
    return (timecards.where(F.col("out_ts").isNotNull())
                     .groupBy("mgr_id", week_start(F.col("out_ts")).alias("week"))
                     .agg(F.count(F.lit(1)).alias("cards"),
                          F.countDistinct("job_id").alias("jobs"),
                          F.sum(card_minutes(timecards)).alias("minutes")))


def duplicate_timecards(timecards: DataFrame) -> DataFrame:
    """Timecard rows occurring more than once (NULLs equal to NULLs), with their copy count."""
    return (timecards.groupBy("job_id", "mgr_id", "in_ts", "out_ts")
                     .agg(F.count(F.lit(1)).alias("copies"))
                     .where(F.col("copies") >= 2))


def timecard_anomalies(timecards: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per (card row, issue): open, no_start, negative, or orphan (job not exported)."""
    cards = timecards.select("job_id", "mgr_id", "in_ts", "out_ts")
    exported = jobs.select("job_id").where(F.col("job_id").isNotNull()).distinct()
    flagged = cards.select(
        "*", F.array_compact(F.array(
            F.when(F.col("out_ts").isNull(), F.lit("open")),
            F.when(F.col("in_ts").isNull(), F.lit("no_start")),
            F.when(F.col("out_ts") < F.col("in_ts"), F.lit("negative")))).alias("_issues"))
    local = (flagged.where(F.size("_issues") > 0)
                    .select("job_id", "mgr_id", "in_ts", "out_ts", F.explode("_issues").alias("issue")))
    orphans = (cards.join(exported, "job_id", "left_anti")
                    .select("job_id", "mgr_id", "in_ts", "out_ts", F.lit("orphan").alias("issue")))
    return local.unionByName(orphans)


def multi_reviewer_jobs(timecards: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Jobs clocked by two or more reviewers, with how many are proofers and who closed last."""
    staff = small_side(proofers(reviewers).select(F.col("mgr_id").alias("_p")).distinct())
    # Cards are reduced per job and reviewer once, which also tells who closed last: the latest out stamp, then the lowest id.
    pairs = (timecards.where(F.col("job_id").isNotNull()).groupBy("job_id", "mgr_id")
                      .agg(F.count(F.lit(1)).alias("cards"), F.max("out_ts").alias("out_ts")))
    order = F.struct("out_ts", F.col("mgr_id").isNull(), -F.col("mgr_id"))
    return (pairs.join(staff, F.col("mgr_id") == F.col("_p"), "left")
                 .groupBy("job_id")
                 .agg(F.count("mgr_id").alias("reviewers"), F.sum("cards").alias("cards"),
                      F.count("_p").alias("proofers"), F.max_by("mgr_id", order).alias("last_mgr_id"))
                 .where(F.col("reviewers") >= 2))


def proof_turnaround(timecards: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per client: hours from job date to the close of the job's last card; median, 90th
    percentile (exact ranks ceil(p n)) and mean."""
    dated = (jobs.select("job_id", "client_id", "job_date")
                 .where(F.col("job_id").isNotNull() & F.col("client_id").isNotNull()
                        & F.col("job_date").isNotNull())
                 .distinct())
    last = last_card_per_job(timecards).where(F.col("out_ts").isNotNull()).select("job_id", "out_ts")
    hours = (dated.join(last, "job_id")
                  .select("client_id",
                          (seconds_between(F.col("job_date"), F.col("out_ts")) / 3600.0).alias("hours")))
    q = exact_quantiles(hours, ["client_id"], "hours", [0.5, 0.9], ["p50_hours", "p90_hours"])
    mean = hours.groupBy(F.col("client_id").alias("_c")).agg(F.avg("hours").alias("mean_hours"))
    return (q.join(mean, F.col("client_id") == F.col("_c"))
             .select("client_id", F.col("n").alias("jobs"), "p50_hours", "p90_hours", "mean_hours"))


def job_actual_minutes(timecards: DataFrame) -> DataFrame:
    """Per job: the sum of its cards' minutes; jobs whose cards all give NULL are left out."""
    return (timecards.groupBy("job_id")
                     .agg(F.sum(card_minutes(timecards)).alias("actual"))
                     .where(F.col("actual").isNotNull()))


def survey_actual_vs_estimate(timecards: DataFrame, jobs: DataFrame, config: DataFrame) -> DataFrame:
    """Per survey and wave: mean actual minutes per job against the pricing sheet's estimate."""
    actual = job_actual_minutes(timecards)
    pairs = (jobs.where(F.col("job_id").isNotNull())
                 .select("job_id", "survey_id", "wave_id").distinct())
    per_pair = (pairs.join(actual, "job_id")
                     .groupBy("survey_id", "wave_id")
                     .agg(F.count(F.lit(1)).alias("jobs"),
                          F.avg(F.col("actual").cast("double")).alias("actual_avg")))
    est = small_side(config.groupBy(F.col("survey_id").alias("_s"), F.col("wave_id").alias("_w"))
                           .agg(F.min("est_minutes").alias("est_minutes")))
    return (per_pair.join(est, per_pair.survey_id.eqNullSafe(F.col("_s"))
                          & per_pair.wave_id.eqNullSafe(F.col("_w")), "left")
                    .select("survey_id", "wave_id", "jobs", "actual_avg", "est_minutes",
                            F.when(F.col("est_minutes") != 0,
                                   F.col("actual_avg") / F.col("est_minutes").cast("double"))
                            .alias("ratio")))


def approx_card_minutes_quantiles(timecards: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per reviewer: exact card count and sketch estimates of the 50th, 90th and 99th percentile
    of card minutes (rank error at most ``cards / accuracy``)."""
    minutes = card_minutes(timecards)
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], accuracy)
    return (timecards.where(F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull())
                     .groupBy("mgr_id")
                     .agg(F.count(F.lit(1)).alias("cards"), q.alias("_q"))
                     .select("mgr_id", "cards", F.col("_q")[0].alias("p50"),
                             F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def top_surveys_by_cards(timecards: DataFrame, jobs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` surveys whose jobs drew the most timecards, with their card counts.

    Cards are first counted per job (map-side combined), so the join with the export carries one
    row per job, and the counts are exact; the top-k is a distributed ordered take.
    """
    per_job = timecards.groupBy("job_id").agg(F.count(F.lit(1)).alias("_cards"))
    surveys = (jobs.select("job_id", "survey_id")
                   .where(F.col("job_id").isNotNull() & F.col("survey_id").isNotNull())
                   .distinct())
    counts = (per_job.join(surveys, "job_id")
                     .groupBy("survey_id").agg(F.sum("_cards").alias("cards_estimate")))
    return counts.orderBy(F.col("cards_estimate").desc(), F.col("survey_id").asc()).limit(top)


def timecard_overlaps(timecards: DataFrame) -> DataFrame:
    """Pairs of one reviewer's timecards whose clocked intervals overlap: double clocking."""
    pairs = intervals.overlapping_pairs(timecards.select("job_id", "mgr_id", "in_ts", "out_ts"))
    return pairs.select("mgr_id", "job_id_a", "in_a", "out_a", "job_id_b", "in_b", "out_b",
                        "overlap_seconds")


def reviewer_work_sessions(timecards: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each reviewer's timecards merged into work sessions separated by more than the gap."""
    return intervals.work_sessions(timecards.select("job_id", "mgr_id", "in_ts", "out_ts"),
                                   gap_minutes).select(
        "mgr_id", "session_start", "session_end", "cards", "jobs")


def timecard_gaps(timecards: DataFrame, shift_hours: int = SHIFT_HOURS) -> DataFrame:
    """Idle stretches between consecutive work sessions of a reviewer that last longer than a shift.

    Only sessions, of which a day holds few, are ordered per reviewer.
    """
    order = Window.partitionBy("mgr_id").orderBy("session_start")
    spans = reviewer_work_sessions(timecards).select(
        "mgr_id", F.col("session_end").alias("gap_start"),
        F.lead("session_start").over(order).alias("gap_end"))
    idle = epoch_micros(F.col("gap_end")) - epoch_micros(F.col("gap_start"))
    return (spans.withColumn("_idle", idle)
                 .where(F.col("_idle") > shift_hours * 3_600_000_000)
                 .select("mgr_id", "gap_start", "gap_end",
                         F.floor(F.col("_idle") / 60_000_000).cast("bigint").alias("idle_minutes")))


def shopper_identity_clusters(jobs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Shopper ids connected by shared phone numbers, directly or through a chain.

    One row per shopper with at least one phone key: the least shopper id of its group and the
    group's size.
    """
    def links(df: DataFrame) -> DataFrame:
        rows = df.where(F.col("shopper_id").isNotNull())
        return (rows.select("shopper_id", phone_key(F.col("phone1")).alias("phone"))
                    .unionByName(rows.select("shopper_id", phone_key(F.col("phone2")).alias("phone"))))

    edges = links(jobs).unionByName(links(ledger)).where(F.col("phone").isNotNull())
    comps = graph.connected_components(edges, "shopper_id", "phone")
    sizes = comps.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, F.col("component") == F.col("_c"))
                 .select("shopper_id", F.col("component").alias("cluster_id"), "cluster_size"))


def shopper_master(jobs: DataFrame, ledger: DataFrame) -> DataFrame:
    """One record per person: all shopper ids that shared phone numbers connect, the latest known name, state and
    ZIP code, each by itself, and the jobs of all ids.

    A value that is NULL or blank is not known. Without a job date a row counts as the earliest; ties go to the
    least value. Rows are reduced per shopper and job before those of a person meet.
    """
    details = ("shopper_first_name", "shopper_last_name", "shopper_state", "shopper_zip")
    columns = ("shopper_id", "job_id", "job_date", *details)
    # The later the job date, the less is left until this day.
    left = F.coalesce(F.timestamp_diff("MICROSECOND", "job_date", F.lit("9999-12-31").cast("timestamp_ntz")), F.lit((1 << 63) - 1))
    latest = [F.min(F.when(F.trim(c) != "", F.struct(left.alias("left"), F.col(c).alias("value")))).alias(c) for c in details]
    rows = jobs.select(*columns).unionByName(ledger.select(*columns)).where(F.col("shopper_id").isNotNull())
    per_job = rows.groupBy("shopper_id", "job_id").agg(F.min("job_date").alias("first"), F.max("job_date").alias("last"), *latest)
    groups = shopper_identity_clusters(jobs, ledger).select("shopper_id", "cluster_id")
    known = stored(per_job.join(groups, "shopper_id", "left").withColumn("person_id", F.coalesce("cluster_id", "shopper_id")),
                   "shopper-jobs")
    ids = (known.select("person_id", "shopper_id").distinct()
                .groupBy("person_id").agg(F.sort_array(F.collect_list("shopper_id")).alias("shopper_ids")))
    by_job = known.groupBy("person_id", "job_id").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                                      *[F.min(c).alias(c) for c in details])
    people = by_job.groupBy("person_id").agg(
        F.count("job_id").alias("jobs"), F.to_date(F.min("first")).alias("first_job"), F.to_date(F.max("last")).alias("last_job"),
        *[F.min(c).alias(c) for c in details])
    return people.join(ids, "person_id").select("person_id", "shopper_ids", *[F.col(f"{c}.value").alias(c) for c in details],
                                                "jobs", "first_job", "last_job")


# ---------------------------------------------------------------- imports over time

FEES = ("approved_fee", "max_fee", "reimbursement", "fee")


def survey_wave_price_drift(pricing_imports: DataFrame) -> DataFrame:
    """Pricing rows whose fees changed from one import of the pricing sheet to the next that has them.

    ``pricing_imports`` holds every imported sheet, told apart by ``imported_ts``. A missing fee
    differs from any amount; repeated rows count once.
    """
    order = Window.partitionBy("spm_id").orderBy("imported_ts")
    rows = pricing_imports.select("spm_id", "imported_ts", "survey_id", "wave_id", *FEES).distinct()
    pairs = rows.withColumn("_before", F.lag(F.struct("imported_ts", *FEES)).over(order))
    same = F.lit(True)
    for fee in FEES:
        same = same & F.col(fee).eqNullSafe(F.col(f"_before.{fee}"))
    fees = [c for fee in FEES for c in (F.col(f"_before.{fee}").alias(f"old_{fee}"), F.col(fee).alias(f"new_{fee}"))]
    return (pairs.where(F.col("_before").isNotNull() & ~same)
                 .select("survey_id", "wave_id", "spm_id", F.col("_before.imported_ts").alias("previous_ts"),
                         "imported_ts", *fees))


def import_file_history(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per feed and day: files landed, their bytes, and how the attempts to load them ended.

    A landing is an (entry, file name, landing time) and belongs to the day it landed. An attempt
    that found no file belongs to the day of its run and is counted in ``no_file`` only.
    """
    landed = F.col("file_name").isNotNull() & F.col("landed_ts").isNotNull()
    loaded = F.count_if(F.col("status") == "loaded")
    landings = (log.groupBy("entry_id", landed.alias("_landed"),
                            F.to_date(F.when(landed, F.col("landed_ts")).otherwise(F.col("run_ts"))).alias("day"),
                            F.when(landed, F.col("file_name")).alias("_file"),
                            F.when(landed, F.col("landed_ts")).alias("_at"))
                   .agg(F.coalesce(F.max("size_bytes"), F.lit(0)).alias("_bytes"), loaded.alias("_loads"),
                        F.count(F.lit(1)).alias("_attempts"),
                        F.coalesce(F.sum("rows_imported"), F.lit(0)).alias("_rows")))
    file, loads = F.col("_landed"), F.col("_loads")

    def total(name: str):
        return F.sum(F.when(file, F.col(name)).otherwise(0))

    days = landings.groupBy("entry_id", "day").agg(
        F.count_if(file).alias("files"), total("_bytes").alias("bytes"),
        F.count_if(file & (loads >= 1)).alias("loaded_files"),
        F.count_if(file & (loads >= 2)).alias("reloaded_files"),
        F.count_if(file & (loads == 0)).alias("unloaded_files"),
        total("_attempts").alias("attempts"), total("_rows").alias("rows_imported"),
        F.sum(F.when(file, 0).otherwise(F.col("_attempts"))).alias("no_file"))
    return (days.join(small_side(manifest.select("entry_id", "name")), "entry_id", "left")
                .select("entry_id", "day", "name", "files", "bytes", "loaded_files", "reloaded_files",
                        "unloaded_files", "attempts", "rows_imported", "no_file"))


def shopper_ranking(jobs: DataFrame, before: date, qa_survey_id: int) -> DataFrame:
    """Shoppers ranked by finished jobs and by the share of their due jobs that are finished, most reliable first.

    ``jobs`` has one row per job. Jobs due on ``before`` or later may still be running and don't count, nor do rows of the
    QA survey. Equal values share a rank and leave gaps behind it.
    """
    due = jobs.where(F.col("job_id").isNotNull() & F.col("shopper_id").isNotNull() & (F.col("due_date") < F.lit(before))
                     & ~F.col("survey_id").eqNullSafe(F.lit(qa_survey_id)))
    counted = due.groupBy("shopper_id").agg(F.count(F.lit(1)).alias("jobs"), F.count_if(is_finished(F.col("job_status"))).alias("finished"))
    shared = stored(counted.withColumn("finished_share", F.col("finished") / F.col("jobs")), "shoppers")
    return rank_at_scale(shared, {"finished": "finished_rank", "finished_share": "share_rank"})
