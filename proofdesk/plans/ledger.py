"""Reports over the append-only job ledger and the staged export, and the current-state merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofdesk.functions.dates import month_start
from proofdesk.functions.text import clip_text
from proofdesk.operators import matching
from proofdesk.operators.windows import first_per_key, full_row_order, latest_moment
from proofdesk.session import small_side
from proofdesk.settings import LEDGER_COLUMNS, LEDGER_TEXT_WIDTHS, STAGED_COLUMNS


def ledger_latest_per_job(ledger: DataFrame) -> DataFrame:
    """One current row per non-NULL job id, as a table merged on job id would hold it.

    The kept row has the greatest due date (NULL lowest), then the lowest pricing id (NULL
    first), then the least remaining columns in ledger order; ``appends`` counts the job's rows.
    """
    rows = ledger.select(*LEDGER_COLUMNS).where(F.col("job_id").isNotNull())
    rest = [c for c in LEDGER_COLUMNS if c not in ("job_id", "due_date", "spm_id")]
    order = [F.col("due_date").desc_nulls_last(), F.col("spm_id").asc_nulls_first(),
             *full_row_order(rest)]
    kept = first_per_key(rows, ["job_id"], order)
    appends = rows.groupBy("job_id").agg(F.count(F.lit(1)).alias("appends"))
    return kept.join(appends, "job_id").select(*LEDGER_COLUMNS, "appends")


def ledger_repeat_appends(ledger: DataFrame) -> DataFrame:
    """Jobs the ledger holds more than once: the trace of re-appends."""
    return (ledger.where(F.col("job_id").isNotNull())
                  .groupBy("job_id")
                  .agg(F.count(F.lit(1)).alias("appends"),
                       F.array_sort(F.collect_set("due_date")).alias("due_dates"),
                       F.count_if(F.col("due_date").isNull()).alias("null_due"),
                       F.array_sort(F.collect_set("spm_id")).alias("spm_ids"))
                  .where(F.col("appends") >= 2))


def staged_duplicate_conflicts(jobs: DataFrame) -> DataFrame:
    """Job ids exported more than once (all NULL ids as one group) and how the copies differ."""
    rows = jobs.select(*STAGED_COLUMNS)
    versions = rows.distinct().groupBy("job_id").agg(F.count(F.lit(1)).alias("versions"))
    per_job = rows.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("wave_id")).alias("waves"),
        F.array_sort(F.collect_set("job_status")).alias("statuses"))
    return (per_job.where(F.col("copies") >= 2)
                   .join(versions, per_job.job_id.eqNullSafe(versions.job_id))
                   .select(per_job.job_id, "copies", "versions", "waves", "statuses"))


def client_fee_by_month(current: DataFrame) -> DataFrame:
    """Per client and month of job date: jobs, client fees, shopper fees and reimbursements."""
    return (current.groupBy("client_id", month_start(F.col("job_date")).alias("month"))
                   .agg(F.count(F.lit(1)).alias("jobs"),
                        F.sum("client_fee").alias("client_fee"),
                        F.sum("approved_fee").alias("approved_fee"),
                        F.sum("approved_reimbursement").alias("approved_reimbursement")))


def _zero_sum(name: str):
    return F.sum(F.coalesce(F.col(name), F.lit(0)))


def survey_margin(current: DataFrame) -> DataFrame:
    """Per client survey: revenue (client fees) over cost (shopper fees and reimbursements)."""
    agg = current.groupBy("client_id", "survey_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("spm_id").alias("priced_jobs"),
        _zero_sum("client_fee").alias("revenue"),
        (_zero_sum("approved_fee") + _zero_sum("approved_reimbursement")).alias("cost"))
    return agg.withColumn("margin", F.col("revenue") - F.col("cost"))


def shopper_pay_by_month(chosen: DataFrame) -> DataFrame:
    """Per shopper and month of job date: jobs, pay, bonus and expenses owed, NULL as 0."""
    agg = (chosen.where(F.col("job_id").isNotNull())
                 .groupBy("shopper_id", month_start(F.col("job_date")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("jobs"),
                      _zero_sum("job_pay").alias("pay"),
                      _zero_sum("bonus_pay").alias("bonus"),
                      (_zero_sum("job_exp") + _zero_sum("sp_exp")).alias("expenses")))
    return agg.withColumn("total", F.col("pay") + F.col("bonus") + F.col("expenses"))


def upsert_current(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """A current-state ledger merged with incoming rows on job id.

    An incoming row replaces the current row of its job id or is inserted; the incoming row
    with a NULL job id, if any, is kept as one row. Merging the same rows again changes nothing.
    """
    cur = current.select(*LEDGER_COLUMNS)
    inc = incoming.select(*LEDGER_COLUMNS)
    keys = inc.select(F.col("job_id").alias("_key")).distinct()
    kept = cur.join(keys, cur.job_id.eqNullSafe(keys._key), "left_anti")
    return kept.unionByName(inc)


def reconcile_with_export(current: DataFrame, chosen: DataFrame) -> DataFrame:
    """Where each job is found, and which exported columns differ between ledger and export.

    ``current`` holds one ledger row per job and ``chosen`` one exported row per job. The export's
    texts are cut to the ledger's widths first, so the cut alone is no difference.
    """
    compared = sorted(c for c in STAGED_COLUMNS if c != "job_id")
    exported = chosen.where(F.col("job_id").isNotNull()).select(
        "job_id", F.struct(*[(clip_text(F.col(c), LEDGER_TEXT_WIDTHS[c]) if c in LEDGER_TEXT_WIDTHS
                              else F.col(c)).alias(c) for c in compared]).alias("_export"))
    booked = current.select("job_id", F.struct(*compared).alias("_ledger"))
    both = F.col("_ledger").isNotNull() & F.col("_export").isNotNull()
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_ledger.{c}").eqNullSafe(F.col(f"_export.{c}")), F.lit(c)) for c in compared]))
    return booked.join(exported, "job_id", "full").select(
        "job_id",
        F.when(both, "both").when(F.col("_ledger").isNotNull(), "ledger").otherwise("export").alias("found"),
        F.when(both, changed).alias("changed"))


# Fee columns of the ledger and the pricing-sheet columns they are booked from.
BOOKED_FEES = {"approved_fee": "approved_fee", "max_fee": "max_fee",
               "approved_reimbursement": "reimbursement", "client_fee": "fee"}


def reprice_ledger(current: DataFrame, config: DataFrame, overrides: DataFrame) -> DataFrame:
    """Every job of the ledger with its booked fees and those that the pricing sheet gives it now."""
    booked = current.select("job_id", "client_id", "survey_id", "wave_id", F.col("spm_id").alias("_booked"),
                            *BOOKED_FEES)
    sheet = small_side(config.select(F.col("spm_id").alias("_spm"),
                                     *[F.col(c).alias(f"new_{fee}") for fee, c in BOOKED_FEES.items()]))
    priced = matching.match_rules(booked, config, overrides).join(
        sheet, F.col("spm_id") == F.col("_spm"), "left")
    changed = F.lit(False)
    for fee in BOOKED_FEES:
        changed = changed | ~F.col(fee).eqNullSafe(F.col(f"new_{fee}"))
    return priced.select("job_id", "client_id", "survey_id", "wave_id", F.col("_booked").alias("spm_id"),
                         F.col("spm_id").alias("new_spm_id"),
                         *[c for fee in BOOKED_FEES for c in (fee, f"new_{fee}")], changed.alias("changed"))


def price_ledger_at_job_date(current: DataFrame, sheets: DataFrame, overrides: DataFrame) -> DataFrame:
    """Every job of the ledger with its booked fees and those of the pricing sheet in force on its job date.

    ``sheets`` holds the rows of all imported sheets, told apart by ``imported_ts``. A job's sheet is the latest
    imported at or before its job date; ``changed`` is NULL for a job without one.
    """
    booked = current.select("job_id", "client_id", "survey_id", "wave_id", "job_date", F.col("spm_id").alias("_booked"), *BOOKED_FEES)
    dated = latest_moment(booked, "job_date", sheets.select(F.col("imported_ts").alias("sheet_ts")))
    sheets = sheets.withColumnRenamed("imported_ts", "sheet_ts")
    fees = small_side(sheets.select(F.col("sheet_ts").alias("_sheet"), F.col("spm_id").alias("_spm"),
                                    *[F.col(c).alias(f"then_{fee}") for fee, c in BOOKED_FEES.items()]))
    priced = matching.match_rules(dated, sheets, overrides, within=["sheet_ts"]).join(
        fees, (F.col("sheet_ts") == F.col("_sheet")) & (F.col("spm_id") == F.col("_spm")), "left")
    same = F.lit(True)
    for fee in BOOKED_FEES:
        same = same & F.col(fee).eqNullSafe(F.col(f"then_{fee}"))
    return priced.select("job_id", "client_id", "survey_id", "wave_id", "job_date", "sheet_ts", F.col("_booked").alias("spm_id"),
                         F.col("spm_id").alias("then_spm_id"), *[c for fee in BOOKED_FEES for c in (fee, f"then_{fee}")],
                         F.when(F.col("sheet_ts").isNotNull(), ~same).alias("changed"))
