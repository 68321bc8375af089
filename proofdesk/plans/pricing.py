"""Pricing staged jobs and appending the new ones to the job ledger.

``new_jobs`` prices each staged row by the alternative match rules, keeps one row per job id and
drops jobs the ledger already holds with a recent due date. The plan is: broadcast lookups for
the rules, one shuffle on ``job_id`` for the de-duplication and the ledger anti-join, then a
broadcast join for the fees of the chosen pricing row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofdesk.functions.dates import lookback_cutoff
from proofdesk.functions.text import clip_text
from proofdesk.operators import matching
from proofdesk.operators.windows import first_per_key, full_row_order
from proofdesk.session import small_side
from proofdesk.settings import LEDGER_COLUMNS, LEDGER_LOOKBACK_DAYS, LEDGER_TEXT_WIDTHS, STAGED_COLUMNS
from proofdesk.sinks.catalog import TableCatalog


def match_pricing(jobs: DataFrame, config: DataFrame, overrides: DataFrame) -> DataFrame:
    """Each staged row, repeats kept, with its least offered pricing row and the rule offering it."""
    return matching.match_rules(jobs.select(*STAGED_COLUMNS), config, overrides)


def dedup_priced_jobs(priced: DataFrame) -> DataFrame:
    """One row per job id (all NULL ids forming one group) from priced staged rows.

    An unpriced copy wins (its NULL id sorts first), then the lowest pricing row, then the copy
    whose other columns, in export order with NULLs first, are least.
    """
    order = [F.col("spm_id").asc_nulls_first()] + full_row_order(
        [c for c in STAGED_COLUMNS if c != "job_id"])
    return first_per_key(priced, ["job_id"], order).select(*STAGED_COLUMNS, "spm_id")


def recent_ledger_ids(ledger: DataFrame, as_of, days: int | None = LEDGER_LOOKBACK_DAYS) -> DataFrame:
    """Job ids the ledger holds with a due date after ``date(as_of) - days``.

    ``days=None`` checks the whole ledger. Rows with a NULL due date never block.
    """
    rows = ledger.select("job_id", "due_date").where(F.col("job_id").isNotNull())
    if days is not None:
        rows = rows.where(F.col("due_date") > F.lit(lookback_cutoff(as_of, days)))
    return rows.select("job_id")


def to_ledger_rows(chosen: DataFrame, config: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Ledger rows from de-duplicated priced jobs: fees of the chosen pricing row, clipped text; ``keep`` names further
    columns to carry along."""
    fees = small_side(config.select(
        F.col("spm_id").alias("_spm"), "approved_fee", "max_fee",
        F.col("reimbursement").alias("approved_reimbursement"), F.col("fee").alias("client_fee")))
    joined = chosen.join(fees, F.col("spm_id") == F.col("_spm"), "left")
    cols = []
    for c in LEDGER_COLUMNS:
        if c in LEDGER_TEXT_WIDTHS:
            cols.append(clip_text(F.col(c), LEDGER_TEXT_WIDTHS[c]).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, *keep)


def new_jobs(jobs: DataFrame, config: DataFrame, overrides: DataFrame, ledger: DataFrame,
             as_of, days: int | None = LEDGER_LOOKBACK_DAYS) -> DataFrame:
    """The ledger rows the next append adds: priced, one per job id, not recently in the ledger.

    The NULL job id, if staged, forms one row that the ledger never blocks.
    """
    chosen = dedup_priced_jobs(match_pricing(jobs, config, overrides))
    fresh = chosen.join(recent_ledger_ids(ledger, as_of, days), "job_id", "left_anti")
    return to_ledger_rows(fresh, config)


# ---------------------------------------------------------------- reports on the matching

def unmatched_jobs(priced: DataFrame) -> DataFrame:
    """Per (client, survey): staged rows no rule prices, the distinct jobs and waves among them."""
    return (priced.where(F.col("spm_id").isNull()).groupBy("client_id", "survey_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("job_id").alias("jobs"),
        F.array_sort(F.collect_set("wave_id")).alias("waves")))


def match_rule_coverage(priced: DataFrame) -> DataFrame:
    """Per client: staged rows priced by each rule, and rows left unpriced."""
    return priced.groupBy("client_id").agg(
        *[F.count_if(F.col("rule") == r).alias(f"{r}_rows") for r in matching.RULES],
        F.count_if(F.col("rule").isNull()).alias("unpriced_rows"))


def ambiguous_config_keys(config: DataFrame, jobs: DataFrame) -> DataFrame:
    """(client, survey, wave) keys shared by several pricing rows, with the staged rows they
    price (a NULL wave counting as -1 on both sides)."""
    keys = (config.groupBy("client_id", "survey_id", "wave_id")
                  .agg(F.count(F.lit(1)).alias("config_rows"),
                       F.array_sort(F.collect_list("spm_id")).alias("spm_ids"))
                  .where(F.col("config_rows") >= 2))
    staged = (jobs.groupBy("client_id", "survey_id", matching.wave_key("wave_id").alias("_w"))
                  .agg(F.count(F.lit(1)).alias("staged_rows")))
    k = keys.withColumn("_kw", matching.wave_key("wave_id"))
    return (k.join(staged, (k.client_id == staged.client_id) & (k.survey_id == staged.survey_id)
                   & (k._kw == staged._w), "left")
             .select(k.client_id, k.survey_id, k.wave_id, "config_rows", "spm_ids",
                     F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows")))


def override_beaten(jobs: DataFrame, config: DataFrame, overrides: DataFrame) -> DataFrame:
    """Staged rows, repeats kept, that an override offers a pricing row to but that still take a
    lower id from another rule: overrides only add candidates, they do not take priority."""
    priced = matching.match_rules(jobs.select(*STAGED_COLUMNS), config, overrides, keep_rules=True)
    offer = F.least(F.col("scoped"), F.col("client"))
    return (priced.where(offer.isNotNull() & (F.col("spm_id") < offer))
                  .select("job_id", "client_id", "survey_id", "wave_id",
                          offer.alias("override_spm_id"), "spm_id", "rule"))


def offered_config_ids(jobs: DataFrame, config: DataFrame, overrides: DataFrame) -> DataFrame:
    """Distinct pricing ids some rule offers to at least one staged row.

    Each rule's offers are found with a semi-join of its lookup against the distinct staged keys,
    so no (row, candidate) pairs are built.
    """
    j = jobs.select("client_id", "survey_id", matching.wave_key("wave_id").alias("_w"), "wave_id")
    wave = (config.withColumn("_w", matching.wave_key("wave_id"))
                  .join(j.select("client_id", "survey_id", "_w").distinct(),
                        ["client_id", "survey_id", "_w"], "left_semi")
                  .select("spm_id"))
    sole = (matching.sole_config_groups(config)
                    .join(j.select("client_id", "survey_id").distinct(),
                          ["client_id", "survey_id"], "left_semi")
                    .select("spm_id"))
    scoped, whole = matching.override_offers(config, overrides)
    scoped = (scoped.join(j.select("client_id", "survey_id", "wave_id").distinct(),
                          ["client_id", "survey_id", "wave_id"], "left_semi")
                    .select("spm_id"))
    whole = (whole.join(j.select("client_id").distinct(), "client_id", "left_semi")
                  .select("spm_id"))
    return wave.unionByName(sole).unionByName(scoped).unionByName(whole).distinct()


def unused_config_rows(priced: DataFrame, jobs: DataFrame, config: DataFrame,
                       overrides: DataFrame) -> DataFrame:
    """Pricing rows no staged row ends up priced with; ``offered`` when some rule offers them
    to a staged row, which then always takes a lower id."""
    chosen = priced.where(F.col("spm_id").isNotNull()).select("spm_id").distinct()
    offered = offered_config_ids(jobs, config, overrides).withColumn("offered", F.lit(True))
    return (config.select("spm_id", "client_id", "survey_id", "wave_id")
                  .join(chosen, "spm_id", "left_anti")
                  .join(offered, "spm_id", "left")
                  .select("spm_id", "client_id", "survey_id", "wave_id",
                          F.coalesce(F.col("offered"), F.lit(False)).alias("offered")))


def ledger_blocked_jobs(jobs: DataFrame, ledger: DataFrame, as_of,
                        days: int = LEDGER_LOOKBACK_DAYS) -> DataFrame:
    """Staged job ids the ledger holds with a due date after the cutoff: the append skips them."""
    cutoff = F.lit(lookback_cutoff(as_of, days))
    per_job = (ledger.where(F.col("job_id").isNotNull())
                     .groupBy("job_id")
                     .agg(F.max(F.when(F.col("due_date") > cutoff, F.col("due_date"))).alias("latest_due"),
                          F.count(F.lit(1)).alias("ledger_rows")))
    staged = jobs.select("job_id").where(F.col("job_id").isNotNull()).distinct()
    return (per_job.where(F.col("latest_due").isNotNull())
                   .join(staged, "job_id", "left_semi")
                   .select("job_id", "latest_due", "ledger_rows"))


def reappend_candidates(jobs: DataFrame, ledger: DataFrame, as_of,
                        days: int = LEDGER_LOOKBACK_DAYS) -> DataFrame:
    """Staged job ids the ledger holds, none of whose ledger rows has a recent due date, so the
    next append adds them again."""
    cutoff = F.lit(lookback_cutoff(as_of, days))
    per_job = (ledger.where(F.col("job_id").isNotNull())
                     .groupBy("job_id")
                     .agg(F.count(F.lit(1)).alias("ledger_rows"),
                          F.max("due_date").alias("latest_due"),
                          F.count_if(F.col("due_date") > cutoff).alias("_recent")))
    staged = jobs.select("job_id").where(F.col("job_id").isNotNull()).distinct()
    return (per_job.where(F.col("_recent") == 0)
                   .join(staged, "job_id", "left_semi")
                   .select("job_id", "ledger_rows", "latest_due"))


# ---------------------------------------------------------------- appending to the ledger

def append_new_jobs(jobs: DataFrame, config: DataFrame, overrides: DataFrame, catalog: TableCatalog, ledger_table: str,
                    as_of, days: int | None = LEDGER_LOOKBACK_DAYS) -> tuple[DataFrame, int]:
    """Append ``new_jobs`` to the ledger table as one unit; returns (appended rows, count).

    The ledger is kept in batches. The new rows are computed against the ledger as it is before the run and written to a
    folder of their own; one change of metadata then makes them part of the ledger. A run that ends before that change,
    however abruptly, leaves the ledger with exactly its earlier rows, and the next run starts anew: what the ended one
    wrote is never read. One run at a time may append.
    """
    rows = new_jobs(jobs, config, overrides, catalog.table(ledger_table), as_of, days)
    batch = catalog.write_batch(ledger_table, rows)
    catalog.publish_batch(ledger_table, batch)
    appended = catalog.batch(ledger_table, batch).select(*LEDGER_COLUMNS)
    return appended, appended.count()
