"""Scheduled runs: each function reads a folder of Parquet tables and returns one job's result.

Every function takes ``(spark, tables_dir)``. The folder holds one ``<table>.parquet`` per table
(``reviewers``, ``timecards``, ``staged_jobs``, ``survey_config``, ``match_overrides``,
``job_ledger``, ``import_manifest``, ``landed_files``, ``landed_lines``). Runs are made for the
business day below; jobs that write (imports, ledger appends, snapshots, exports) write into a
fresh folder under the cluster's shared folder (``spark.checkpoint.dir``) and never touch the
input folder.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofdesk.operators import intervals, matching
from proofdesk.plans import backfill, imports, ledger, models, nightly, pricing, reports, scorecard
from proofdesk.session import new_run_dir
from proofdesk.settings import LEDGER_COLUMNS, LEDGER_LOOKBACK_DAYS, QA_SURVEY_ID, SHIFT_HOURS
from proofdesk.sinks import files
from proofdesk.sinks.catalog import BATCH, FIRST_BATCH, TableCatalog
from proofdesk.sources import delimited, manifest
from proofdesk.sources.tables import TABLE_NAMES, Tables, table_path
from proofdesk.streaming import credit
from proofdesk.streaming import jobs as stream_jobs

# The reading of the clock the daily runs are made for.
RUN_AS_OF = datetime(2024, 11, 13, 14, 30, 0)
RUN_DATE = date(2024, 11, 13)


# ---------------------------------------------------------------- scorecard

def last_card_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.last_card_per_job(Tables(spark, tables_dir).timecards)


def credited_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scorecard.credited_jobs(scorecard.last_card_per_job(t.timecards), t.reviewers,
                                   t.staged_jobs, t.survey_config)


def reviewer_finished_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.reviewer_finished_by_period(credited_jobs(spark, tables_dir), RUN_AS_OF)


def reviewer_minutes_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.reviewer_minutes_by_period(Tables(spark, tables_dir).timecards, RUN_AS_OF)


def qa_errors_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.qa_errors_by_quarter(Tables(spark, tables_dir).staged_jobs, RUN_AS_OF,
                                          QA_SURVEY_ID)


def reviewer_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scorecard.reviewer_scorecard(t.reviewers, t.timecards, t.staged_jobs, t.survey_config,
                                        RUN_AS_OF, QA_SURVEY_ID)


def finished_not_credited(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scorecard.finished_not_credited(t.timecards, t.reviewers, t.staged_jobs)


# ---------------------------------------------------------------- pricing and the ledger

def _priced(t: Tables) -> DataFrame:
    return pricing.match_pricing(t.staged_jobs, t.survey_config, t.match_overrides)


def exact_wave_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return matching.exact_wave_candidates(t.staged_jobs, t.survey_config)


def sole_config_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.sole_config_groups(Tables(spark, tables_dir).survey_config)


def override_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return matching.override_candidates(t.staged_jobs, t.survey_config, t.match_overrides)


def match_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _priced(Tables(spark, tables_dir)).select(
        "job_id", "client_id", "survey_id", "wave_id", "spm_id", "rule")


def dedup_priced_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.dedup_priced_jobs(_priced(Tables(spark, tables_dir)))


def ledger_blocked_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pricing.ledger_blocked_jobs(t.staged_jobs, t.job_ledger, RUN_AS_OF, LEDGER_LOOKBACK_DAYS)


def reappend_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pricing.reappend_candidates(t.staged_jobs, t.job_ledger, RUN_AS_OF, LEDGER_LOOKBACK_DAYS)


def new_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pricing.new_jobs(t.staged_jobs, t.survey_config, t.match_overrides, t.job_ledger,
                            RUN_AS_OF, LEDGER_LOOKBACK_DAYS)


def unmatched_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.unmatched_jobs(_priced(Tables(spark, tables_dir)))


def match_rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.match_rule_coverage(_priced(Tables(spark, tables_dir)))


def ambiguous_config_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pricing.ambiguous_config_keys(t.survey_config, t.staged_jobs)


def override_beaten(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pricing.override_beaten(t.staged_jobs, t.survey_config, t.match_overrides)


def unused_config_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pricing.unused_config_rows(_priced(t), t.staged_jobs, t.survey_config, t.match_overrides)


def ledger_latest_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_latest_per_job(Tables(spark, tables_dir).job_ledger)


def ledger_repeat_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_repeat_appends(Tables(spark, tables_dir).job_ledger)


def staged_duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.staged_duplicate_conflicts(Tables(spark, tables_dir).staged_jobs)


def client_fee_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.client_fee_by_month(ledger_latest_per_job(spark, tables_dir))


def survey_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.survey_margin(ledger_latest_per_job(spark, tables_dir))


def shopper_pay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.shopper_pay_by_month(dedup_priced_jobs(spark, tables_dir))


# ---------------------------------------------------------------- reports

def job_status_by_client_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.job_status_by_client_month(Tables(spark, tables_dir).staged_jobs)


def long_text_clipping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.long_text_clipping_report(Tables(spark, tables_dir).staged_jobs)


def zip_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zip_code_check(Tables(spark, tables_dir).staged_jobs)


def overdue_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overdue_jobs(Tables(spark, tables_dir).staged_jobs, RUN_DATE)


def shopper_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shopper_ranking(dedup_priced_jobs(spark, tables_dir), RUN_DATE, QA_SURVEY_ID)


def pay_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pay_outliers(dedup_priced_jobs(spark, tables_dir))


def approx_distinct_shoppers_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_shoppers_by_client(Tables(spark, tables_dir).staged_jobs)


def qa_errors_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.qa_errors_by_month(Tables(spark, tables_dir).staged_jobs, QA_SURVEY_ID)


def scheduler_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.scheduler_workload(t.staged_jobs, t.reviewers, QA_SURVEY_ID)


def reviewer_daily_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reviewer_daily_minutes(Tables(spark, tables_dir).timecards)


def reviewer_weekly_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reviewer_weekly_minutes(Tables(spark, tables_dir).timecards)


def duplicate_timecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_timecards(Tables(spark, tables_dir).timecards)


def timecard_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.timecard_anomalies(t.timecards, t.staged_jobs)


def multi_reviewer_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.multi_reviewer_jobs(t.timecards, t.reviewers)


def proof_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.proof_turnaround(t.timecards, t.staged_jobs)


def survey_actual_vs_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.survey_actual_vs_estimate(t.timecards, t.staged_jobs, t.survey_config)


def approx_card_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_card_minutes_quantiles(Tables(spark, tables_dir).timecards)


def approx_top_surveys_by_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.top_surveys_by_cards(t.timecards, t.staged_jobs)


# ---------------------------------------------------------------- imports

# Manifest entries the single-entry runs below load.
STAFF_ENTRY = "Staff list"
PRICING_ENTRY = "Pricing sheet"
EXPORT_ENTRY = "Job export"
WORKBOOK_EXPORT_ENTRY = "Job export workbooks"


def _target_schemas(t: Tables, entries: DataFrame | None = None) -> dict:
    entries = t.import_manifest if entries is None else entries
    targets = [r.target_table for r in entries.select("target_table").distinct().collect()]
    return {name: t.schema_of(name) for name in sorted(targets) if name in TABLE_NAMES}


def _matches(t: Tables) -> DataFrame:
    return manifest.match_files(t.import_manifest, t.landed_files)


def _workspace(spark: SparkSession, tables_dir: str, label: str, entries: DataFrame | None = None):
    """A fresh run folder and database whose tables start as copies of the given ones: the targets of
    ``entries``, by default of the whole manifest."""
    t = Tables(spark, tables_dir)
    run_dir = new_run_dir(spark, label)
    catalog = TableCatalog.create(spark, run_dir)
    for name in _target_schemas(t, entries):
        catalog.save(name, getattr(t, name))
    return t, run_dir, catalog


def check_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return manifest.check_arrivals(t.import_manifest, t.landed_files)


def read_delimited_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delimited.read_delimited_lines(Tables(spark, tables_dir).landed_lines)


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return imports.validate_records(_matches(t), t.landed_lines, _target_schemas(t)).select(
        *imports.VALIDATION_COLUMNS)


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return imports.reject_report(imports.validate_records(_matches(t), t.landed_lines,
                                                          _target_schemas(t)))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return manifest.load_counts(_matches(t), t.landed_lines)


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    counts = spark.createDataFrame([(k, len(v.fields)) for k, v in _target_schemas(t).items()],
                                   "target_table string, columns int")
    return manifest.header_drift_report(_matches(t), t.landed_lines, counts)


def import_file_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.import_file_history(t.import_log, t.import_manifest)


def import_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, run_dir, catalog = _workspace(spark, tables_dir, "import")
    return imports.import_files(spark, t.import_manifest, t.landed_files, t.landed_lines,
                                catalog, run_dir)


def import_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return imports.run_summary(import_files(spark, tables_dir), t.import_manifest, RUN_DATE)


def _load_entry(spark: SparkSession, tables_dir: str, label: str, where) -> tuple:
    entries = Tables(spark, tables_dir).import_manifest.where(where)
    t, run_dir, catalog = _workspace(spark, tables_dir, label, entries)
    audit = imports.import_files(spark, entries, t.landed_files, t.landed_lines, catalog, run_dir)
    return catalog, audit


def load_with_hooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, _ = _load_entry(spark, tables_dir, "staff", F.col("name") == STAFF_ENTRY)
    return catalog.table("reviewers")


def load_all_or_nothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, _ = _load_entry(spark, tables_dir, "pricing", F.col("name") == PRICING_ENTRY)
    return catalog.table("survey_config")


def load_staged_jobs_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog, _ = _load_entry(spark, tables_dir, "export", F.col("name") == EXPORT_ENTRY)
    return catalog.table("staged_jobs")


def _rows_added(spark: SparkSession, tables_dir: str, label: str, entries: DataFrame, table: str,
                landed: DataFrame, lines: DataFrame | None, books: DataFrame | None = None) -> DataFrame:
    """The rows that importing ``entries``, which append only, adds to ``table``."""
    _, run_dir, catalog = _workspace(spark, tables_dir, label, entries)
    before = set(catalog.data_files(table))
    imports.import_files(spark, entries, landed, lines, catalog, run_dir, books=books)
    added = [f for f in catalog.data_files(table) if f not in before]
    schema = catalog.table(table).schema
    return spark.read.schema(schema).parquet(*added) if added else spark.createDataFrame([], schema)


def load_timecards_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    entries = t.import_manifest.where(F.col("target_table") == "timecards")
    return _rows_added(spark, tables_dir, "timecards", entries, "timecards", t.landed_files, t.landed_lines)


def read_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    found = manifest.match_files(t.workbook_manifest, t.landed_workbooks)
    return imports.landed_records(found, None, t.landed_workbooks).select(
        "entry_id", "target_table", "file_name", "line_no", "fields")


def import_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = Tables(spark, tables_dir).workbook_manifest
    t, run_dir, catalog = _workspace(spark, tables_dir, "workbooks", entries)
    return imports.import_files(spark, entries, t.landed_workbooks, None, catalog, run_dir,
                                books=t.landed_workbooks)


def load_staged_jobs_from_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    entries = t.workbook_manifest.where(F.col("name") == WORKBOOK_EXPORT_ENTRY)
    return _rows_added(spark, tables_dir, "export-workbooks", entries, "staged_jobs", t.landed_workbooks, None,
                       t.landed_workbooks)


def nightly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, run_dir, catalog = _workspace(spark, tables_dir, "nightly")
    catalog.save("match_overrides", t.match_overrides)
    catalog.save_in_batches("job_ledger", t.job_ledger)
    return nightly.nightly_run(spark, t.import_manifest, t.landed_files, t.landed_lines, catalog, run_dir, RUN_AS_OF)


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, run_dir, catalog = _workspace(spark, tables_dir, "quarantine")
    return imports.quarantine_import(spark, _matches(t), t.landed_lines, catalog, run_dir)


def import_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, run_dir, catalog = _workspace(spark, tables_dir, "restart")
    args = (spark, t.import_manifest, t.landed_files, t.landed_lines, catalog, run_dir)
    entries = sorted(r.entry_id for r in t.import_manifest.select("entry_id").collect())
    # Stop part way: inside the middle entry, after its rows were appended but before it finished.
    stop = imports.StopAt(entries[len(entries) // 2], "append")
    try:
        imports.import_files(*args, stop=stop)
    except imports.ImportStopped:
        pass
    return imports.import_files(*args)


# ---------------------------------------------------------------- ledger writes

def _ledger_workspace(spark: SparkSession, tables_dir: str, label: str) -> tuple[TableCatalog, tuple]:
    """A catalog with a copy of the ledger, and the arguments of an append to it."""
    t = Tables(spark, tables_dir)
    catalog = TableCatalog.create(spark, new_run_dir(spark, label))
    catalog.save_in_batches("job_ledger", t.job_ledger)
    return catalog, (t.staged_jobs, t.survey_config, t.match_overrides, catalog, "job_ledger", RUN_AS_OF, LEDGER_LOOKBACK_DAYS)


def append_new_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, args = _ledger_workspace(spark, tables_dir, "append")
    return pricing.append_new_jobs(*args)[0]


def append_new_jobs_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, args = _ledger_workspace(spark, tables_dir, "rerun")
    pricing.append_new_jobs(*args)
    return pricing.append_new_jobs(*args)[0]


def append_new_jobs_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after a run that ended once its rows were written, and a second one that went through."""
    catalog, args = _ledger_workspace(spark, tables_dir, "append-stop")
    catalog.write_batch("job_ledger", new_jobs(spark, tables_dir))
    pricing.append_new_jobs(*args)
    ledger_rows = spark.table(catalog.qualified("job_ledger"))
    return ledger_rows.select((F.col(BATCH) != FIRST_BATCH).alias("appended"), *LEDGER_COLUMNS)


def ledger_backfill_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger rebuilt from the export history, written as a table."""
    t = Tables(spark, tables_dir)
    catalog = TableCatalog.create(spark, new_run_dir(spark, "backfill"))
    catalog.save("job_ledger", backfill.backfill_by_day(t.staged_jobs, t.survey_config, t.match_overrides))
    return catalog.table("job_ledger")


def ledger_upsert_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run_dir = new_run_dir(spark, "current")
    catalog = TableCatalog.create(spark, run_dir)
    catalog.save("job_current", ledger.ledger_latest_per_job(t.job_ledger).drop("appends"))
    incoming = pricing.new_jobs(t.staged_jobs, t.survey_config, t.match_overrides, t.job_ledger,
                                RUN_AS_OF, LEDGER_LOOKBACK_DAYS)
    catalog.replace("job_current", ledger.upsert_current(catalog.table("job_current"), incoming))
    return catalog.table("job_current")


def reconcile_ledger_with_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.reconcile_with_export(ledger.ledger_latest_per_job(t.job_ledger),
                                        dedup_priced_jobs(spark, tables_dir))


def reprice_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.reprice_ledger(ledger.ledger_latest_per_job(t.job_ledger), t.survey_config, t.match_overrides)


def price_ledger_at_job_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.price_ledger_at_job_date(ledger.ledger_latest_per_job(t.job_ledger), t.pricing_imports, t.match_overrides)


def survey_wave_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.survey_wave_price_drift(Tables(spark, tables_dir).pricing_imports)


# ---------------------------------------------------------------- scorecard outputs

def scorecard_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    card = reviewer_scorecard(spark, tables_dir)
    path = f"{new_run_dir(spark, 'scorecard-csv')}/scorecard"
    files.write_csv(card, path)
    return files.read_csv(spark, path, card.schema)


def scorecard_daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'scorecard-snapshots')}/snapshots"
    files.write_date_partition(reviewer_scorecard(spark, tables_dir), path, "snapshot_date", RUN_DATE)
    return files.read_date_partition(spark, path, "snapshot_date", RUN_DATE)


def scorecard_weekly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scorecard.reviewer_scorecards(
        t.reviewers, t.timecards, t.staged_jobs, t.survey_config,
        scorecard.saturday_evenings(date(RUN_AS_OF.year, 1, 1), RUN_DATE), "week_end", QA_SURVEY_ID)


# ---------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    run_dir = new_run_dir(spark, label)
    return f"{run_dir}/checkpoint", f"{run_dir}/sink"


def streaming_reviewer_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, sink = _stream_dirs(spark, "stream-minutes")
    return stream_jobs.stream_reviewer_minutes(spark, table_path(tables_dir, "timecards"),
                                               checkpoint, sink, RUN_AS_OF)


def streaming_qa_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, sink = _stream_dirs(spark, "stream-qa")
    return stream_jobs.stream_qa_error_counts(spark, table_path(tables_dir, "staged_jobs"),
                                              checkpoint, sink, QA_SURVEY_ID)


def streaming_new_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    checkpoint, sink = _stream_dirs(spark, "stream-new-jobs")
    return stream_jobs.stream_new_jobs(spark, table_path(tables_dir, "staged_jobs"),
                                       t.survey_config, t.match_overrides, t.job_ledger,
                                       RUN_AS_OF, checkpoint, sink, LEDGER_LOOKBACK_DAYS)


def streaming_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return credit.stream_scorecard(spark, table_path(tables_dir, "timecards"), table_path(tables_dir, "staged_jobs"), t.reviewers,
                                   t.survey_config, RUN_AS_OF, new_run_dir(spark, "stream-scorecard"), QA_SURVEY_ID)


def timecard_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.timecard_overlaps(Tables(spark, tables_dir).timecards)


def reviewer_work_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reviewer_work_sessions(Tables(spark, tables_dir).timecards)


def job_labour_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's share of its reviewers' clocked time, so that no minute counts twice."""
    return intervals.shared_time(Tables(spark, tables_dir).timecards, SHIFT_HOURS)


def timecard_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.timecard_gaps(Tables(spark, tables_dir).timecards)


def shopper_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.shopper_identity_clusters(t.staged_jobs, t.job_ledger)


def shopper_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.shopper_master(t.staged_jobs, t.job_ledger)


# ---------------------------------------------------------------- models

def estimate_minutes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.estimate_minutes_model(t.timecards, dedup_priced_jobs(spark, tables_dir),
                                         t.survey_config)


def qa_error_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return models.qa_error_risk_model(t.timecards, t.staged_jobs, t.reviewers, t.qa_findings)
