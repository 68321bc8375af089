"""The whole back office once: import the landed files, append the new jobs, compute the scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proofdesk.functions.dates import to_datetime
from proofdesk.plans import imports, pricing, scorecard
from proofdesk.settings import LEDGER_LOOKBACK_DAYS, QA_SURVEY_ID
from proofdesk.sinks.catalog import TableCatalog


def nightly_run(spark: SparkSession, manifest: DataFrame, landed_files: DataFrame, lines: DataFrame,
                catalog: TableCatalog, run_dir: str, as_of) -> DataFrame:
    """Run the three jobs in order over the tables of ``catalog``; returns the scorecard.

    A failed import leaves its target as it was and does not stop the run: the later jobs read the
    tables as the import left them. The dated notice and the scorecard become tables of the catalog.
    """
    audit = imports.import_files(spark, manifest, landed_files, lines, catalog, run_dir)
    catalog.save("import_notice", imports.run_summary(audit, manifest, to_datetime(as_of).date()))
    jobs, config = catalog.table("staged_jobs"), catalog.table("survey_config")
    pricing.append_new_jobs(jobs, config, catalog.table("match_overrides"), catalog, "job_ledger", as_of, LEDGER_LOOKBACK_DAYS)
    catalog.save("scorecard", scorecard.reviewer_scorecard(
        catalog.table("reviewers"), catalog.table("timecards"), jobs, config, as_of, QA_SURVEY_ID))
    return catalog.table("scorecard")
