"""proofdesk: back-office analytics for field-audit work, built on Spark DataFrames.

The library covers three jobs and the reports around them:

* importing landed files into typed tables, all-or-nothing, with SQL hooks and an audit trail
  (``plans.imports``);
* pricing staged jobs by alternative match rules and appending the new ones to the job ledger
  (``plans.pricing``);
* the proofer scorecard: QA errors, finished jobs, actual and estimated minutes by period, with
  ranks (``plans.scorecard``).

Every function takes and returns lazy DataFrames; writes live in ``sinks`` and are kept apart from
the transforms. ``runs`` wires each job to a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
