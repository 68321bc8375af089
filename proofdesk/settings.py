"""Business constants of the back office, kept in one place and passed down as arguments."""

from __future__ import annotations

# Job statuses, trimmed of trailing blanks and lower-cased, that count as finished work.
FINISHED_STATUSES = ("finalized", "client finalized", "emailed", "locked")

# A job on hold counts as finished only when its pricing row releases held jobs.
HOLD_STATUS = "hold b"

# Rollup type of a pricing row that prices every wave of its survey.
SURVEY_ROLLUP = "s"

# The survey whose export rows record QA errors: user_loc_id holds the reviewer who erred.
QA_SURVEY_ID = 5731

# A staged job is skipped when the ledger holds it with a due date after as_of minus this many days.
LEDGER_LOOKBACK_DAYS = 94

# Width limits of ledger text columns.
LEDGER_TEXT_WIDTHS = {"phone1": 20, "phone2": 20, "shopper_state": 30}

# Timecards closer than this many minutes belong to one work session.
SESSION_GAP_MINUTES = 15

# A reviewer idle for longer than this many hours has missed a shift.
SHIFT_HOURS = 8

# The 28 ledger columns, in ledger order.
LEDGER_COLUMNS = (
    "job_id", "spm_id", "client_id", "survey_id", "wave_id", "report_date", "job_date",
    "due_date", "job_status", "shopper_first_name", "shopper_last_name", "status_label",
    "job_pay", "bonus_pay", "job_exp", "sp_exp", "scheduler_mgr_id", "user_loc_id",
    "shopper_id", "phone1", "phone2", "shopper_state", "shopper_zip", "loc_zip",
    "approved_fee", "max_fee", "approved_reimbursement", "client_fee",
)

# The 23 columns of the staged job export, in export order.
STAGED_COLUMNS = tuple(c for c in LEDGER_COLUMNS if c not in (
    "spm_id", "approved_fee", "max_fee", "approved_reimbursement", "client_fee"))
