"""Builders of small made-up tables with the back office's schemas."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import types as T

from proofdesk.settings import STAGED_COLUMNS

_STAGED_TYPES = {
    "job_id": T.LongType(), "client_id": T.LongType(), "survey_id": T.LongType(),
    "wave_id": T.LongType(), "report_date": T.TimestampNTZType(), "job_date": T.TimestampNTZType(),
    "due_date": T.DateType(), "job_status": T.StringType(), "shopper_first_name": T.StringType(),
    "shopper_last_name": T.StringType(), "status_label": T.StringType(),
    "job_pay": T.DecimalType(19, 4), "bonus_pay": T.DecimalType(19, 4),
    "job_exp": T.DecimalType(19, 4), "sp_exp": T.DecimalType(19, 4),
    "scheduler_mgr_id": T.LongType(), "user_loc_id": T.LongType(), "shopper_id": T.LongType(),
    "phone1": T.StringType(), "phone2": T.StringType(), "shopper_state": T.StringType(),
    "shopper_zip": T.StringType(), "loc_zip": T.StringType(),
}
STAGED_SCHEMA = T.StructType([T.StructField(c, _STAGED_TYPES[c]) for c in STAGED_COLUMNS])

CONFIG_SCHEMA = T.StructType([
    T.StructField("spm_id", T.LongType()), T.StructField("client_id", T.LongType()),
    T.StructField("survey_id", T.LongType()), T.StructField("wave_id", T.LongType()),
    T.StructField("rollup_type", T.StringType()), T.StructField("release_on_hold", T.BooleanType()),
    T.StructField("est_minutes", T.DecimalType(18, 2)),
    T.StructField("approved_fee", T.DecimalType(19, 4)), T.StructField("max_fee", T.DecimalType(19, 4)),
    T.StructField("reimbursement", T.DecimalType(19, 4)), T.StructField("fee", T.DecimalType(19, 4)),
])

OVERRIDE_SCHEMA = "client_id bigint, survey_id bigint, wave_id bigint, spm_id bigint"
TIMECARD_SCHEMA = "job_id bigint, mgr_id bigint, in_ts timestamp_ntz, out_ts timestamp_ntz"
REVIEWER_SCHEMA = "mgr_id bigint, first_name string, last_name string, is_proofer boolean"


def staged(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in STAGED_COLUMNS) for r in rows],
                                 STAGED_SCHEMA)


def config(spark, rows: list[tuple]):
    """Rows of (spm_id, client, survey, wave, rollup, release, estimate); fees follow the id."""
    full = []
    for spm, client, survey, wave, rollup, release, est in rows:
        fee = Decimal(spm)
        full.append((spm, client, survey, wave, rollup, release,
                     None if est is None else Decimal(est), fee, fee * 2, fee / 10, fee * 3))
    return spark.createDataFrame(full, CONFIG_SCHEMA)


def ledger(spark, rows: list[tuple]):
    """Ledger rows of (job_id, due_date); other columns NULL."""
    from proofdesk.settings import LEDGER_COLUMNS
    schema = T.StructType(
        [T.StructField(c, _STAGED_TYPES.get(c, T.LongType() if c == "spm_id" else T.DecimalType(19, 4)))
         for c in LEDGER_COLUMNS])
    return spark.createDataFrame(
        [tuple(job if c == "job_id" else due if c == "due_date" else None for c in LEDGER_COLUMNS)
         for job, due in rows], schema)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)
