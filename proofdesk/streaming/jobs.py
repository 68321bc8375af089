"""Structured Streaming versions of the minute totals, QA error counts and new-job pricing.

Each job reads its source folder as a file stream and keeps its state in Spark's checkpointed state
store, so a restart resumes where it stopped. A micro-batch writes only the keys that it changed, into
its own ``batch_id=<n>`` folder of the sink, overwriting it, so a batch replayed after a failure leaves
no trace of its first try and earlier batches stay untouched. The current result is each key's latest
change (``current_rows``). No watermark is set: late rows are never dropped, and the state is bounded
by the number of keys (reviewers, reviewer-months, jobs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofdesk.functions.dates import month_start
from proofdesk.operators import matching
from proofdesk.operators.windows import first_per_key
from proofdesk.plans import pricing, scorecard
from proofdesk.settings import LEDGER_LOOKBACK_DAYS, QA_SURVEY_ID, STAGED_COLUMNS


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder or one file), oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet"):
        # A single table file: the file source takes a glob naming just that file.
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def _run(changes: DataFrame, checkpoint: str, sink: str, finish=lambda batch: batch) -> None:
    """Write the changed rows of every micro-batch, after ``finish``, until the source is used up."""
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (changes.writeStream.outputMode("update")
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(write)
                    .trigger(availableNow=True)
                    .start())
    query.awaitTermination()


def current_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The latest row of each key that a stream has written to ``sink``."""
    return first_per_key(spark.read.parquet(sink), keys, [F.col("batch_id").desc()]).drop("batch_id")


def stream_reviewer_minutes(spark: SparkSession, source: str, checkpoint: str, sink: str,
                            as_of, files_per_batch: int | None = None) -> DataFrame:
    """Per-reviewer minute totals kept current as timecards stream in; returns the sink."""
    schema = spark.read.parquet(source).schema
    cards = file_stream(spark, source, schema, files_per_batch)
    totals = scorecard.reviewer_minutes_by_period(cards, as_of)
    _run(totals, checkpoint, sink)
    return current_rows(spark, sink, ["mgr_id"])


def stream_qa_error_counts(spark: SparkSession, source: str, checkpoint: str, sink: str,
                           qa_survey_id: int = QA_SURVEY_ID,
                           files_per_batch: int | None = None) -> DataFrame:
    """QA errors and distinct erring jobs per reviewer per month, kept current as export rows
    stream in. The state and the sink hold one count per (reviewer, month, job), rolled up on reading."""
    schema = spark.read.parquet(source).schema
    rows = scorecard.qa_errors(file_stream(spark, source, schema, files_per_batch), qa_survey_id)
    per_job = (rows.groupBy("mgr_id", month_start(F.col("job_date")).alias("month"), "job_id")
                   .agg(F.count(F.lit(1)).alias("_rows")))

    _run(per_job, checkpoint, sink)
    return (current_rows(spark, sink, ["mgr_id", "month", "job_id"]).groupBy("mgr_id", "month")
            .agg(F.sum("_rows").alias("errors"), F.count("job_id").alias("jobs")))


def stream_qa_errors_by_quarter(spark: SparkSession, source: str, checkpoint: str, sink: str, as_of,
                                qa_survey_id: int = QA_SURVEY_ID, files_per_batch: int | None = None) -> DataFrame:
    """Per reviewer QA errors of the year and its quarters, kept current as export rows stream in; returns the sink."""
    rows = file_stream(spark, source, spark.read.parquet(source).schema, files_per_batch)
    _run(scorecard.qa_errors_by_quarter(rows, as_of, qa_survey_id), checkpoint, sink)
    return current_rows(spark, sink, ["mgr_id"])


def stream_new_jobs(spark: SparkSession, source: str, config: DataFrame, overrides: DataFrame,
                    ledger: DataFrame, as_of, checkpoint: str, sink: str,
                    days: int | None = LEDGER_LOOKBACK_DAYS,
                    files_per_batch: int | None = None) -> DataFrame:
    """Price staged rows as they stream in and keep one current row per job id.

    The pricing lookups and the ledger are static; the state keeps each job's winning copy
    (unpriced first, then lowest pricing row, then least other columns), so a later copy that
    wins replaces the earlier one. Once every row has arrived the sink equals ``new_jobs``.
    """
    schema = spark.read.parquet(source).schema
    staged = file_stream(spark, source, schema, files_per_batch).select(*STAGED_COLUMNS)
    priced = matching.match_rules(staged, config, overrides)
    fresh = priced.join(pricing.recent_ledger_ids(ledger, as_of, days), "job_id", "left_anti")
    others = [c for c in STAGED_COLUMNS if c != "job_id"]
    winner = F.min(F.struct(F.col("spm_id"), *[F.col(c) for c in others])).alias("_w")
    best = fresh.groupBy("job_id").agg(winner)

    _run(best, checkpoint, sink,
         lambda batch: pricing.to_ledger_rows(batch.select("job_id", "_w.*"), config))
    return current_rows(spark, sink, ["job_id"])
