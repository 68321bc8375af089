"""Learned models over jobs: proofing minutes and QA-error risk, with Spark MLlib.

Features and labels are built with DataFrame joins and aggregations; training and scoring run
on the executors through MLlib pipelines. Jobs with certain ids are held out of training and predicted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofdesk.functions.dates import seconds_between
from proofdesk.functions.text import normalized
from proofdesk.plans.reports import job_actual_minutes
from proofdesk.plans.scorecard import card_minutes, last_card_per_job, proofers
from proofdesk.session import small_side, stored
from proofdesk.settings import QA_SURVEY_ID

HOLDOUT_MODULUS = 10
RISK_HOLDOUT = 5
# A proofer's share of errors counts as much as the mean at this many jobs.
FEW_JOBS = 20


def held_out(job_id: F.Column) -> F.Column:
    return (job_id % HOLDOUT_MODULUS) == 0


def job_features(chosen: DataFrame, config: DataFrame) -> DataFrame:
    """Numeric features of each priced job (one row per non-NULL job id) and its pricing row."""
    cfg = small_side(config.select(F.col("spm_id").alias("_spm"), "est_minutes", "release_on_hold",
                                   F.col("approved_fee").alias("cfg_fee")))
    jobs = chosen.where(F.col("job_id").isNotNull()).join(cfg, F.col("spm_id") == F.col("_spm"), "left")
    money = ["job_pay", "bonus_pay", "job_exp", "sp_exp", "cfg_fee"]
    return jobs.select(
        "job_id",
        normalized(F.col("job_status")).alias("status"),
        F.coalesce(F.col("est_minutes").cast("double"), F.lit(0.0)).alias("est"),
        F.col("est_minutes").isNull().cast("double").alias("est_missing"),
        F.coalesce(F.col("release_on_hold").cast("double"), F.lit(-1.0)).alias("release"),
        F.coalesce(F.col("client_id").cast("double"), F.lit(-1.0)).alias("client"),
        F.coalesce(F.col("survey_id").cast("double"), F.lit(-1.0)).alias("survey"),
        F.coalesce(F.col("wave_id").cast("double"), F.lit(-1.0)).alias("wave"),
        F.coalesce(F.col("spm_id").cast("double"), F.lit(-1.0)).alias("spm"),
        F.coalesce(seconds_between(F.col("job_date"), F.col("report_date")) / 3600.0,
                   F.lit(0.0)).alias("report_lag_hours"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in money])


FEATURES = ["est", "est_missing", "release", "client", "survey", "wave", "spm",
            "report_lag_hours", "job_pay", "bonus_pay", "job_exp", "sp_exp", "cfg_fee",
            "status_ix"]


def _pipeline(estimator) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="status", outputCol="status_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        estimator])


def with_label(labeled: DataFrame) -> DataFrame:
    """The training label: the inverse hyperbolic sine of the actual minutes. It keeps every job in its
    place, but a mis-clocked week weighs only a few times as much as an hour."""
    return labeled.withColumn("label", F.asinh(F.col("actual").cast("double")))


def estimate_minutes_model(timecards: DataFrame, chosen: DataFrame, config: DataFrame,
                           seed: int = 7) -> DataFrame:
    """Predicted proofing minutes for each held-out job that has actual minutes.

    A job's actual minutes are its summed card minutes. Training uses all jobs that are not held
    out, on the scale of ``with_label``; predictions are turned back into minutes.
    """
    labeled = with_label(job_features(chosen, config).join(job_actual_minutes(timecards), "job_id"))
    model = _pipeline(GBTRegressor(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4,
                                   stepSize=0.1, seed=seed)).fit(labeled.where(~held_out(F.col("job_id"))))
    return model.transform(labeled.where(held_out(F.col("job_id")))).select(
        "job_id", F.sinh("prediction").alias("predicted_minutes"))


def proofed_jobs(timecards: DataFrame, jobs: DataFrame, reviewers: DataFrame, qa_survey_id: int = QA_SURVEY_ID) -> DataFrame:
    """Jobs whose last card was closed by a proofer and which the export holds as no QA row, with what is known of their
    proofing: the last card's minutes and proofer, the number of cards and of reviewers, and the export's pay and status."""
    last = last_card_per_job(timecards).where(F.col("out_ts").isNotNull())
    cards = timecards.groupBy("job_id").agg(F.count(F.lit(1)).alias("cards"), F.approx_count_distinct("mgr_id").alias("hands"))
    export = (jobs.where(F.col("job_id").isNotNull() & ~F.col("survey_id").eqNullSafe(F.lit(qa_survey_id)))
                  .groupBy("job_id").agg(F.max("job_pay").cast("double").alias("pay"), F.max("job_date").alias("job_date"),
                                         F.min(normalized(F.col("job_status"))).alias("status")))
    return (last.select("job_id", "mgr_id", "out_ts", card_minutes(last).cast("double").alias("minutes"))
                .join(small_side(proofers(reviewers).select("mgr_id")), "mgr_id").join(cards, "job_id").join(export, "job_id"))


def qa_error_risk_model(timecards: DataFrame, jobs: DataFrame, reviewers: DataFrame, findings: DataFrame,
                        seed: int = 7) -> DataFrame:
    """(job_id, error_risk) for each proofed job whose id is divisible by 5: the chance that QA finds an error in it.

    ``findings`` names the jobs in which errors were found. Training uses all other proofed jobs. Besides a job's own
    figures the model sees how often its proofer erred in the training jobs, drawn towards the mean where these are few.
    """
    wrong = findings.where(F.col("job_id").isNotNull()).select("job_id", F.lit(1.0).alias("label")).distinct()
    asked = F.col("job_id") % RISK_HOLDOUT == 0
    data = stored(proofed_jobs(timecards, jobs, reviewers).join(wrong, "job_id", "left").select(
        "job_id", "mgr_id", F.coalesce("label", F.lit(0.0)).alias("label"), "minutes", "pay", "status",
        F.col("cards").cast("double").alias("cards"), F.col("hands").cast("double").alias("hands"),
        (seconds_between(F.col("job_date"), F.col("out_ts")) / 86_400).alias("days"),
        F.month("out_ts").cast("double").alias("month")), "proofed-jobs")
    known = data.where(~asked)
    mean = known.agg(F.avg("label")).first()[0] or 0.0
    rate = (F.sum("label") + FEW_JOBS * mean) / (F.count(F.lit(1)) + FEW_JOBS)
    data = data.join(small_side(known.groupBy("mgr_id").agg(rate.alias("erred"))), "mgr_id", "left").fillna(mean, ["erred"])
    features = ["minutes", "pay", "cards", "hands", "days", "month", "erred", "status_ix"]
    model = Pipeline(stages=[
        StringIndexer(inputCol="status", outputCol="status_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=3, stepSize=0.1, seed=seed),
    ]).fit(data.where(~asked).fillna(-1.0))
    return model.transform(data.where(asked).fillna(-1.0)).select(
        "job_id", F.element_at(vector_to_array(F.col("probability")), 2).alias("error_risk"))
