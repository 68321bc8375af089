"""Continuous import of timecard files: each landed file all-or-nothing, exactly once.

Landed files arrive in a folder, one Parquet file of (``file_name``, ``line_no``, ``line``) per
landed file. The folder is read as a file stream, so each landed file is seen whole in exactly
one micro-batch. Each batch validates its records against the target's columns, writes the
rows of files without bad records into its own ``batch_id=<n>`` partition of the sink, and the
names of rejected files into the same partition of a rejects folder. Both writes overwrite their
partition, so a batch replayed after a stop replaces its earlier output instead of adding to it;
the checkpoint records which files every batch took. Stopping and restarting at any point
therefore yields every good file's rows exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofdesk.sources.delimited import parse_fields, type_records

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def import_batch(batch: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows of the batch's good files, typed by position; rejected files with their first bad
    line) for one batch of landed lines."""
    records = batch.where(F.col("line_no") > 1).withColumn("fields", parse_fields(F.col("line")))
    typed = type_records(records, schema)
    per_file = (typed.groupBy("file_name")
                     .agg(F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad")))
    rejected = per_file.where(F.col("first_bad").isNotNull())
    good = (typed.join(rejected.select("file_name"), "file_name", "left_anti")
                 .select(*[f.name for f in schema.fields]))
    return good, rejected


def stream_timecard_files(spark: SparkSession, landing: str, schema: T.StructType,
                          checkpoint: str, sink: str, rejects: str,
                          files_per_batch: int = 1, fail_on_batch: int | None = None) -> DataFrame:
    """Run the import over every landed file not yet processed; returns all rows added so far.

    ``fail_on_batch`` stops the run inside that batch, after its rows were written but before
    the batch was committed, to exercise recovery.
    """
    stream = (spark.readStream.schema(LINES_SCHEMA)
                   .option("maxFilesPerTrigger", files_per_batch)
                   .parquet(landing))

    def write(batch: DataFrame, batch_id: int) -> None:
        good, rejected = import_batch(batch, schema)
        good.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")
        if fail_on_batch is not None and batch_id == fail_on_batch:
            raise RuntimeError(f"stopped inside batch {batch_id}")

    query = (stream.writeStream.option("checkpointLocation", checkpoint)
                   .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    return added_rows(spark, sink, schema)


def added_rows(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """Rows the import has added, across all batches."""
    try:
        return spark.read.schema(schema).parquet(sink).select(*[f.name for f in schema.fields])
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
