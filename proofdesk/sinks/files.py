"""File outputs: CSV exports for spreadsheet users and date-partitioned snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Stands for an empty text while a file is read; NULL is the empty field.
EMPTY_TEXT = "\u0001"


def write_csv(df: DataFrame, path: str) -> None:
    """A folder of comma-separated files with a header line. NULL is written as an empty field and
    an empty text as ``""``; text holding commas, quotes or line breaks is quoted, with quotes
    doubled, and blanks at its ends are kept."""
    (df.write.mode("overwrite")
       .option("header", True).option("nullValue", "").option("emptyValue", '""').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a CSV folder written by ``write_csv``, typed by ``schema``."""
    df = (spark.read.schema(schema)
               .option("header", True).option("nullValue", "").option("emptyValue", EMPTY_TEXT)
               .option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")
               .csv(path))
    texts = {f.name for f in schema.fields if f.dataType.typeName() == "string"}
    return df.select(*[F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if c in texts else c
                       for c in df.columns])


def write_date_partition(df: DataFrame, path: str, column: str, day: date) -> None:
    """Write ``df`` as the partition ``column = day`` of a partitioned Parquet folder, replacing
    that partition only; partitions of other dates stay untouched."""
    (df.withColumn(column, F.lit(day))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(column)
       .parquet(path))


def read_date_partition(spark: SparkSession, path: str, column: str, day: date) -> DataFrame:
    """The rows of one date partition, with the partition column first."""
    df = spark.read.parquet(path).where(F.col(column) == F.lit(day))
    return df.select(column, *[c for c in df.columns if c != column])
