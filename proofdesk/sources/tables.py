"""Reading the back office's tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "reviewers", "timecards", "staged_jobs", "survey_config", "match_overrides", "job_ledger",
    "import_manifest", "landed_files", "landed_lines", "workbook_manifest", "landed_workbooks",
    "import_log", "pricing_imports", "qa_findings",
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """A table of the folder, optionally pruned to ``columns`` so the scan reads only those."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).timecards``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self.spark, self.tables_dir, name)

    def schema_of(self, name: str):
        return scan_table(self.spark, self.tables_dir, name).schema
