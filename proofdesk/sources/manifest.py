"""The import manifest: which landed files each entry loads, and what they look like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofdesk.session import small_side
from proofdesk.sources.delimited import parse_fields


def like_pattern(pattern):
    """A SQL LIKE pattern from a file-name pattern where ``*`` stands for any characters.

    ``\\``, ``%`` and ``_`` are escaped so they match themselves; case counts.
    """
    escaped = F.replace(F.replace(F.replace(pattern, F.lit("\\"), F.lit("\\\\")),
                                  F.lit("%"), F.lit("\\%")), F.lit("_"), F.lit("\\_"))
    return F.replace(escaped, F.lit("*"), F.lit("%"))


def match_files(manifest: DataFrame, landed_files: DataFrame) -> DataFrame:
    """One row per (entry, landed file) where the file lies in the entry's folder and its name
    matches the entry's pattern, plus one row with NULL file columns per entry matching nothing.

    Columns: the manifest's columns, then ``file_name``, ``size_bytes``, ``landed_ts``.
    """
    m = manifest.withColumnRenamed("file_name", "pattern").withColumn(
        "_like", like_pattern(F.col("pattern")))
    f = landed_files.select(F.col("file_name"), F.col("folder").alias("_folder"), "size_bytes",
                            "landed_ts")
    joined = m.join(f, (F.col("file_path") == F.col("_folder"))
                    & F.expr("file_name LIKE _like"), "left")
    return joined.drop("_folder", "_like")


def check_arrivals(manifest: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Each entry's expected files and whether each can be loaded (it exists and is not empty)."""
    return match_files(manifest, landed_files).select(
        "entry_id", "name", "file_name", "size_bytes", "landed_ts",
        F.coalesce(F.col("size_bytes") > 0, F.lit(False)).alias("available"))


def is_workbook(file_type):
    """Whether a manifest's file type names spreadsheet workbooks, in any case."""
    return F.coalesce(F.lower(F.trim(file_type)) == "xlsx", F.lit(False))


def matched_lines(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows of the non-empty matched files, tagged with their entry and target table.

    Lines that tell their file's folder match by folder and name, others by name alone.
    """
    files = small_side(matches.where(F.col("size_bytes") > 0)
                              .select("entry_id", "target_table", F.col("file_name").alias("_f"), F.col("file_path").alias("_folder")))
    same = F.col("file_name") == F.col("_f")
    if "folder" in lines.columns:
        same &= F.col("folder") == F.col("_folder")
    return lines.join(files, same).drop("_f", "_folder")


def load_counts(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Data records (line_no > 1) of each matched file; a zero-byte file gives 0."""
    files = matches.where(F.col("file_name").isNotNull()).select("entry_id", "file_name", "size_bytes")
    counts = (lines.where(F.col("line_no") > 1).groupBy(F.col("file_name").alias("_f"))
                   .agg(F.count(F.lit(1)).alias("_records")))
    return (files.join(counts, F.col("file_name") == F.col("_f"), "left")
                 .select("entry_id", "file_name",
                         F.when(F.col("size_bytes") > 0, F.coalesce(F.col("_records"), F.lit(0)))
                          .otherwise(F.lit(0)).cast("bigint").alias("records")))


def header_drift_report(matches: DataFrame, lines: DataFrame, column_counts: DataFrame) -> DataFrame:
    """Each non-empty matched file's header, its field count against the target's column count,
    and whether it equals the header of the entry's earliest landed file.

    ``column_counts`` holds (``target_table``, ``columns``).
    """
    files = matches.where(F.col("size_bytes") > 0).select(
        "entry_id", "target_table", "file_name", "landed_ts")
    headers = (lines.where(F.col("line_no") == 1)
                    .select(F.col("file_name").alias("_f"), F.col("line").alias("header")))
    with_header = files.join(headers, F.col("file_name") == F.col("_f"), "left").drop("_f")
    first = (with_header.groupBy(F.col("entry_id").alias("_e"))
                        .agg(F.min_by(F.col("header"),
                                      F.struct(F.col("landed_ts"), F.col("file_name")))
                             .alias("_first")))
    return (with_header.join(first, F.col("entry_id") == F.col("_e"))
                       .join(column_counts, "target_table", "left")
                       .select("entry_id", "file_name", "header",
                               F.size(parse_fields(F.col("header"))).cast("int").alias("header_fields"),
                               (F.size(parse_fields(F.col("header"))) == F.col("columns"))
                               .alias("count_match"),
                               F.coalesce(F.col("header") == F.col("_first"), F.lit(False))
                               .alias("same_as_first")))
