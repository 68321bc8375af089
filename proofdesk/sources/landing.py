"""Landing folders: which files lie there, and the lines of delimited ones with their numbers.

Files are listed through Spark's file source, from metadata alone. Large text files are read in byte ranges by
many tasks, so no task knows how many lines come before its own: the lines of every range are counted, and each range starts
where the ranges before it end.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proofdesk.session import small_side, stored


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, folder, size_bytes, landed_ts) of every file below ``root``; folders are relative to it and
    begin and end with a slash.

    Empty files are listed with 0 bytes; the file source tells no time for them, so ``landed_ts`` is NULL.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    names = spark.createDataFrame([(_plain(path),) for path in files.inputFiles()], "path string")
    seen = files.select(F.regexp_replace("path", "^[a-z0-9]+:/+", "/").alias("path"), "length", "modificationTime")
    return names.join(seen, "path", "left").select(
        *_place(F.col("path"), root), F.coalesce("length", F.lit(0)).alias("size_bytes"), F.col("modificationTime").cast("timestamp_ntz").alias("landed_ts"))


def _plain(path: str) -> str:
    """A path without scheme and percent signs."""
    return re.sub("^[a-z0-9]+:/+", "/", unquote(path))


def _place(path: Column, root: str) -> tuple[Column, Column]:
    """(file_name, folder) of a file below ``root``."""
    top = _plain(root).rstrip("/")
    below = F.substring(path, F.locate(f"{top}/", path) + len(top), F.length(path))
    name = F.substring_index(path, "/", -1)
    return name.alias("file_name"), F.left(below, F.length(below) - F.length(name)).alias("folder")


def read_lines(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """(folder, file_name, line_no, line) of the non-empty ``files`` (folder, file_name) below ``root``.

    Line ends (LF, CR LF or CR) belong to no line; a last line needs none. The first line of a file has number 1, however
    many tasks read it. The lines are written once to the shared folder, so that their numbers last.
    """
    wanted = [(f.folder, f.file_name) for f in files.where("size_bytes > 0").select("folder", "file_name").distinct().collect()]
    schema = "folder string, file_name string, line_no bigint, line string"
    if not wanted:
        return spark.createDataFrame([], schema)
    # Characters that a path pattern would interpret stand for themselves.
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{root.rstrip('/')}{folder}{name}") for folder, name in wanted]
    lines = stored(spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")), "landed-lines")
    # The rows of a range have consecutive numbers.
    ranges = lines.groupBy("path", "start").agg(F.min("row").alias("first"), F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("path").orderBy("start")) - F.col("lines")
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    shifts = stored(ranges.select("path", "start", (before + 1 - F.col("first")).alias("shift"), *_place(path, root)), "landed-ranges")
    return (lines.join(small_side(shifts), ["path", "start"])
                 .select("folder", "file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line"))
