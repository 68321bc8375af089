"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when its size is proven to be at most this many bytes.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data (``spark.checkpoint.dir``).

    A job that must write its own tables or cut lineage puts them here. The setting belongs to
    the cluster; this library never sets it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/proofdesk/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder in the shared folder and read back.

    Cuts lineage, survives lost executors, and gives the optimizer the result's real size, so
    a small one is broadcast by its measured size and a large one is not.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plan_size_bound(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes, taken from file and relation metadata
    without running a job. Filters and aggregates keep their input's size, so for the lookups
    built here the estimate bounds the real size from above."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its size bound is at most ``limit`` bytes, else unchanged.

    Dimensions such as pricing rows or staff are small by nature, but their size is checked
    rather than assumed; a large one is left to the planner, whose adaptive execution still
    picks a broadcast at run time if the measured size turns out small.
    """
    return F.broadcast(df) if plan_size_bound(df) <= limit else df
