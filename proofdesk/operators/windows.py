"""Top-1-per-key and ranking operators.

Top-1 per key is a ``row_number() == 1`` filter, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle: each task keeps one row per key before any exchange,
so a key holding a large share of the rows is reduced map-side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofdesk.session import small_side, stored


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys forming one group): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str,
                   tie_break: Sequence[Column] = ()) -> DataFrame:
    """One row per key with the greatest ``ts``; NULL ranks below every time."""
    return first_per_key(df, keys, [F.col(ts).desc_nulls_last(), *tie_break])


def full_row_order(columns: Sequence[str]) -> list[Column]:
    """Ascending order over ``columns`` in the given order, NULLs first: a total order that
    leaves only fully equal rows tied."""
    return [F.col(c).asc_nulls_first() for c in columns]


def rank_by(df: DataFrame, metric: str, name: str) -> DataFrame:
    """Global rank by ``metric`` ascending with NULLs first; ties share a rank and leave gaps.

    A global rank needs one ordered pass over all rows; use it on per-person results, not facts, or see
    ``rank_at_scale``.
    """
    w = Window.orderBy(F.col(metric).asc_nulls_first())
    return df.withColumn(name, F.rank().over(w).cast("bigint"))


def rank_at_scale(df: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """Global ranks over any number of rows: per metric, 1 + the rows with a greater value; NULL ranks last.

    ``metrics`` maps columns to the names of their ranks. Rows are counted per value first. The values are then dealt to
    ranges, so that running counts need only each range's rows and the sums of the ranges above it.
    """
    for metric, name in metrics.items():
        values = df.groupBy(F.col(metric).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
        # Written once, because a second pass could cut the ranges elsewhere.
        ranged = stored(values.repartitionByRange(F.col("_value").desc()).withColumn("_range", F.spark_partition_id()), "rank-values")
        above = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        sums = ranged.groupBy("_range").agg(F.sum("_rows").alias("_sum")).select(
            "_range", F.coalesce(F.sum("_sum").over(above), F.lit(0)).alias("_above"))
        within = Window.partitionBy("_range").orderBy(F.col("_value").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
        ranks = stored(ranged.withColumn("_before", F.coalesce(F.sum("_rows").over(within), F.lit(0))).join(sums, "_range").select(
            "_value", (F.col("_above") + F.col("_before") + 1).alias(name)), "rank-places")
        df = df.join(small_side(ranks), F.col(metric).eqNullSafe(F.col("_value"))).drop("_value")
    return df


def latest_moment(rows: DataFrame, at: str, moments: DataFrame) -> DataFrame:
    """``rows`` with the latest of ``moments`` (one timestamp column, whose name it keeps) at or before their
    timestamp ``at``; NULL where there is none.

    Rows meet the moments of their own day and the last one before it by an equi-join on the day. Only the
    days, a row for each, pass through one task.
    """
    (name,) = moments.columns
    own = moments.where(F.col(name).isNotNull()).groupBy(F.to_date(name).alias("_day")).agg(F.collect_set(name).alias("_own"))
    days = rows.select(F.to_date(at).alias("_day")).where(F.col("_day").isNotNull()).distinct().join(own, "_day", "full")
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("_day"), "_own", F.max(F.array_max("_own")).over(earlier).alias("_earlier"))
    same_day = F.array_max(F.filter("_own", lambda moment: moment <= F.col(at)))
    return (rows.join(days, F.to_date(at) == F.col("_day"), "left")
                .withColumn(name, F.coalesce(same_day, "_earlier")).drop("_day", "_own", "_earlier"))
