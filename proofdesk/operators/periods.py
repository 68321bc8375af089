"""Conditional aggregates over calendar periods, all periods in one pass over the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofdesk.functions.dates import in_period

Bounds = Mapping[str, tuple[Column, Column | None]]


def period_counts(df: DataFrame, keys: Sequence[str], ts: Column, periods: Bounds,
                  prefix: str, where: Column | None = None) -> list[Column]:
    """Aggregates counting rows with ``ts`` in each period (and ``where``, if given)."""
    out = []
    for name, bounds in periods.items():
        test = in_period(ts, bounds)
        if where is not None:
            test = test & where
        out.append(F.count_if(test).alias(f"{prefix}{name}"))
    return out


def period_sums(value: Column, ts: Column, periods: Bounds, prefix: str) -> list[Column]:
    """Aggregates summing ``value`` over rows with ``ts`` in each period, 0 for other rows.

    The sum is 0 for a group with no row in the period, and NULL only when every row is in the
    period with a NULL value.
    """
    return [F.sum(F.when(in_period(ts, bounds), value).otherwise(F.lit(0))).alias(f"{prefix}{name}")
            for name, bounds in periods.items()]
