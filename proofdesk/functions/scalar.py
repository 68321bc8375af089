"""Scalar business rules as Spark column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from proofdesk.functions.text import normalized
from proofdesk.settings import FINISHED_STATUSES, HOLD_STATUS


def is_finished(status: Column, release_on_hold: Column | None = None,
                finished: Sequence[str] = FINISHED_STATUSES, held: str = HOLD_STATUS) -> Column:
    """True when a job's status counts as finished work.

    The status is compared trimmed of trailing blanks and without case. A held job counts only
    when ``release_on_hold`` is true. A NULL status or flag gives false.
    """
    s = normalized(status)
    test = s.isin(list(finished))
    if release_on_hold is not None:
        test = test | ((s == held) & release_on_hold)
    return F.coalesce(test, F.lit(False))


def guarded_ratio(actual: Column, estimate: Column) -> Column:
    """``actual / estimate`` as a double; 0 when the estimate is 0, NULL when either is NULL."""
    return (F.when(estimate == 0, F.lit(0.0))
            .otherwise(actual.cast("double") / estimate.cast("double")))


def time_variance(actual: Column, estimate: Column) -> Column:
    """Actual minus estimated minutes; NULL when either is NULL."""
    return actual - estimate


def null_default(value: Column, default) -> Column:
    """``value``, or ``default`` where it is NULL."""
    return F.coalesce(value, F.lit(default))


def typed_null(type_name: str) -> Column:
    """A NULL of a given type, for placeholder columns that have no formula yet."""
    return F.lit(None).cast(type_name)
