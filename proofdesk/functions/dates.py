"""Calendar arithmetic on zone-less timestamps, as Spark column expressions.

All timestamps are ``timestamp_ntz``. Arithmetic goes through microseconds since the epoch or
through ``timestamp_add`` so that no session time zone or daylight-saving rule leaks in.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F



def ntz(value) -> Column:
    """A ``timestamp_ntz`` column from a column, a datetime, a date or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def to_datetime(value) -> datetime:
    """A Python datetime from a datetime, a date or ISO text."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value))


def _epoch_days(ts: Column) -> Column:
    return F.datediff(F.to_date(ts), F.lit(date(1970, 1, 1))).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, from its calendar fields
    (no session time zone is involved)."""
    whole = _epoch_days(ts) * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with microseconds, decimal(8,6)
    return whole * 1_000_000 + (seconds * 1_000_000).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    10:00:59 to 10:01:00 is one minute; an earlier end gives a negative count; NULL in, NULL out.
    Counted on the wall clock of the zone-less stamps, so daylight-saving changes play no part.
    """
    def minute_index(ts: Column) -> Column:
        return _epoch_days(ts) * 1_440 + F.hour(ts) * 60 + F.minute(ts)

    return minute_index(end) - minute_index(start)


def days_between(start: Column, end: Column) -> Column:
    """Midnights crossed from the date of ``start`` to the date of ``end``, as bigint."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double, fractions kept."""
    return (epoch_micros(end) - epoch_micros(start)) / 1_000_000.0


def week_start(ts: Column) -> Column:
    """The date of the Sunday on or before the date of ``ts``."""
    day = F.to_date(ts)
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(ts: Column) -> Column:
    """The first day of the month of ``ts``, as a date."""
    return F.trunc(F.to_date(ts), "month")


def lookback_cutoff(as_of, days: int) -> date:
    """The date ``days`` days before the date of ``as_of``."""
    return to_datetime(as_of).date() - timedelta(days=days)


def period_bounds(as_of) -> dict[str, tuple[Column, Column | None]]:
    """Scorecard periods for a reading of the clock, as inclusive (low, high) bounds.

    * ``ytd``: from 1 January 00:00 with no upper bound;
    * ``mtd``: from the first of the month 00:00 to the last day of the month 00:00;
    * ``wtd``: Sunday to Saturday of the week of ``as_of``, both at the time of day of ``as_of``;
    * ``lw``: the same seven days earlier.

    ``as_of`` may be a literal or a column, so one expression serves many readings of the clock.
    """
    a = ntz(as_of)
    dow = F.dayofweek(a)  # 1 = Sunday
    year_start = F.make_date(F.year(a), F.lit(1), F.lit(1)).cast("timestamp_ntz")
    return {
        "ytd": (year_start, None),
        "mtd": (F.trunc(F.to_date(a), "month").cast("timestamp_ntz"),
                F.last_day(F.to_date(a)).cast("timestamp_ntz")),
        "wtd": (F.timestamp_add("DAY", 1 - dow, a), F.timestamp_add("DAY", 7 - dow, a)),
        "lw": (F.timestamp_add("DAY", -6 - dow, a), F.timestamp_add("DAY", -dow, a)),
    }


def quarter_bounds(as_of) -> dict[str, tuple[Column, Column]]:
    """The four quarters of the year of ``as_of``, each from its first to its last day at 00:00."""
    year = F.year(ntz(as_of))

    def day(month: int, dom: int) -> Column:
        return F.make_date(year, F.lit(month), F.lit(dom)).cast("timestamp_ntz")

    return {
        "q1": (day(1, 1), day(3, 31)),
        "q2": (day(4, 1), day(6, 30)),
        "q3": (day(7, 1), day(9, 30)),
        "q4": (day(10, 1), day(12, 31)),
    }


def in_period(ts: Column, bounds: tuple[Column, Column | None]) -> Column:
    """True when ``ts`` lies in the inclusive bounds; NULL when ``ts`` is NULL."""
    low, high = bounds
    test = ts >= low
    if high is not None:
        test = test & (ts <= high)
    return test
