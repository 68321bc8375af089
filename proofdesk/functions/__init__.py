"""Column expressions: calendar periods, minute counts, text cleaning and business rules."""

from proofdesk.functions.dates import (
    days_between, in_period, lookback_cutoff, minutes_between, month_start, ntz, period_bounds,
    quarter_bounds, seconds_between, week_start,
)
from proofdesk.functions.scalar import (
    guarded_ratio, is_finished, null_default, time_variance, typed_null,
)
from proofdesk.functions.text import clip_text, normalized, phone_key, zip_class

__all__ = [
    "clip_text", "days_between", "guarded_ratio", "in_period", "is_finished", "lookback_cutoff",
    "minutes_between", "month_start", "normalized", "ntz", "null_default", "period_bounds",
    "phone_key", "quarter_bounds", "seconds_between", "time_variance", "typed_null", "week_start",
    "zip_class",
]
