"""Text cleaning expressions for raw export values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(value: Column) -> Column:
    """Trailing blanks removed and letters lower-cased, as text comparison in the ledger ignores
    case and trailing spaces. NULL stays NULL."""
    return F.lower(F.rtrim(value))


def clip_text(value: Column, width: int) -> Column:
    """The first ``width`` characters; NULL stays NULL."""
    return F.left(value, F.lit(width))


def zip_class(value: Column) -> Column:
    """Form of a ZIP code: missing, zip5, zip9, short (one to four digits) or other.

    Surrounding blanks are ignored.
    """
    z = F.trim(value)
    return (F.when(value.isNull() | (z == ""), F.lit("missing"))
            .when(z.rlike(r"^[0-9]{5}$"), F.lit("zip5"))
            .when(z.rlike(r"^[0-9]{5}-[0-9]{4}$"), F.lit("zip9"))
            .when(z.rlike(r"^[0-9]{1,4}$"), F.lit("short"))
            .otherwise(F.lit("other")))


def phone_key(value: Column) -> Column:
    """Identity key of a phone number: the digits before its first letter, the last ten of them.

    Extensions and notes written after the number ("ext 123", "evenings") are cut off by the
    first letter. Fewer than ten digits give no key (NULL).
    """
    head = F.regexp_extract(value, r"^[^\p{L}]*", 0)
    digits = F.regexp_replace(head, r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
