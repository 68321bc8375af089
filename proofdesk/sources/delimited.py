"""Delimited text: splitting landed lines into fields and typing them by position.

Landed files arrive as rows of text (``file_name``, ``line_no``, ``line``; line 1 is the header).
Splitting, unquoting and type checks are Spark expressions, so every record is parsed on the
executors in whole-stage generated code, and a file of any size splits across tasks.

Field rules: commas outside double quotes separate fields; a field wrapped in quotes loses them
and doubled quotes inside become one; nothing is trimmed; an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field after its leading comma: runs of unquoted characters and quoted segments; a quote
# that is never closed runs to the end of the line. Possessive quantifiers keep it linear.
_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def split_fields(line: Column) -> Column:
    """The raw (still quoted) field texts of a delimited line, as ``array<string>``."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """A field's value: outer quotes removed with doubled quotes made single; empty is NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def parse_fields(line: Column) -> Column:
    """The field values of a delimited line, in order, empty fields as NULL."""
    return F.transform(split_fields(line), unquote)


def read_delimited_lines(lines: DataFrame) -> DataFrame:
    """Data records (line_no > 1) of landed text with their fields, file and line number."""
    return (lines.where(F.col("line_no") > 1)
                 .select("file_name", "line_no", parse_fields(F.col("line")).alias("fields")))


# ---------------------------------------------------------------- typing by position

def _digits(pattern: str, field: Column) -> Column:
    return F.length(F.regexp_extract(field, pattern, 1))


def field_check(field: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(ok, value) for one field text read as ``dtype``. NULL is always ok and stays NULL.

    bigint/int: an optional minus and digits, in range. decimal(p, s): an optional minus,
    digits with at most one point, at most p - s integer digits (leading zeros aside) and at
    most s decimals. timestamp: ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time. date:
    ``yyyy-MM-dd`` likewise. boolean: 1, 0, true or false in any case. string: anything.
    """
    f = field
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        value = F.when(f.rlike(r"^-?[0-9]+\z"), f.try_cast(dtype))
        ok = f.isNull() | value.isNotNull()
    elif isinstance(dtype, T.DecimalType):
        shape = f.rlike(r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z")
        int_digits = _digits(r"^-?0*([0-9]*)", f)
        frac_digits = _digits(r"\.([0-9]*)\z", f)
        fits = shape & (int_digits <= dtype.precision - dtype.scale) & (frac_digits <= dtype.scale)
        value = F.when(fits, f.try_cast(dtype))
        ok = f.isNull() | value.isNotNull()
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        shape = f.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z")
        parts = [F.substring(f, start, length).cast("int")
                 for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
        made = F.call_function("try_make_timestamp_ntz", *parts)
        value = F.when(shape, made)
        if isinstance(dtype, T.TimestampType):
            value = value.cast(dtype)
        ok = f.isNull() | value.isNotNull()
    elif isinstance(dtype, T.DateType):
        shape = f.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        value = F.when(shape, F.call_function("try_to_date", f, F.lit(DATE_FORMAT)))
        ok = f.isNull() | value.isNotNull()
    elif isinstance(dtype, T.BooleanType):
        low = F.lower(f)
        ok = f.isNull() | low.isin("1", "0", "true", "false")
        value = F.when(low.isin("1", "true"), F.lit(True)).when(low.isin("0", "false"), F.lit(False))
    elif isinstance(dtype, T.StringType):
        ok = F.lit(True)
        value = f
    else:
        value = f.try_cast(dtype)
        ok = f.isNull() | value.isNotNull()
    return ok, value.cast(dtype)


def record_check(fields: Column, schema: T.StructType) -> tuple[Column, Column]:
    """(bad_field, values) for one record's fields read by position as ``schema``.

    A record is bad when its field count differs from the column count (``bad_field`` 0) or a field
    fails its type (the 1-based position of the first such field); ``bad_field`` is NULL for a good
    one. ``values`` is a struct of the typed columns and must not be loaded from a bad record.
    """
    checks, values = [], []
    for i, column in enumerate(schema.fields):
        ok, value = field_check(F.get(fields, i), column.dataType)
        checks.append(F.when(~ok, F.lit(i + 1)))
        values.append(value.alias(column.name))
    bad_field = F.when(F.size(fields) != len(schema.fields), F.lit(0)).otherwise(F.coalesce(*checks))
    return bad_field.cast("int"), F.struct(*values)


def type_records(records: DataFrame, schema: T.StructType, fields: str = "fields") -> DataFrame:
    """Records with ``field_count``, ``bad``, ``bad_field`` and the typed columns of ``schema``."""
    bad_field, values = record_check(F.col(fields), schema)
    typed = records.select("*", F.size(fields).alias("field_count"), bad_field.alias("bad_field"), values.alias("_values"))
    return typed.select(*records.columns, "field_count", F.col("bad_field").isNotNull().alias("bad"), "bad_field",
                        "_values.*")
