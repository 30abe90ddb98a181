"""Strict conversions from text: a value either converts exactly or is NULL.

Spark's casts are lenient in ways the catalog load must not be: casting
``'17.0'`` to a whole number truncates and surrounding blanks are trimmed.
Every conversion here first checks the exact written form, then converts
with a ``try_`` function so a bad value never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

# Accepted date layouts: the pattern that recognises the written form and the
# datetime format that converts it (month abbreviations in English, any case).
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
    (r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z", "dd-MMM-yyyy"),
)


def to_long_strict(text: Column) -> Column:
    """An optional sign and digits within 64 bits, else NULL."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def to_double_strict(text: Column) -> Column:
    """A plain decimal number (no exponent, no blanks), else NULL."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def to_date_strict(text: Column, layouts=DATE_LAYOUTS) -> Column:
    """A real calendar date in one of ``layouts``, else NULL."""
    expr = None
    for pattern, fmt in layouts:
        branch = F.when(text.rlike(pattern), F.try_to_date(text, fmt))
        expr = branch if expr is None else F.coalesce(expr, branch)
    return expr


def to_date_or_fail(text: Column, layouts=DATE_LAYOUTS) -> Column:
    """Like ``to_date_strict``, but a non-NULL text that is not a date fails the job."""
    converted = to_date_strict(text, layouts)
    bad = text.isNotNull() & converted.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("not a date: "), text))).otherwise(converted)


def to_date_iso(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else NULL."""
    return to_date_strict(text, layouts=DATE_LAYOUTS[:1])


def converts(raw: Column, converted: Column) -> Column:
    """True when a value is missing or its conversion succeeded."""
    return raw.isNull() | converted.isNotNull()
