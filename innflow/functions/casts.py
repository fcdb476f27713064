"""Lenient text-to-type conversions.

Crawled text is dirty: padded ids, decimal fractions, junk words, dates in
other layouts, timestamps without an offset. Every conversion here returns
null for text it cannot read, under any ANSI setting, and never fails the job.
Each one validates the text with a single anchored pattern and converts it
with Spark's own casts and parsers, so a value costs one regular-expression
match and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, optional sign, digits, optional '.digits', optional white space.
NUMBER_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"
# Four-digit year, two-digit month and day (\z: nothing may follow, not even a line break).
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Date, time and a numeric offset such as -0200.
OFFSET_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
DATE_PATTERN = "yyyy-MM-dd"
OFFSET_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss Z"


def lenient_int(c: Column) -> Column:
    """Text to INT, keeping the integer part of a decimal ('12.7' -> 12, ' 12 ' -> 12).

    Anything that is not an optionally signed decimal number, or whose integer
    part falls outside the INT range, becomes null. Casting from text trims
    surrounding white space itself.
    """
    whole = F.substring_index(c, ".", 1)
    return F.when(c.rlike(NUMBER_TEXT), whole.try_cast("int"))


def lenient_float(c: Column) -> Column:
    """Decimal text to FLOAT; 'n/a', '' and '1,250.00' become null."""
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("float"))


def strict_date(c: Column) -> Column:
    """A valid calendar date written yyyy-MM-dd, else null."""
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, DATE_PATTERN))


def offset_timestamp(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss +HHMM' read as local time with that offset.

    The result is the UTC instant. ISO forms, '+00:00' offsets and text without
    an offset become null.
    """
    parsed = F.try_to_timestamp(c, F.lit(OFFSET_TIMESTAMP_PATTERN)).cast("timestamp")
    return F.when(c.rlike(OFFSET_TIMESTAMP_TEXT), parsed)
