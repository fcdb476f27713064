"""Rounding and checked narrowing of aggregate results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def round_half_away(c: Column) -> Column:
    """Round to a whole number, halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(c, 0)


def checked_int(c: Column, what: str) -> Column:
    """Cast to INT, failing the job when the value is outside the INT range.

    The check does not depend on the session's ANSI setting.
    """
    out_of_range = (c < F.lit(INT_MIN)) | (c > F.lit(INT_MAX))
    return F.when(
        out_of_range, F.raise_error(F.lit(f"{what} is outside the INT range"))
    ).otherwise(c).cast("int")


def price_sum(column: str) -> Column:
    """The sum of a price column as DOUBLE, the same in whatever order the rows arrive.

    Binary fractions added up in another order can differ in the last digits, and so round
    another way. Counted in units of 2**-30, which prices are whole multiples of, they add up
    exactly. Only nulls are skipped: where a price is NaN or too large for such units, the
    group's plain sum is taken, so that a check of its range sees the price.
    """
    unit = F.lit(float(2**30))
    price = F.col(column).cast("double")
    units = (price * unit).try_cast("decimal(28,0)")
    outside = F.count_if(price.isNotNull() & units.isNull())
    return F.when(outside > 0, F.sum(price)).otherwise(F.sum(units).cast("double") / unit)


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as DOUBLE; null when whole is 0."""
    return F.when(whole != 0, (part * F.lit(100)).cast("double") / whole)
