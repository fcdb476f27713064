"""Calendar labels used by the demand reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def quarter_label(month: Column) -> Column:
    """'Q1'..'Q4' for months 1-12; a missing month is labelled 'Q4'."""
    q = F.floor((month - F.lit(1)) / F.lit(3)).cast("int") + F.lit(1)
    return F.concat(F.lit("Q"), F.coalesce(q, F.lit(4)).cast("string"))


def month_quarter_label(month: Column, quarter: Column) -> Column:
    """Two-digit month, '_', quarter ('03_Q1'); null when the month is null."""
    return F.concat(F.lpad(month.cast("string"), 2, "0"), F.lit("_"), quarter)


def year_month(d: Column) -> Column:
    """'yyyy-MM' of a date, keeping years apart."""
    return F.date_format(d, "yyyy-MM")
