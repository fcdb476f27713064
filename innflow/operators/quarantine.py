"""Raw offers that cannot be typed in full: why, and which can be mended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.operators.offers import TYPE_CONVERSIONS, flatten_offers, normalize_types
from innflow.schemas import OFFER_COLUMNS, RECORD_FIELDS, ROOM_FIELDS

_OUTER_SPACE = r"^\s+|\s+\z"


def unusable_offers(pages: DataFrame, checked: Sequence[str]) -> DataFrame:
    """Raw offers with no usable value in at least one ``checked`` column, with the reasons.

    Adds ``missing`` (columns without a raw value) and ``unparseable`` (columns whose raw value
    does not convert), each in ascending order. No conversion yields NaN.
    """
    def unusable(value_of: dict[str, Column]) -> Column:
        hit = F.lit(False)
        for c in set(checked) & set(value_of):
            hit = hit | TYPE_CONVERSIONS.get(c, F.coalesce)(value_of[c]).isNull()
        return hit

    def names(conditions: dict[str, Column]) -> Column:
        found = [F.when(conditions[c], F.lit(c)) for c in sorted(conditions)]
        return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")

    # What the offers of a page share is judged once a page, and reasons are only sought where there are some.
    shared = {"pageurl": F.col("pageurl"), **{c: F.col("record")[c] for c in RECORD_FIELDS}}
    raw = flatten_offers(pages.withColumn("__unusable", unusable(shared)), carry=["file_path", "__unusable"])
    found = raw.where(F.col("__unusable") | unusable({c: F.col(c) for c in ROOM_FIELDS})).drop("__unusable")
    unread = {c: F.col(c).isNotNull() & TYPE_CONVERSIONS[c](F.col(c)).isNull() for c in checked if c in TYPE_CONVERSIONS}
    return found.withColumns({"missing": names({c: F.col(c).isNull() for c in checked}), "unparseable": names(unread)})


def _plain_timestamp(text: Column) -> Column:
    """'T' for the space, 'Z' or a colon in the offset, and no space before it, rewritten."""
    in_parts = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}) ?([+-]\d{2}):?(\d{2})\z"
    return F.regexp_replace(F.regexp_replace(text, r"Z\z", "+0000"), in_parts, "$1 $2 $3$4")


def _plain_date(text: Column) -> Column:
    """Day/month/year, and days and months of one digit, rewritten as yyyy-MM-dd."""
    turned = F.regexp_replace(text, r"^(\d{1,2})/(\d{1,2})/(\d{4})\z", "$3-$2-$1")
    return F.regexp_replace(turned, r"-(\d)(?=-|\z)", "-0$1")


def _plain_number(text: Column) -> Column:
    """Commas between groups of three digits before the decimal point taken out."""
    grouped = text.rlike(r"^[+-]?\d{1,3}(,\d{3})+(\.\d+)?\z")
    return F.when(grouped, F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


REWRITES = {"crawled_date": _plain_timestamp, "checkin_date": _plain_date, "room_type_price": _plain_number}


def with_mended_types(unusable: DataFrame) -> DataFrame:
    """Offers of :func:`unusable_offers`, typed, with ``mended``: whether all checked values are there now.

    Dates and prices that are only written differently are rewritten first. Missing values,
    impossible dates and other junk are not guessed.
    """
    plain = {c: rewrite(F.regexp_replace(c, _OUTER_SPACE, "")) for c, rewrite in REWRITES.items()}
    typed = normalize_types(unusable.withColumns(plain))
    mended = F.size("missing") == 0
    for c in OFFER_COLUMNS:
        mended = mended & (~F.array_contains("unparseable", c) | F.col(c).isNotNull())
    return typed.withColumn("mended", mended)
