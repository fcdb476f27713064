"""Column expressions built only from Spark's built-in functions."""

from innflow.functions.calendar import month_quarter_label, quarter_label, utc_date, year_month
from innflow.functions.casts import lenient_float, lenient_int, offset_timestamp, strict_date
from innflow.functions.numeric import checked_int, percent, price_sum, round_half_away

__all__ = [
    "checked_int",
    "lenient_float",
    "lenient_int",
    "month_quarter_label",
    "offset_timestamp",
    "percent",
    "price_sum",
    "quarter_label",
    "round_half_away",
    "strict_date",
    "utc_date",
    "year_month",
]
