"""Column functions on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from innflow.functions.calendar import month_quarter_label, quarter_label, utc_date
from innflow.functions.casts import lenient_float, lenient_int, offset_timestamp, strict_date
from innflow.functions.numeric import checked_int, round_half_away


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int(spark):
    values = [" 12 ", "12.7", "-12.7", "+7", "abc", "", "N/A", "3000000000", "2147483647",
              "-2147483648", "2147483648", "12a4", None, "\t5\n", "1e5", ".5", "5.", "007"]
    assert _one_column(spark, values, lenient_int) == [
        12, 12, -12, 7, None, None, None, None, 2147483647,
        -2147483648, None, None, None, 5, None, None, None, 7,
    ]


def test_lenient_float(spark):
    values = ["314.15", "n/a", "", "1,250.00", None, " 64 ", "NaN", "Infinity", "1e3", "-2.5"]
    got = _one_column(spark, values, lenient_float)
    assert got[0] == pytest.approx(314.15)
    assert got[1:5] == [None, None, None, None]
    assert got[5] == 64.0
    assert got[6:9] == [None, None, None]
    assert got[9] == -2.5


def test_strict_date(spark):
    values = ["2019-06-07", "2019-02-30", "2019-6-7", "31/12/2019", "TBD", None, "2019-06-07\n", "2020-02-29"]
    assert _one_column(spark, values, strict_date) == [
        dt.date(2019, 6, 7), None, None, None, None, None, None, dt.date(2020, 2, 29),
    ]


def test_offset_timestamp_is_the_utc_instant(spark):
    values = ["2019-03-20 23:30:00 -0200", "2019-01-10 08:00:00 +0000", "2019-06-01T10:00:00Z",
              "2019-06-01 10:00:00 +00:00", "2019-06-01 10:00:00", None, "2019-02-30 10:00:00 +0000"]
    got = _one_column(spark, values, offset_timestamp)
    # The session runs in UTC, so the collected wall-clock values are UTC.
    assert got == [dt.datetime(2019, 3, 21, 1, 30), dt.datetime(2019, 1, 10, 8, 0), None, None, None, None, None]


def test_utc_date_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2019-03-21 01:30:00 +0000",)], "v string")
        assert df.select(utc_date(offset_timestamp(F.col("v")))).first()[0] == dt.date(2019, 3, 21)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_quarter_labels(spark):
    df = spark.createDataFrame([(m,) for m in [1, 3, 4, 6, 7, 9, 10, 12, None]], "m int")
    q = quarter_label(F.col("m"))
    got = df.select(q, month_quarter_label(F.col("m"), q)).collect()
    assert [tuple(r) for r in got] == [
        ("Q1", "01_Q1"), ("Q1", "03_Q1"), ("Q2", "04_Q2"), ("Q2", "06_Q2"), ("Q3", "07_Q3"),
        ("Q3", "09_Q3"), ("Q4", "10_Q4"), ("Q4", "12_Q4"), ("Q4", None),
    ]


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(x,) for x in [2.5, -2.5, 0.5, 1.49, -0.5]], "x double")
    assert [r[0] for r in df.select(round_half_away(F.col("x"))).collect()] == [3.0, -3.0, 1.0, 1.0, -1.0]


def test_checked_int_fails_outside_range(spark):
    df = spark.createDataFrame([(3.0e9,)], "x double")
    with pytest.raises(Exception, match="outside the INT range"):
        df.select(checked_int(F.col("x"), "revenue")).collect()
