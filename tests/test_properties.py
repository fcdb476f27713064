"""Property tests: casts against a plain-Python statement of the rule, ranking against sorting."""

from __future__ import annotations

import ctypes
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from innflow.functions.casts import lenient_float, lenient_int
from innflow.operators.ranking import with_positions

_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
_SPACE = " \t\n\x0b\f\r"


def int_rule(text):
    if text is None:
        return None
    body = text.strip(_SPACE)
    if not _NUMBER.fullmatch(body):
        return None
    value = int(body.split(".")[0])
    return value if -(2**31) <= value <= 2**31 - 1 else None


def float_rule(text):
    if text is None:
        return None
    body = text.strip(_SPACE)
    # A FLOAT has 32 bits: text beyond its range reads as infinity.
    return ctypes.c_float(float(body)).value if _NUMBER.fullmatch(body) else None


pieces = st.sampled_from(["0", "7", "12", "2147483647", "2147483648", "-", "+", ".", "5", " ", "\t", "a", ",", "e", "99999999999"])
texts = st.one_of(st.none(), st.lists(pieces, min_size=0, max_size=6).map("".join))

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(texts, min_size=1, max_size=60))
def test_lenient_int_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_int(F.col("v"))).collect()]
    assert got == [int_rule(v) for v in values]


@SETTINGS
@given(values=st.lists(texts, min_size=1, max_size=60))
def test_lenient_float_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_float(F.col("v"))).collect()]
    for value, result in zip(values, got):
        want = float_rule(value)
        if want is None:
            assert result is None
        else:
            assert result is not None and (result == want or abs(result - want) <= 1e-6 * min(max(1.0, abs(want)), 3.5e38))


@SETTINGS
@given(keys=st.lists(st.tuples(st.integers(-5, 5), st.text(alphabet="abcAB ", max_size=3)), min_size=0, max_size=80, unique=True))
def test_positions_follow_the_sorted_order(spark, keys):
    df = spark.createDataFrame(keys, "k int, name string").repartition(5)
    ranked = with_positions(df, [F.col("k").desc(), F.col("name").asc()]).collect()
    expected = sorted(keys, key=lambda kn: (-kn[0], kn[1].encode("utf-8")))
    assert [(r["k"], r["name"]) for r in ranked] == expected
    assert [r["position"] for r in ranked] == list(range(1, len(keys) + 1))
