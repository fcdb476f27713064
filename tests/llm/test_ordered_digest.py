"""Digests of ordered values compared with hashing the joined text."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from innflow.llm.ordered_digest import ordered_sha256


def test_digest_of_joined_values(spark):
    rows = [(k, i, f"é{i * k}") for k in range(40) for i in range(k % 7 + 1)] + [(99, i, "x" * 1000) for i in range(30_000)]
    df = spark.createDataFrame(rows, "key long, at long, value string").repartition(6)
    got = {r["key"]: r["sha256"] for r in ordered_sha256(df, "key", [-F.col("at")], F.col("value"), ", ").collect()}
    want = {k: hashlib.sha256(", ".join(v for q, _, v in reversed(rows) if q == k).encode()).hexdigest() for k in {r[0] for r in rows}}
    assert got == want


def test_no_rows(spark):
    empty = spark.createDataFrame([], "key binary, at long, value string")
    assert ordered_sha256(empty, "key", [F.col("at")], F.col("value"), ",").collect() == []
