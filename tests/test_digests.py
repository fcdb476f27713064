"""Comparing whole rows by a digest: exact, and without moving the long texts of a page."""

from __future__ import annotations

import pytest

from innflow.operators.audit import audit_table
from innflow.operators.quality import distinct_rows, row_multiplicity, rows_not_in
from innflow.plans import cleaning, drift, snapshots, trends
from innflow.sources.tables import read_table

# Made-up rows that differ in little: nulls, empty texts, and where one text ends.
ROWS = [("a", None, 0.0), (None, "a", 0.0), ("", "a", 0.0), ("1:a", "", 0.0), ("1", ":a", 0.0), ("-", None, 1.0), (None, None, 1.0)]
SCHEMA = "x string, y string, z double"


def test_only_equal_rows_count_as_copies(spark):
    nan = float("nan")
    df = spark.createDataFrame([*ROWS, ("a", None, -0.0), ("n", None, nan), ("n", None, nan)], SCHEMA)
    counts = sorted(r["n"] for r in row_multiplicity(df, "n", []).collect())
    assert counts == [1] * (len(ROWS) - 1) + [2, 2]
    assert sorted(r["z"] for r in distinct_rows(df.where("x != 'n' or x is null"), ["z"]).collect()) == [0.0] * 5 + [1.0] * 2


def test_nested_columns_are_compared_too(spark):
    df = spark.createDataFrame([(1, ["a, b"]), (1, ["a", "b"]), (1, ["a", "b"])], "k int, v array<string>")
    assert sorted(r["n"] for r in row_multiplicity(df, "n", ["k"]).collect()) == [1, 2]


def test_rows_of_another_table_are_left_out(spark):
    df = spark.createDataFrame([*ROWS, ROWS[1]], SCHEMA)
    left = rows_not_in(df, spark.createDataFrame(ROWS[2:], SCHEMA)).collect()
    assert sorted(map(tuple, left), key=str) == sorted(ROWS[:2], key=str)


def _summaries(spark, folder):
    return drift.summarize(read_table(spark, folder, "landing_files"), read_table(spark, folder, "crawl_pages"))


def _audit(spark, folder):
    return audit_table(read_table(spark, folder, "silver_offers"), "silver_offers")


@pytest.mark.parametrize(
    "job",
    [
        snapshots.revenue_by_snapshot,
        cleaning.duplicate_offer_summary,
        cleaning.cleaning_losses_by_hotel,
        trends.listing_price_changes,
        _summaries,
        _audit,
    ],
)
def test_no_page_address_moves(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("pageurl" in line for line in moved)
