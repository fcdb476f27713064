"""Crawl summaries: estimates against exact figures, crawls added one by one, planted jumps."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import duck_rows
from pyspark.sql import functions as F

from innflow.plans import drift
from innflow.plans import warehouse as wh
from innflow.plans.cleaning import typed_offers_sql
from innflow.plans.snapshots import ELIGIBLE_FILES_SQL
from innflow.schemas import SILVER_COLUMNS
from innflow.sources.tables import read_table

OFFERS_SQL = f"""
SELECT f.path, f.modified_at, o.hotel_id, o.room_type_price FROM (
  SELECT DISTINCT file_path, {", ".join(SILVER_COLUMNS)} FROM ({typed_offers_sql(("file_path",))})
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in SILVER_COLUMNS)} AND NOT isnan(room_type_price)) o
RIGHT JOIN ({ELIGIBLE_FILES_SQL}) f ON f.path = o.file_path
"""


def check_estimates(row_hotels, row_median, offers):
    hotels = len({h for h, _ in offers})
    assert abs(row_hotels - hotels) <= 0.05 * hotels
    if not offers:
        assert row_median is None
        return
    assert sum(p <= row_median for _, p in offers) >= 0.47 * len(offers)
    assert sum(p >= row_median for _, p in offers) >= 0.47 * len(offers)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_estimates_are_close(spark, request, folder, monkeypatch):
    monkeypatch.setattr(drift, "BLOCK", 3)  # several blocks even for few crawls
    path = request.getfixturevalue(folder)
    files = {}
    for name, at, hotel, price in duck_rows(path, OFFERS_SQL)[1]:
        files.setdefault((at, name), []).extend([] if hotel is None else [(hotel, price)])
    got = sorted(drift.crawl_drift_audit(spark, path).collect(), key=lambda r: r["version"])
    assert [(r["version"], r["path"]) for r in got] == [(i, name) for i, (_, name) in enumerate(sorted(files), 1)]
    seen = []
    for row, key in zip(got, sorted(files)):
        assert row["offers"] == len(files[key])
        check_estimates(row["hotels"], row["median_price"], files[key])
        seen += files[key]
        check_estimates(row["hotels_so_far"], row["median_so_far"], seen)


def test_a_new_crawl_is_judged_without_the_older_ones(spark, sf001):
    listing, pages = read_table(spark, sf001, "landing_files"), read_table(spark, sf001, "crawl_pages")
    newest = drift.eligible_files(listing).orderBy(F.desc("modified_at"), F.desc("path")).first()["path"]
    lake = wh.Lakehouse.fresh(spark, "drift-test")
    older = drift.add_summaries(lake, listing.where(F.col("path") != newest), pages)
    # The older crawls' pages are gone by now.
    assert drift.add_summaries(lake, listing, pages.where(F.col("file_path") == newest)) == 1
    assert drift.add_summaries(lake, listing, pages.limit(0)) == 0
    # Price sketches sample at random, so medians are close but need not be equal.
    exact = ["path", "version", "offers", "hotels", "hotels_so_far"]
    medians = ["median_price", "median_so_far"]
    got = drift.drift_report(lake.read(drift.SUMMARIES)).orderBy("version").collect()
    want = drift.crawl_drift_audit(spark, sf001).orderBy("version").collect()
    assert len(got) == older + 1
    assert [[r[c] for c in exact] for r in got] == [[r[c] for c in exact] for r in want]
    for one, other in zip(got, want):
        assert [one[c] for c in medians] == pytest.approx([other[c] for c in medians], rel=0.05)


def test_planted_jumps(spark):
    # Made-up crawls: the third has half the hotels, the fourth doubles the prices, the fifth is empty.
    rows = [(v, h, p) for v, hotels, p in [(1, 40, 100.0), (2, 40, 105.0), (3, 20, 105.0), (4, 20, 210.0)] for h in range(hotels)]
    sketches = spark.createDataFrame(rows, "v int, h int, p double").groupBy("v").agg(
        F.count("h").alias("offers"), F.hll_sketch_agg("h", F.lit(drift.HOTEL_REGISTERS)).alias("hotel_sketch"),
        F.kll_sketch_agg_double("p", F.lit(drift.PRICE_DETAIL)).alias("price_sketch"),
    )
    files = spark.createDataFrame([(v, f"crawl-{v}", dt.datetime(2019, 5, v)) for v in range(1, 6)], "v int, path string, modified_at timestamp")
    got = drift.drift_report(files.join(sketches, "v", "left").drop("v").fillna(0, ["offers"])).orderBy("version").collect()
    assert [r["hotels_jump"] for r in got] == [None, False, True, False, True]
    assert [r["price_jump"] for r in got] == [None, False, False, True, None]
    assert [r["hotels_so_far"] for r in got] == [40] * 5
