"""Tables and writes: required columns, schema merging, insert-only loads, a landing folder."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from innflow.operators.offers import typed_offers
from innflow.plans import warehouse as wh


def _lake(spark, purpose):
    lake = wh.Lakehouse.fresh(spark, purpose)
    lake.create_if_absent()
    return lake


def test_overwrite_refuses_null_keys_and_keeps_the_table(spark, odd):
    lake = _lake(spark, "refuse")
    wh.build_silver(lake, typed_offers(spark.read.parquet(f"{odd}/crawl_pages.parquet")), audit=False)
    before = lake.read(wh.SILVER).count()
    raw = typed_offers(spark.read.parquet(f"{odd}/crawl_pages.parquet"))
    with pytest.raises(wh.NotNullViolation):
        lake.overwrite(wh.SILVER, raw.select(*[c for c in raw.columns if c in wh.SILVER.schema.fieldNames()]))
    assert lake.read(wh.SILVER).count() == before


def test_overwrite_refuses_a_type_change(spark):
    lake = _lake(spark, "conflict")
    rows = spark.createDataFrame([("x", "1")], "hotel_name string, hotel_id string")
    with pytest.raises(wh.SchemaConflict):
        lake.overwrite(wh.SILVER, rows)


def test_overwrite_keeps_old_columns_and_adds_new_ones(spark):
    lake = _lake(spark, "merge")
    first = spark.createDataFrame([(1, "A", 2.5)], "hotel_id int, hotel_name string, extra double")
    lake.overwrite(wh.REVENUE, first)
    cols = lake.read(wh.REVENUE).columns
    assert cols == ["hotel_id", "hotel_name", "revenue", "extra"]
    second = spark.createDataFrame([(2, "B", 7)], "hotel_id int, hotel_name string, revenue int")
    lake.overwrite(wh.REVENUE, second)
    assert [tuple(r) for r in lake.read(wh.REVENUE).collect()] == [(2, "B", 7, None)]


def test_append_with_null_key_commits_nothing(spark):
    lake = _lake(spark, "append-null")
    good = spark.createDataFrame([(1, "A", 5)], "hotel_id int, hotel_name string, revenue int")
    lake.append(wh.REVENUE, good)
    bad = spark.createDataFrame([(2, "B", 6), (None, "C", 7)], "hotel_id int, hotel_name string, revenue int")
    with pytest.raises(Exception, match="null in required column"):
        lake.append(wh.REVENUE, bad)
    assert [tuple(r) for r in lake.read(wh.REVENUE).collect()] == [(1, "A", 5)]


def test_load_if_absent_never_updates(spark):
    lake = _lake(spark, "absent")
    stored = spark.createDataFrame([(1, "A", 5), (1, "A", 5)], "hotel_id int, hotel_name string, revenue int")
    lake.append(wh.REVENUE, stored)
    batch = spark.createDataFrame(
        [(1, "A", 9), (1, "A ", 3), (2, "B", 4)], "hotel_id int, hotel_name string, revenue int"
    )
    assert lake.load_if_absent(wh.REVENUE, batch) == 2
    assert lake.load_if_absent(wh.REVENUE, batch) == 0
    got = sorted(tuple(r) for r in lake.read(wh.REVENUE).collect())
    assert got == [(1, "A", 5), (1, "A", 5), (1, "A ", 3), (2, "B", 4)]


# Made-up crawl documents for the test: two hotels, two snapshots and decoy files.
def _document(pages):
    return {"root": {"page": pages}}


def _page(uid, hotel_id, name, price, checkin="2019-06-30", crawled="2019-06-01 12:00:00 +0000"):
    room = {"room_type_breakfast": "yes", "room_type_cancellation": "free", "room_type_name": "Double",
            "room_type_occupancy": 2, "room_type_price": price}
    record = {"uniq_id": uid, "hotel_id": hotel_id, "hotel_name": name, "review_count": None,
              "rating_count": None, "default_rank": None, "price_rank": None, "ota": "demo",
              "checkin_date": checkin, "crawled_date": crawled, "room_type": [room]}
    return {"pageurl": f"https://example.test/{uid}", "record": record}


def test_landing_run_reads_only_the_newest_snapshot(spark):
    landing = tempfile.mkdtemp(prefix="innflow-landing-")
    files = {
        "crawl_old.json": (_document([_page("u1", "1", "Alder", "100.00")]), 1_000_000),
        "crawl_new.json": (_document([_page("u2", "2", "Birch", "80.50"), _page("u3", "2", "Birch", "19.50")]), 2_000_000),
        "crawl_newer.JSON": (_document([_page("u4", "3", "Cedar", "1.00")]), 3_000_000),
        "crawl_part.json.tmp": (_document([_page("u5", "4", "Dune", "1.00")]), 4_000_000),
    }
    for name, (doc, mtime) in files.items():
        path = os.path.join(landing, name)
        with open(path, "w") as fh:
            json.dump(doc, fh, indent=2)
        os.utime(path, (mtime, mtime))
    lake = wh.Lakehouse.fresh(spark, "landing-run")
    run = wh.run_landing(lake, landing)
    assert run.snapshot.endswith("crawl_new.json")
    assert run.silver.rows_written == 2
    assert [tuple(r) for r in lake.read(wh.REVENUE).collect()] == [(2, "Birch", 100)]
    assert run.appended == {"revenue": 1, "month_quarter_demand": 1, "rooms_overview": 1}
    demand = lake.read(wh.DEMAND).select("month", "quarter", "month_quarter", "demand").collect()
    assert [tuple(r) for r in demand] == [(6, "Q2", "06_Q2", 2)]
    assert lake.read(wh.ROOMS).select("avg_days_dif").first()[0] == 29
    again = wh.run_landing(lake, landing)
    assert again.appended == {"revenue": 0, "month_quarter_demand": 0, "rooms_overview": 0}
    assert lake.read(wh.SILVER).where(F.col("hotel_id") == 2).count() == 2


def test_failed_overwrite_leaves_the_table_as_it_was(spark):
    lake = _lake(spark, "atomic")
    first = spark.createDataFrame([(1, "A", 5), (2, "B", 6)], "hotel_id int, hotel_name string, revenue int")
    lake.overwrite(wh.REVENUE, first)
    failing = spark.range(1000).select(
        F.col("id").cast("int").alias("hotel_id"),
        F.lit("X").alias("hotel_name"),
        F.when(F.col("id") == 777, F.raise_error(F.lit("made-up failure in the middle of a write")))
        .otherwise(F.col("id").cast("int"))
        .alias("revenue"),
    )
    with pytest.raises(Exception, match="made-up failure"):
        lake.overwrite(wh.REVENUE, failing, wh.RequiredCounts(1000, {"hotel_id": 0, "hotel_name": 0}))
    assert sorted(tuple(r) for r in lake.read(wh.REVENUE).collect()) == [(1, "A", 5), (2, "B", 6)]
    second = spark.createDataFrame([(3, "C", 7)], "hotel_id int, hotel_name string, revenue int")
    lake.overwrite(wh.REVENUE, second)
    lake.overwrite(wh.REVENUE, first.union(second))
    assert lake.read(wh.REVENUE).count() == 3


def test_documents_read_with_inferred_schema_give_the_same_offers(spark):
    from innflow.sources.feed import read_crawl_documents

    landing = tempfile.mkdtemp(prefix="innflow-infer-")
    doc = _document([_page("u1", "1", "Alder", "100.25"), _page("u2", "2", "Birch", "n/a")])
    with open(os.path.join(landing, "crawl.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    declared = typed_offers(read_crawl_documents(spark, landing))
    inferred = typed_offers(read_crawl_documents(spark, landing, infer_schema=True))
    assert sorted(map(tuple, declared.collect())) == sorted(map(tuple, inferred.collect()))


def test_overwrite_keeps_earlier_versions_in_place(spark):
    lake = _lake(spark, "versions")
    first = spark.createDataFrame([(1, "A", 5)], "hotel_id int, hotel_name string, revenue int")
    lake.overwrite(wh.REVENUE, first)
    first_location = lake.current_location(wh.REVENUE)
    lake.overwrite(wh.REVENUE, spark.createDataFrame([(2, "B", 6)], "hotel_id int, hotel_name string, revenue int"))
    assert lake.current_location(wh.REVENUE) != first_location
    assert [tuple(r) for r in spark.read.parquet(first_location).collect()] == [(1, "A", 5)]
    assert [tuple(r) for r in lake.read(wh.REVENUE).collect()] == [(2, "B", 6)]
