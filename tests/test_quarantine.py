"""Quarantined offers and their mending: against SQL, and on a few made-up pages."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_as_sql
from pyspark.sql import types as T

from innflow.operators.offers import typed_offers
from innflow.plans import cleaning, quarantine
from innflow.plans import warehouse as wh
from innflow.schemas import PAGE_SCHEMA

SCHEMA = T.StructType([T.StructField("file_path", T.StringType())] + PAGE_SCHEMA.fields)


def page(uid, checkin, crawled, price, name="Alder", rooms=1):
    record = (uid, "1", name, None, None, None, None, "demo", checkin, crawled, [("yes", "free", "Double", 2, price)] * rooms)
    return ("/landing/a.json", f"https://example.test/{uid}", record)


GOOD = [page(f"g{i}", "2019-06-01", "2019-05-01 10:00:00 +0000", "100.00") for i in range(60)]
DIRTY = [
    page("slash", "7/6/2019", "2019-05-01 10:00:00 +0000", "100.00", rooms=2),
    page("iso", "2019-6-7", " 2019-05-01T10:00:00+02:00", "1,250.50"),
    page("zulu", "2019-06-07", "2019-05-01T10:00:00Z", "80"),
    page("impossible", "31/2/2019", "2019-05-01 10:00:00 +0000", "80"),
    page("unnamed", "31/12/2019", "2019-05-01 10:00:00 +0000", "80", name=None),
    page("commas", "2019-06-07", "2019-05-01 10:00:00 +0000", "12,50"),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(quarantine.offer_quarantine, quarantine.OFFER_QUARANTINE_SQL), (quarantine.quarantine_mend, quarantine.QUARANTINE_MEND_SQL)],
    ids=["offer_quarantine", "quarantine_mend"],
)
def test_jobs_match_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, path), path, sql)


def test_quarantine_and_kept_offers_add_up(spark, odd):
    rows = quarantine.offer_quarantine(spark, odd).count() + cleaning.drop_null_rows(spark, odd).count()
    assert rows == cleaning.normalize_types(spark, odd).count()


def test_mending_made_up_offers(spark):
    pages = spark.createDataFrame(GOOD + DIRTY, SCHEMA)
    lake = wh.Lakehouse.fresh(spark, "mend-test")
    lake.create_if_absent()
    wh.build_silver(lake, typed_offers(pages), audit=False)
    before = lake.read(wh.SILVER).count()
    quarantine.fill_quarantine(lake, pages)
    reasons = {r["uniq_id"]: (r["missing"], r["unparseable"]) for r in lake.read(quarantine.QUARANTINE).collect()}
    assert reasons == {
        "slash": ([], ["checkin_date"]),
        "iso": ([], ["checkin_date", "crawled_date", "room_type_price"]),
        "zulu": ([], ["crawled_date"]),
        "impossible": ([], ["checkin_date"]),
        "unnamed": (["hotel_name"], ["checkin_date"]),
        "commas": ([], ["room_type_price"]),
    }
    added = {r["uniq_id"]: (r["checkin_date"], r["crawled_date"], r["room_type_price"]) for r in quarantine.mend_quarantine(lake).collect()}
    assert added == {
        "slash": (dt.date(2019, 6, 7), dt.datetime(2019, 5, 1, 10), 100.0),
        "iso": (dt.date(2019, 6, 7), dt.datetime(2019, 5, 1, 8), 1250.5),
        "zulu": (dt.date(2019, 6, 7), dt.datetime(2019, 5, 1, 10), 80.0),
    }
    assert lake.read(wh.SILVER).count() == before + 3
    left = lake.read(quarantine.QUARANTINE)
    assert {(r["uniq_id"], r["checkin_date"]) for r in left.collect()} == {
        ("impossible", "31/2/2019"), ("unnamed", "31/12/2019"), ("commas", "2019-06-07"),
    }
    quarantine.fill_quarantine(lake, pages)
    assert quarantine.mend_quarantine(lake).count() == 0
    assert lake.read(wh.SILVER).count() == before + 3
