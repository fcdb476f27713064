"""Merging a crawl into silver by listing, on made-up offers."""

from __future__ import annotations

import datetime as dt

import pytest

from innflow.plans import warehouse as wh

MAY, JUNE = dt.datetime(2019, 5, 1, 10), dt.datetime(2019, 6, 1, 10)
OFFERS = "uniq_id string, hotel_id int, hotel_name string, crawled_date timestamp, room_type_price float"


def offers(spark, *rows):
    return spark.createDataFrame([(uid, 1, name, at, price) for uid, name, at, price in rows], OFFERS)


def state(lake):
    return sorted((r["uniq_id"], r["hotel_name"], r["crawled_date"], r["room_type_price"]) for r in lake.read(wh.SILVER).collect())


def test_each_listing_keeps_its_latest_crawl(spark):
    lake = wh.Lakehouse.fresh(spark, "listing-test")
    lake.create_if_absent()
    lake.append(wh.SILVER, offers(
        spark, ("only-stored", "A", MAY, 1.0), ("newer-crawl", "A", MAY, 2.0), ("late-page", "A", JUNE, 3.0),
        ("tie", "A", JUNE, 4.0), ("Tie", "A", MAY, 5.0),
    ))
    crawl = offers(
        spark, ("newer-crawl", "B", JUNE, 2.5), ("newer-crawl", "B", JUNE, 2.6), ("late-page", "A", MAY, 3.5),
        ("tie", "A", JUNE, 4.0), ("tie", "C", JUNE, 4.5), ("only-new", "A", MAY, 6.0), ("only-new", "A", JUNE, 7.0),
    )
    want = sorted([
        ("only-stored", "A", MAY, 1.0), ("newer-crawl", "B", JUNE, 2.5), ("newer-crawl", "B", JUNE, pytest.approx(2.6)),
        ("late-page", "A", JUNE, 3.0), ("tie", "A", JUNE, 4.0), ("tie", "C", JUNE, 4.5), ("Tie", "A", MAY, 5.0),
        ("only-new", "A", JUNE, 7.0),
    ], key=str)
    for _ in range(2):  # merging the same crawl again changes nothing
        wh.merge_listings(lake, crawl)
        assert sorted(state(lake), key=str) == want


def test_merge_refuses_a_missing_hotel(spark):
    lake = wh.Lakehouse.fresh(spark, "listing-refuse")
    lake.create_if_absent()
    wh.merge_listings(lake, offers(spark, ("a", "A", MAY, 1.0)))
    with pytest.raises(wh.NotNullViolation):
        wh.merge_listings(lake, offers(spark, ("a", None, JUNE, 2.0)))
    assert state(lake) == [("a", "A", MAY, 1.0)]
