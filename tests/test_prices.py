"""Expected prices: against a plain computation, close to real prices, and blind to a listing's own."""

from __future__ import annotations

import math

import pytest
from conftest import normalized
from pyspark.sql import functions as F

from innflow.operators import prices
from innflow.plans import trends
from innflow.sources.tables import read_table

OFFERS = "uniq_id string, hotel_id int, room_type_name string, room_type_price float"


def plain(rows, of):
    """The expected price of one offer, from a look at all offers of other listings."""
    uid, hotel, room, _ = of
    others = [(h, r.strip().lower(), math.log(p)) for u, h, r, p in rows if u != uid and p is not None and 0 < p < math.inf]
    if not others:
        return None
    room = room.strip().lower()
    usual = sum(x for *_, x in others) / len(others)

    def mean(chosen, prior):
        return (sum(chosen) + prices.PRIOR * prior) / (len(chosen) + prices.PRIOR)

    in_hotel = mean([x for h, _, x in others if h == hotel], usual)
    of_room = mean([x for _, r, x in others if r == room], usual)
    return math.exp(mean([x for h, r, x in others if (h, r) == (hotel, room)], in_hotel + of_room - usual))


# Made-up offers: unusable prices, a hotel and a room that no other listing has, equal rows, no hotel id.
ROWS = [
    ("a", 1, "Twin", 100.0), ("a", 1, "Suite", 300.0), ("b", 1, "twin ", 110.0), ("b", 1, "twin ", 110.0), ("c", 2, "Twin", 50.0),
    ("c", 2, "Suite", float("nan")), ("d", 3, "Attic", 0.0), ("e", None, "Suite", 200.0), ("f", None, "Suite", None), ("g", 1, "Twin", float("inf")),
]


def test_matches_a_plain_computation(spark):
    got = prices.with_expected_price(spark.createDataFrame(ROWS, OFFERS)).collect()
    assert len(got) == len(ROWS)
    for row in got:
        assert row["expected_price"] == pytest.approx(plain(ROWS, tuple(row)[:4]), rel=1e-5)


def test_nothing_to_learn_from(spark):
    lone = spark.createDataFrame([("a", 1, "Twin", 100.0), ("a", 1, "Twin", 90.0), ("b", 1, "Twin", -1.0)], OFFERS)
    got = {(r["uniq_id"], r["expected_price"] is None) for r in prices.with_expected_price(lone).collect()}
    assert got == {("a", True), ("b", False)}
    assert prices.with_expected_price(lone.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_half_of_the_offers_are_within_15_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = trends.offer_fair_price(spark, path)
    stored = read_table(spark, path, "silver_offers").select(got.columns[:-1])
    rows = got.collect()
    assert normalized(tuple(r)[:-1] for r in rows) == normalized(map(tuple, stored.collect()))
    assert all(0 < r["expected_price"] < math.inf for r in rows)
    if folder == "sf01":
        assert sum(abs(r["expected_price"] - r["room_type_price"]) <= 0.15 * r["room_type_price"] for r in rows) >= len(rows) / 2


def test_a_listing_does_not_see_its_own_prices(spark, sf001):
    offers = read_table(spark, sf001, "silver_offers")
    uid = offers.groupBy("uniq_id").count().orderBy(F.desc("count"), "uniq_id").first()["uniq_id"]
    changed = offers.withColumn("room_type_price", F.when(F.col("uniq_id") == uid, F.lit(7.77)).otherwise(F.col("room_type_price")).cast("float"))

    def expected(rows):
        own = prices.with_expected_price(rows).where(F.col("uniq_id") == uid)
        return sorted(r["expected_price"] for r in own.collect())

    assert expected(offers) == expected(changed)
