"""Edge cases of the reports and loads, on small made-up offers."""

from __future__ import annotations

import datetime as dt

from innflow.operators import reports as rep
from innflow.operators.loads import insert_if_absent
from innflow.plans import warehouse as wh

OFFER_SCHEMA = (
    "hotel_id int, hotel_name string, checkin_date date, crawled_date timestamp, "
    "room_type_breakfast string, room_type_cancellation string, room_type_name string, "
    "room_type_occupancy bigint, room_type_price float"
)


def _offers(spark, rows):
    return spark.createDataFrame(rows, OFFER_SCHEMA)


def _offer(hid, name, checkin, breakfast="yes", price=100.0, room="Double"):
    crawled = dt.datetime(2019, 1, 1, 12, 0)
    return (hid, name, checkin, crawled, breakfast, "free", room, 2, price)


def test_known_id_with_a_new_name(spark):
    batch = spark.createDataFrame([(1, "Alder", 5), (1, "Alder ", 6)], "hotel_id int, hotel_name string, revenue int")
    stored = spark.createDataFrame([(1, "Alder", 4)], "hotel_id int, hotel_name string, revenue int")
    by_pair = insert_if_absent(batch, stored, ["hotel_id", "hotel_name"]).collect()
    by_id = insert_if_absent(batch, stored, ["hotel_id"]).collect()
    assert [tuple(r) for r in by_pair] == [(1, "Alder ", 6)]
    assert by_id == []


def test_missing_checkin_is_its_own_month_labelled_q4_and_first(spark):
    offers = _offers(spark, [
        _offer(1, "A", None), _offer(1, "A", None), _offer(1, "A", dt.date(2019, 2, 1)),
        _offer(1, "A", dt.date(2020, 2, 9)),
    ])
    rows = [tuple(r) for r in rep.monthly_demand(offers).orderBy("month").collect()]
    assert rows == [(1, "A", 2, None, "Q4", None, 2), (1, "A", 2, 2, "Q1", "02_Q1", 0)]


def test_null_room_keys_are_left_out(spark):
    offers = _offers(spark, [
        _offer(1, "A", dt.date(2019, 2, 1)),
        _offer(1, "A", dt.date(2019, 2, 1), breakfast=None),
        _offer(1, "A", dt.date(2019, 2, 1), room=None),
    ])
    rows = rep.rooms_overview(offers).collect()
    assert len(rows) == 1 and rows[0]["bookings"] == 1


def test_first_load_into_empty_gold(spark):
    lake = wh.Lakehouse.fresh(spark, "first-load")
    lake.create_if_absent()
    offers = _offers(spark, [_offer(1, "A", dt.date(2019, 2, 1)), _offer(2, "B", dt.date(2019, 3, 1))])
    assert lake.load_if_absent(wh.REVENUE, rep.hotel_revenue(offers)) == 2
    # Guarded by the revenue table, as the historical load did, demand admits nothing.
    assert lake.load_if_absent(wh.DEMAND, rep.monthly_demand(offers), guard=wh.REVENUE) == 0
    # Guarded by itself, every hotel's months are loaded.
    assert lake.load_if_absent(wh.DEMAND, rep.monthly_demand(offers)) == 2


def test_revenue_rounds_half_away_from_zero_on_the_exact_sum(spark):
    offers = _offers(spark, [_offer(1, "A", None, price=100.25), _offer(1, "A", None, price=100.25)])
    offers = offers.union(_offers(spark, [_offer(2, "B", None, price=0.5)]))
    got = sorted(tuple(r) for r in rep.hotel_revenue(offers).collect())
    assert got == [(1, "A", 201), (2, "B", 1)]
