"""A small made-up crawl with exact expected silver and report rows.

Eight pages: a room listed twice, an unreadable price, a missing breakfast,
an empty room list, a '-0200' crawl offset, a '+0300' offset across midnight,
a second name for one hotel id, and years pooled into one month.
"""

from __future__ import annotations

import datetime as dt

import pytest

from innflow.operators import reports as rep
from innflow.operators.offers import typed_offers
from innflow.operators.quality import plan_cleaning
from innflow.plans import warehouse as wh
from innflow.schemas import PAGE_SCHEMA
from pyspark.sql import types as T


def _page(uid, hid, name, checkin, crawled, rooms, sparse):
    record = (uid, hid, name, sparse, sparse, sparse, sparse, "demo", checkin, crawled, rooms)
    return ("/landing/golden.json", f"https://example.test/{uid}", record)


def _room(name, price, occupancy, breakfast, cancellation):
    return (breakfast, cancellation, name, occupancy, price)


PAGES = [
    _page("u1", "1", "Alder", "2019-01-15", "2019-01-10 08:00:00 +0000",
          [_room("Double", "100.25", 2, "yes", "free"), _room("Double", "100.25", 2, "yes", "free"),
           _room("Suite", "200.25", 3, "yes", "none")], None),
    _page("u2", "1", "Alder", "2019-03-31", "2019-03-20 23:30:00 -0200",
          [_room("Double", "121.00", 3, "yes", "free")], "5"),
    _page("u3", "1", "Alder", "2020-01-05", "2020-01-01 00:00:00 +0000",
          [_room("Suite", "n/a", 3, "yes", "none"), _room("Single", "51.00", 1, "no", "none")], "5"),
    _page("u4", "2", "Birch", "2019-06-30", "2019-06-01 12:00:00 +0000",
          [_room("Double", "80.00", 2, "no", "free"), _room("Double", "81.00", 2, "no", "free"),
           _room("Twin", "70.00", 2, None, "free")], "5"),
    _page("u5", "2", "Birch", "2019-09-01", "2019-09-03 09:00:00 +0000",
          [_room("Twin", "60.00", 2, "no", "free")], "5"),
    _page("u6", "2", "Birch Annex", "2019-09-15", "2019-09-11 01:00:00 +0300",
          [_room("Twin", "65.00", 2, "no", "free")], "5"),
    _page("u7", "3", "Cedar", "2019-10-01", "2019-09-30 10:00:00 +0000",
          [_room("Single", "40.50", 1, "no", "none")], "5"),
    _page("u8", "4", "Dune", "2019-12-01", "2019-11-01 10:00:00 +0000", [], "5"),
]

SCHEMA = T.StructType([T.StructField("file_path", T.StringType())] + PAGE_SCHEMA.fields)


@pytest.fixture(scope="module")
def silver(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    lake = wh.Lakehouse.fresh(spark, "golden")
    lake.create_if_absent()
    run = wh.build_silver(lake, typed_offers(pages))
    return run, lake.read(wh.SILVER)


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_cleaning_figures(spark, silver):
    run, table = silver
    assert run.rows_in == 12
    assert sorted(run.above) == ["default_rank", "price_rank", "rating_count", "review_count"]
    assert sorted(run.below) == ["room_type_breakfast", "room_type_price"]
    assert run.rows_after_null_drop == 10
    assert run.rows_written == 9
    assert table.count() == 9
    assert set(run.nulls_after.values()) == {0}
    assert [c[3] for c in run.checks] == ["valid", "equal", "equal"]


def test_crawl_time_is_stored_as_utc(spark, silver):
    _, table = silver
    got = {r["uniq_id"]: r["crawled_date"] for r in table.select("uniq_id", "crawled_date").collect()}
    assert got["u2"] == dt.datetime(2019, 3, 21, 1, 30)
    assert got["u6"] == dt.datetime(2019, 9, 10, 22, 0)


def test_revenue(spark, silver):
    _, table = silver
    assert rows(rep.hotel_revenue(table), ["hotel_id", "hotel_name"]) == [
        (1, "Alder", 473), (2, "Birch", 221), (2, "Birch Annex", 65), (3, "Cedar", 41),
    ]


def test_monthly_demand(spark, silver):
    _, table = silver
    assert rows(rep.monthly_demand(table), ["hotel_id", "month", "hotel_name"]) == [
        (1, "Alder", 3, 1, "Q1", "01_Q1", 3),
        (1, "Alder", 1, 3, "Q1", "03_Q1", -2),
        (2, "Birch", 2, 6, "Q2", "06_Q2", 2),
        (2, "Birch", 1, 9, "Q3", "09_Q3", -1),
        (2, "Birch Annex", 1, 9, "Q3", "09_Q3", 0),
        (3, "Cedar", 1, 10, "Q4", "10_Q4", 1),
    ]


def test_rooms_overview(spark, silver):
    _, table = silver
    assert rows(rep.rooms_overview(table), ["hotel_id", "hotel_name", "breakfast", "cancelation", "room_name"]) == [
        (1, "Alder", "no", "none", "Single", 51, 1, 1, 4),
        (1, "Alder", "yes", "free", "Double", 111, 3, 2, 8),
        (1, "Alder", "yes", "none", "Suite", 200, 3, 1, 5),
        (2, "Birch", "no", "free", "Double", 81, 2, 2, 29),
        (2, "Birch", "no", "free", "Twin", 60, 2, 1, -2),
        (2, "Birch Annex", "no", "free", "Twin", 65, 2, 1, 5),
        (3, "Cedar", "no", "none", "Single", 41, 1, 1, 1),
    ]


def test_ranking_breaks_ties_by_id_then_name(spark):
    offers = spark.createDataFrame(
        [(2, "b", 10.0), (1, "z", 10.0), (1, "a", 10.0), (3, "c", 30.0)],
        "hotel_id int, hotel_name string, room_type_price float",
    )
    assert rows(rep.revenue_ranking(offers), ["position"]) == [
        (3, "c", 30, 1), (1, "a", 10, 2), (1, "z", 10, 3), (2, "b", 10, 4),
    ]


def test_null_threshold_is_exact(spark):
    # 7 nulls in 100 rows is not above 7 percent; 1 in 10 is not above 10 percent.
    df = spark.createDataFrame([(None if i < 7 else i, None if i < 1 else i) for i in range(100)], "a int, b int")
    report = plan_cleaning(df, threshold=7).report
    assert report.above == [] and report.below == ["a", "b"]
    small = spark.createDataFrame([(None if i < 1 else i,) for i in range(10)], "a int")
    assert plan_cleaning(small, threshold=10).report.below == ["a"]


def test_empty_input_reports_invalid_without_failing(spark):
    from innflow.operators.quality import check_not_empty, duplicate_stats, null_profile, null_row_stats

    empty = spark.createDataFrame([], "a int, b double")
    assert check_not_empty(empty).first()["status"] == "invalid"
    assert {r["bucket"] for r in null_profile(empty, 10).collect()} == {"none"}
    assert null_row_stats(empty, ["a"]).first()["pct_removed"] is None
    assert duplicate_stats(empty).first()["pct_removed"] is None


def test_nan_is_not_null_but_is_dropped_from_listed_columns(spark):
    from innflow.operators.quality import drop_null_rows, null_profile

    df = spark.createDataFrame([(1.0, float("nan")), (float("nan"), 2.0), (None, 3.0)], "a double, b double")
    counts = {r["column_name"]: r["null_count"] for r in null_profile(df, 50).collect()}
    assert counts == {"a": 1, "b": 0}
    assert drop_null_rows(df, ["a"]).count() == 1


def test_silver_run_reports(spark, silver):
    run, _ = silver
    assert run.row_drop_stats() == {"rows_before": 12, "rows_after": 10, "rows_removed": 2, "pct_removed": 100 * 2 / 12}
    assert run.duplicate_stats()["duplicates_removed"] == 1
    assert run.duplicate_stats()["has_duplicates"] is True
    assert {r[4] for r in run.null_report_after()} == {"none"}
