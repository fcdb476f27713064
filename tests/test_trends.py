"""Price and timing views: exact ones against SQL, quartiles against exact ranks."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_as_sql, duck_rows

from innflow.operators import reports as rep
from innflow.plans import trends


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_checkin_before_crawl_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(trends.checkin_before_crawl(spark, path), path, trends.CHECKIN_BEFORE_CRAWL_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_listing_price_changes_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(trends.listing_price_changes(spark, path), path, trends.LISTING_PRICE_CHANGES_SQL)


def test_price_quartiles_are_within_rank_error(spark, sf01):
    got = {(r["hotel_id"], r["hotel_name"]): r for r in trends.hotel_price_quantiles(spark, sf01).collect()}
    _, prices = duck_rows(
        sf01,
        "SELECT hotel_id, hotel_name, list_sort(list(room_type_price)) FROM silver_offers "
        "WHERE hotel_id IS NOT NULL AND hotel_name IS NOT NULL AND room_type_price IS NOT NULL GROUP BY ALL",
    )
    assert len(got) == len(prices)
    for hotel_id, name, values in prices:
        row = got[(hotel_id, name)]
        n = len(values)
        assert row["offers"] == n
        assert row["min_price"] == pytest.approx(values[0]) and row["max_price"] == pytest.approx(values[-1])
        for q, col in ((0.25, "p25_price"), (0.5, "median_price"), (0.75, "p75_price")):
            # The estimate must sit at a rank within 1/accuracy of the target rank (plus one step).
            lo = sum(v < row[col] for v in values)
            hi = sum(v <= row[col] for v in values)
            target = q * n
            slack = n / 10000 + 1
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_hotel_name_history_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(trends.hotel_name_history(spark, path), path, trends.HOTEL_NAME_HISTORY_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_site_prices_and_calendar_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(trends.ota_price_comparison(spark, path), path, trends.OTA_PRICE_COMPARISON_SQL)
    assert_same_as_sql(trends.demand_calendar(spark, path), path, trends.DEMAND_CALENDAR_SQL)


def test_calendar_shows_empty_months(spark):
    days = [dt.date(2019, 11, 30), dt.date(2019, 11, 1), dt.date(2020, 2, 29), dt.date(2020, 3, 1)]
    offers = spark.createDataFrame([(1, "A", d) for d in days] + [(2, "B", None)], "hotel_id int, hotel_name string, checkin_date date")
    got = [tuple(r)[2:] for r in rep.demand_calendar(offers).orderBy("month").collect()]
    assert got == [
        ("2019-11", "Q4", 2, 2), ("2019-12", "Q4", 0, -2), ("2020-01", "Q1", 0, 0), ("2020-02", "Q1", 1, 1), ("2020-03", "Q1", 1, 0),
    ]


def test_best_price_of_made_up_sites(spark):
    offers = spark.createDataFrame(
        [(1, "A", "yes", "free", "Twin", dt.date(2019, 5, 1), ota, price)
         for ota, price in [("x", 90.0), ("x", 80.0), ("y", 85.0), ("z", float("nan"))]],
        "hotel_id int, hotel_name string, room_type_breakfast string, room_type_cancellation string, "
        "room_type_name string, checkin_date date, ota string, room_type_price float",
    )
    got = {r["ota"]: (r["lowest_price"], r["best_price"], r["ota_count"]) for r in rep.site_prices(offers).collect()}
    assert got == {"x": (80.0, 80.0, 2), "y": (85.0, 80.0, 2)}
