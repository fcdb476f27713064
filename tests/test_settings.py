"""Results do not depend on the session's ANSI setting or state store provider."""

from __future__ import annotations

import tempfile

import pytest
from conftest import assert_same_as_sql

from innflow.plans import cleaning, reports
from innflow.session import STREAMING_CONF
from innflow.streaming import offers as streams


@pytest.fixture
def ansi_off(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", previous)


@pytest.mark.parametrize(
    "job,sql",
    [
        (cleaning.normalize_types, cleaning.NORMALIZE_TYPES_SQL),
        (cleaning.lenient_cast_failures, cleaning.LENIENT_CAST_FAILURES_SQL),
        (reports.rooms_overview, reports.ROOMS_OVERVIEW_SQL),
        (reports.monthly_demand, reports.MONTHLY_DEMAND_SQL),
    ],
    ids=["normalize_types", "lenient_cast_failures", "rooms_overview", "monthly_demand"],
)
def test_same_results_without_ansi(ansi_off, odd, job, sql):
    assert_same_as_sql(job(ansi_off, odd), odd, sql)


def test_revenue_overflow_fails_without_ansi(ansi_off):
    from innflow.operators.reports import hotel_revenue

    offers = ansi_off.createDataFrame(
        [(1, "A", 3.0e38), (1, "A", 3.0e38)], "hotel_id int, hotel_name string, room_type_price float"
    )
    with pytest.raises(Exception, match="outside the INT range"):
        hotel_revenue(offers).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("prices", [(1.0e19, 100.0), (3.0e38, 3.0e38), (float("nan"), 100.0), (float("inf"), None)])
def test_no_price_is_left_out_of_a_revenue(spark, ansi, prices):
    from innflow.operators.reports import hotel_revenue

    offers = spark.createDataFrame(
        [(1, "A", p) for p in prices], "hotel_id int, hotel_name string, room_type_price float"
    )
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="outside the INT range"):
            hotel_revenue(offers).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_only_missing_prices_are_skipped(spark):
    from innflow.operators.reports import hotel_revenue

    offers = spark.createDataFrame(
        [(1, "A", None), (1, "A", 100.25), (1, "A", 0.25), (2, "B", None)],
        "hotel_id int, hotel_name string, room_type_price float",
    )
    got = {r["hotel_id"]: r["revenue"] for r in hotel_revenue(offers).collect()}
    assert got == {1: 101, 2: None}


def test_stream_on_rocksdb_state_store(spark, odd):
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, STREAMING_CONF[key])
    try:
        folders = streams.StreamFolders(tempfile.mkdtemp(prefix="innflow-rocksdb-"))
        got = streams.ingest(spark, odd, folders, "crawl_pages.parquet")
        assert_same_as_sql(got.select(*got.columns), odd, streams.STREAM_OFFER_INGEST_SQL)
    finally:
        spark.conf.set(key, previous)


@pytest.mark.parametrize(
    "job,sql",
    [
        (cleaning.normalize_types, cleaning.NORMALIZE_TYPES_SQL),
        (reports.rooms_overview, reports.ROOMS_OVERVIEW_SQL),
    ],
    ids=["normalize_types", "rooms_overview"],
)
def test_sql_statements_do_not_depend_on_their_session_zone(spark, odd, job, sql):
    assert_same_as_sql(job(spark, odd), odd, sql, time_zone="America/Los_Angeles")


def test_landing_listing_sql_gives_utc_wall_clock(spark, odd):
    from innflow.plans import snapshots

    assert_same_as_sql(
        snapshots.landing_file_listing(spark, odd), odd, snapshots.LANDING_FILE_LISTING_SQL,
        time_zone="Asia/Kolkata",
    )
