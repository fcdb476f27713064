"""Columns that survive cleaning, tables stored as folders, exact sums and refreshed figures."""

from __future__ import annotations

import datetime as dt

from conftest import normalized
from pyspark.sql import functions as F

from innflow.__main__ import main
from innflow.functions.numeric import price_sum
from innflow.operators.quality import check_width
from innflow.plans import snapshots
from innflow.plans import warehouse as wh
from innflow.streaming import current
from innflow.streaming import offers as streams


def test_streams_read_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/crawl_pages.parquet").repartition(3).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    for job in (streams.stream_offer_ingest, current.stream_hotel_revenue, current.stream_monthly_bookings):
        assert normalized(job(spark, str(tmp_path)).collect()) == normalized(job(spark, sf001).collect())


def test_price_sums_do_not_depend_on_row_order(spark):
    prices = spark.range(200_000).select((F.rand(3) * 1e9).cast("float").alias("price"), "id")
    sums = {prices.orderBy(F.xxhash64("id", F.lit(k))).repartition(k + 2).agg(price_sum("price")).first()[0] for k in range(3)}
    assert len(sums) == 1
    assert sums.pop() > 1e13


def test_revenue_by_snapshot_rounds_half_away(spark, tmp_path):
    room = "array(named_struct('room_type_breakfast', 'b', 'room_type_cancellation', 'c', 'room_type_name', 'n', 'room_type_occupancy', 2L, 'room_type_price', price))"
    record = ", ".join(f"'{c}', cast(null as string)" for c in ("review_count", "rating_count", "default_rank", "price_rank"))
    spark.sql(
        f"SELECT 'f.json' AS file_path, price AS pageurl, named_struct('uniq_id', 'u', 'hotel_id', '1', 'hotel_name', 'Alder', {record}, "
        f"'ota', 'demo', 'checkin_date', '2019-01-02', 'crawled_date', '2019-01-01 00:00:00 +0000', 'room_type', {room}) AS record "
        "FROM VALUES ('100.25'), ('64.25') AS t(price)"
    ).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    assert [tuple(r) for r in snapshots.revenue_by_snapshot(spark, str(tmp_path)).collect()] == [("f.json", 1, "Alder", 2, 165)]


def test_refresh_changes_stale_rows_only(spark):
    lake = wh.Lakehouse.fresh(spark, "refresh-test")
    schema = "hotel_id int, hotel_name string, revenue int"
    stored = [(1, "Alder", 5), (1, "Alder", 9), (1, "alder", 5), (2, "Birch", 80), (3, "Gone", 7), (4, "Cedar", None)]
    lake.seed(wh.REVENUE, spark.createDataFrame(stored, schema))
    offers = [(1, "Alder", 100.5), (2, "Birch", 80.0), (4, "Cedar", 64.0), (5, "New", 99.0)]
    silver = spark.createDataFrame(offers, "hotel_id int, hotel_name string, room_type_price float")
    want = [(1, "Alder", 101), (1, "Alder", 101), (1, "alder", 5), (2, "Birch", 80), (3, "Gone", 7), (4, "Cedar", 64)]
    for _ in range(2):
        wh.refresh_revenue(lake, silver)
        assert sorted(map(tuple, lake.read(wh.REVENUE).collect())) == want


def test_layout_comes_from_the_catalog(spark):
    lake = wh.Lakehouse.fresh(spark, "layout-test")
    lake.seed(wh.REVENUE, spark.createDataFrame([(1, "Alder", dt.date(2019, 1, 1))], "hotel_id int, hotel_name string, revenue date"))
    lake.create_if_absent()
    found = {(r.table_name, r.column_name): r.data_type for r in lake.layout().collect()}
    assert found["revenue", "revenue"] == "date"
    assert found["bookings_silver", "room_type_occupancy"] == "bigint"


def test_audit_command_and_width_check(spark, capsys):
    lake = wh.Lakehouse.fresh(spark, "audit-test")
    lake.seed(wh.REVENUE, spark.createDataFrame([(1, "A", None), (1, "A", None)], "hotel_id int, hotel_name string, revenue int"))
    found = main(["audit", "--database", lake.databases["gold"]], spark)["findings"]
    assert {f["column_name"]: f["null_count"] for f in found} == {"hotel_id": 0, "hotel_name": 0, "revenue": 2}
    assert check_width(lake.read(wh.REVENUE), 4) == (3, 4, "below")
