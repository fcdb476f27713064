"""Reports read from a stream's state: against batch SQL, and over restarts in any order of arrival."""

from __future__ import annotations

import tempfile

import pytest
from conftest import assert_same_as_sql, duck_rows, normalized
from pyspark.sql import Window
from pyspark.sql import functions as F

from innflow.streaming import current
from innflow.streaming import offers as streams


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_current_revenue_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(current.stream_current_revenue(spark, path), path, current.STREAM_CURRENT_REVENUE_SQL)


def test_restarts_and_late_pages_change_nothing(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/crawl_pages.parquet")
    source = tempfile.mkdtemp(prefix="innflow-current-src-")
    folders = streams.StreamFolders(tempfile.mkdtemp(prefix="innflow-current-out-"))
    # Made-up arrivals: the newest third of the pages first, the oldest last, and copies of all in the end.
    age = F.ntile(3).over(Window.orderBy(F.col("record.crawled_date").desc()))
    dealt = pages.withColumn("age", age)
    for arrival in (1, 2, 3, 4):
        part = (dealt if arrival == 4 else dealt.where(F.col("age") == arrival)).drop("age")
        part.write.parquet(f"{source}/arrival={arrival}")
        streams.ingest(spark, source, folders)
        sums = current.keep_sums(spark, folders, "listing_sums", current.LISTING_KEYS)
    got = current.current_revenue(sums)
    _, want = duck_rows(sf001, current.STREAM_CURRENT_REVENUE_SQL)
    assert normalized(got.collect()) == normalized(want)


def sums_of(spark, *rows):
    offers = spark.createDataFrame(rows, "uniq_id string, crawled_date int, hotel_id int, hotel_name string, room_type_price float")
    return current.offer_sums(offers, current.LISTING_KEYS)


def test_a_newer_crawl_replaces_the_older_one(spark):
    # Made-up listings: one moves to another hotel, one differs by case only, one has two offers at its latest time.
    sums = sums_of(
        spark, ("a", 1, 1, "Old", 100.0), ("a", 2, 2, "New", 90.5), ("A", 1, 2, "New", 10.0),
        ("b", 5, 2, "New ", 1.0), ("b", 5, 2, "New ", 2.5), ("b", 4, 2, "New ", 70.0),
    )
    assert sorted(map(tuple, current.current_revenue(sums).collect())) == [(2, "New", 2, 101), (2, "New ", 2, 4)]


@pytest.mark.parametrize("price", [3.0e9, 1e19, float("inf"), float("nan")])
def test_revenue_out_of_range_fails(spark, price):
    with pytest.raises(Exception, match="outside the INT range"):
        current.current_revenue(sums_of(spark, ("a", 1, 1, "A", price), ("b", 1, 1, "A", 1.0))).collect()


def test_no_pages_give_no_rows(spark, sf001):
    tables = tempfile.mkdtemp(prefix="innflow-current-empty-")
    spark.read.parquet(f"{sf001}/crawl_pages.parquet").limit(0).write.parquet(f"{tables}/crawl_pages.parquet")
    assert current.stream_current_revenue(spark, tables).collect() == []


def test_report_state_is_kept_on_disk(spark, sf001):
    folders = current._ingested(spark, sf001, "test-disk")
    current.keep_sums(spark, folders, "listing_sums", current.LISTING_KEYS)
    progress = spark.read.text(f"{folders.checkpoint('listing_sums')}/offsets/0").collect()
    assert any("RocksDBStateStoreProvider" in row["value"] for row in progress)
