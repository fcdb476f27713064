"""Streams: final results against batch SQL, restarts, and copies far apart."""

from __future__ import annotations

import tempfile

from conftest import assert_same_as_sql, normalized
from pyspark.sql import functions as F

from innflow.streaming import current
from innflow.streaming import offers as streams

KEYS = ["hotel_id", "hotel_name"]


def test_ingest_matches_sql(spark, odd):
    assert_same_as_sql(streams.stream_offer_ingest(spark, odd), odd, streams.STREAM_OFFER_INGEST_SQL)


def test_revenue_matches_sql(spark, sf01):
    assert_same_as_sql(current.stream_hotel_revenue(spark, sf01), sf01, streams.STREAM_HOTEL_REVENUE_SQL)


def test_monthly_bookings_match_sql(spark, odd):
    assert_same_as_sql(
        current.stream_monthly_bookings(spark, odd), odd, streams.STREAM_MONTHLY_BOOKINGS_SQL
    )


def test_restart_and_late_copies_add_nothing(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/crawl_pages.parquet")
    source = tempfile.mkdtemp(prefix="innflow-stream-src-")
    folders = streams.StreamFolders(tempfile.mkdtemp(prefix="innflow-stream-out-"))
    # First arrival: half of the pages.
    first, second = pages.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{source}/batch=1")
    streams.ingest(spark, source, folders)
    revenue_1 = streams.maintain_report(spark, folders, "revenue", streams.running_revenue, KEYS)
    n1 = revenue_1.count()
    # Restart with nothing new: nothing is added.
    assert streams.ingest(spark, source, folders).count() == spark.read.parquet(folders.offers).count()
    # Second arrival: the other half plus copies of every page seen before.
    second.unionByName(first).write.parquet(f"{source}/batch=2")
    got = streams.ingest(spark, source, folders)
    want = streams.distinct_offers(pages)
    assert normalized(got.collect()) == normalized(want.collect())
    revenue = streams.maintain_report(spark, folders, "revenue", streams.running_revenue, KEYS)
    batch = streams.running_revenue(want)
    assert normalized(revenue.collect()) == normalized(batch.collect())
    assert revenue.count() >= n1
    assert got.groupBy(*got.columns).count().where(F.col("count") > 1).count() == 0


def test_document_stream_matches_a_batch_read(spark):
    import json
    import os

    from innflow.sources.feed import read_crawl_documents

    landing = tempfile.mkdtemp(prefix="innflow-doc-stream-")
    # Made-up crawl documents: two complete files, one partial upload that must be ignored.
    def page(uid, price):
        room = {"room_type_breakfast": "yes", "room_type_cancellation": "free", "room_type_name": "Double",
                "room_type_occupancy": 2, "room_type_price": price}
        record = {"uniq_id": uid, "hotel_id": "7", "hotel_name": "Alder", "review_count": None,
                  "rating_count": None, "default_rank": None, "price_rank": None, "ota": "demo",
                  "checkin_date": "2019-06-30", "crawled_date": "2019-06-01 12:00:00 +0000",
                  "room_type": [room, room]}
        return {"pageurl": f"https://example.test/{uid}", "record": record}

    for name, pages in [("a.json", [page("u1", "100.00")]), ("b.json", [page("u2", "80.50"), page("u1", "100.00")]),
                        ("c.json.tmp", [page("u9", "1.00")])]:
        with open(os.path.join(landing, name), "w") as fh:
            json.dump({"root": {"page": pages}}, fh, indent=2)
    folders = streams.StreamFolders(tempfile.mkdtemp(prefix="innflow-doc-out-"))
    got = streams.ingest(spark, landing, folders, "*.json", max_files_per_trigger=1, documents=True)
    want = streams.distinct_offers(read_crawl_documents(spark, [os.path.join(landing, "a.json"), os.path.join(landing, "b.json")]))
    assert normalized(got.collect()) == normalized(want.collect())
    assert got.count() == 2


def test_hot_offer_copies_across_many_files_are_kept_once(spark, sf001, capsys):
    pages = spark.read.parquet(f"{sf001}/crawl_pages.parquet")
    hot = pages.where(F.col("record.hotel_id") == "1000001").limit(3)
    source = tempfile.mkdtemp(prefix="innflow-hot-src-")
    # Made-up arrivals: the same three pages copied into every one of six files.
    for i in range(6):
        part = pages.sample(fraction=0.2, seed=i).unionByName(
            hot.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("copy")
        )
        part.repartition(3).write.parquet(f"{source}/arrival={i}")
    everything = spark.read.parquet(source).drop("arrival")
    want = normalized(streams.distinct_offers(everything, salt_buckets=0).collect())
    for buckets in (0, 8):
        folders = streams.StreamFolders(tempfile.mkdtemp(prefix="innflow-hot-out-"))
        start = streams.start_append(
            streams.distinct_offers(streams.page_stream(spark, source, max_files_per_trigger=4), buckets),
            folders.offers,
            folders.checkpoint("offers"),
        )
        start.awaitTermination()
        got = spark.read.parquet(folders.offers)
        assert normalized(got.collect()) == want
        capsys.readouterr()
        start.explain()
        steps = capsys.readouterr().out.count("StreamingDeduplicate")
        assert steps == (2 if buckets > 1 else 1)


def test_change_log_reads_as_the_latest_row_per_key(spark):
    path = tempfile.mkdtemp(prefix="innflow-log-") + "/log"
    rows = [
        (1, "A", 10, 0), (2, "B", 5, 0),
        (1, "A", 12, 1), (1, "A", 12, 1),  # batch 1 appended twice, as after a replay
        (2, "B", 7, 2),
    ]
    spark.createDataFrame(rows, "hotel_id int, hotel_name string, revenue int, batch_id bigint").write.parquet(path)
    got = sorted(tuple(r) for r in streams.latest_rows(spark, path, KEYS).collect())
    assert got == [(1, "A", 12), (2, "B", 7)]


def test_offer_state_is_kept_on_disk_and_leaves_the_session_settings_alone(spark, sf001):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    spark.conf.unset(provider)
    try:
        folders = streams.StreamFolders(tempfile.mkdtemp(prefix="innflow-state-"))
        streams.ingest(spark, streams.table_glob(sf001), folders)
        assert spark.conf.get(provider, None) is None
        with open(f"{folders.checkpoint('offers')}/offsets/0") as log:
            assert "RocksDBStateStoreProvider" in log.read()
    finally:
        if before is not None:
            spark.conf.set(provider, before)


def test_offers_are_looked_up_in_one_state(spark, sf001):
    folders = streams.StreamFolders(tempfile.mkdtemp(prefix="innflow-one-state-"))
    streams.ingest(spark, streams.table_glob(sf001), folders)
    operators = spark.read.format("state-metadata").load(folders.checkpoint("offers"))
    assert [row.operatorName for row in operators.select("operatorId", "operatorName").distinct().collect()] == ["dedupe"]
