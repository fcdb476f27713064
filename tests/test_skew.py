"""A crawl where one hotel holds about a third of all pages, many of them exact copies.

The skewed folder is built by the test from the small tables; the jobs must
give the same results as their SQL statements over it.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import assert_same_as_sql
from pyspark.sql import functions as F

from innflow.plans import cleaning, reports, snapshots


@pytest.fixture(scope="module")
def skewed(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/crawl_pages.parquet")
    hot = pages.where(F.col("record.hotel_id") == "1000001")
    total, hot_count = pages.count(), hot.count()
    copies = max(1, (total // 2) // max(hot_count, 1))
    # Made-up copies of the hot hotel's pages, repeated in place.
    replicated = hot.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("copy")
    folder = tempfile.mkdtemp(prefix="innflow-skew-")
    pages.unionByName(replicated).write.parquet(os.path.join(folder, "crawl_pages.parquet"))
    for name in ("landing_files", "silver_offers", "gold_revenue", "gold_month_quarter_demand", "gold_rooms_overview"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(os.path.join(folder, f"{name}.parquet"))
    skewed_pages = spark.read.parquet(os.path.join(folder, "crawl_pages.parquet"))
    share = skewed_pages.where(F.col("record.hotel_id") == "1000001").count() / skewed_pages.count()
    assert share > 0.3
    return folder


CASES = [
    (cleaning.duplicate_stats, cleaning.DUPLICATE_STATS_SQL),
    (cleaning.cleaning_losses_by_hotel, cleaning.CLEANING_LOSSES_SQL),
    (cleaning.duplicate_offer_summary, cleaning.DUPLICATE_OFFER_SUMMARY_SQL),
    (cleaning.deduplicate, cleaning.DEDUPLICATE_SQL),
    (snapshots.pages_per_snapshot, snapshots.PAGES_PER_SNAPSHOT_SQL),
    (snapshots.revenue_by_snapshot, snapshots.REVENUE_BY_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_skewed_crawl_matches_sql(spark, skewed, job, sql):
    assert_same_as_sql(job(spark, skewed), skewed, sql)


def test_hot_hotel_report_matches_sql(spark, skewed):
    assert_same_as_sql(reports.monthly_demand(spark, skewed), skewed, reports.MONTHLY_DEMAND_SQL)
