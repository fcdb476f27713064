"""What the silver build moves and writes, besides its rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from innflow.operators.offers import typed_offers
from innflow.plans import quarantine
from innflow.plans import warehouse as wh
from innflow.session import shared_dir
from innflow.sources.tables import read_table


def _written(spark, purpose):
    folder = shared_dir(spark).removeprefix("file:")
    return {name for name in os.listdir(folder) if name.startswith(f"innflow-{purpose}")}


def test_typed_offers_are_not_written_besides_the_table(spark, sf001):
    before = _written(spark, "typed-offers")
    lake = wh.Lakehouse.fresh(spark, "unstored")
    wh.build_silver(lake, typed_offers(read_table(spark, sf001, "crawl_pages")), audit=False)
    assert lake.read(wh.SILVER).count() > 0
    assert _written(spark, "typed-offers") == before


def test_offers_of_a_page_stay_together(spark, sf001, monkeypatch):
    monkeypatch.setattr(wh, "OFFERS_PER_TASK", 100)
    lake = wh.Lakehouse.fresh(spark, "together")
    wh.build_silver(lake, typed_offers(read_table(spark, sf001, "crawl_pages")), audit=False)
    offers = lake.read(wh.SILVER).withColumn("file", F.col("_metadata.file_path"))
    assert offers.select("file").distinct().count() > 5
    pages = offers.groupBy(*[c for c in wh.PAGE_COLUMNS if c in offers.columns]).agg(F.count_distinct("file").alias("files"))
    assert pages.where("files > 1").count() == 0


def test_what_offers_share_is_typed_before_they_are_unnested(spark, sf001):
    plan = typed_offers(read_table(spark, sf001, "crawl_pages"))._jdf.queryExecution().optimizedPlan().toString()
    unnested, below = plan.split("Generate explode")
    assert "gettimestamp" not in unnested.lower() and "gettimestamp" in below.lower()


def test_tables_without_required_columns_are_not_counted(spark, sf001, monkeypatch):
    def refuse(*_):
        raise AssertionError("rows were counted")

    monkeypatch.setattr(wh, "count_required", refuse)
    lake = wh.Lakehouse.fresh(spark, "uncounted")
    quarantine.fill_quarantine(lake, read_table(spark, sf001, "crawl_pages"))
    assert lake.read(quarantine.QUARANTINE).count() > 0
