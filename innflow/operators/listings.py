"""Listings crawled more than once: which of their offers are current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innflow.operators.quality import deduplicate


def latest_per_listing(offers: DataFrame) -> DataFrame:
    """The distinct offers of each listing's latest crawl.

    A listing is one exact ``uniq_id``; all offers that share its latest ``crawled_date`` stay.
    Offers without a ``uniq_id`` belong to no listing and all stay. The latest instants are
    found first, from two columns and combined map-side, so only a join moves whole offers, and
    adaptive execution can split a listing that has very many.
    """
    latest = offers.groupBy("uniq_id").agg(F.max("crawled_date").alias("__latest"))
    current = F.col("uniq_id").isNull() | F.col("crawled_date").eqNullSafe(F.col("__latest"))
    return deduplicate(offers.join(latest, "uniq_id", "left").where(current).select(*offers.columns))
