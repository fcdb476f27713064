"""Writing jobs: the silver build and the snapshot replay against their SQL."""

from __future__ import annotations


def test_per_file_cleaning_without_broadcast_gives_the_same_rows(spark, odd):
    from pyspark.sql import functions as F

    from innflow.operators import quality as q
    from innflow.operators.offers import typed_offers

    offers = typed_offers(spark.read.parquet(f"{odd}/crawl_pages.parquet"), carry=["file_path"])
    counts = q.group_null_counts(offers, "file_path")
    profiles = spark.createDataFrame(counts.collect(), counts.schema)
    by_broadcast = q.clean_within_groups(offers, "file_path", F.broadcast(profiles), 10)
    by_shuffle = q.clean_within_groups(offers, "file_path", profiles.hint("merge"), 10)
    assert sorted(map(tuple, by_broadcast.collect()), key=str) == sorted(map(tuple, by_shuffle.collect()), key=str)
