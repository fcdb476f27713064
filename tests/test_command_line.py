"""The command line drives the same jobs."""

from __future__ import annotations

import tempfile

from innflow.__main__ import main


def test_job_writes_its_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="innflow-cli-") + "/revenue"
    main(["job", "hotel_revenue", "--tables", sf001, "--out", out], spark)
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/silver_offers.parquet").select(
        "hotel_id", "hotel_name").distinct().count()


def test_replay_into_a_warehouse(spark, sf001):
    warehouse = tempfile.mkdtemp(prefix="innflow-cli-wh-")
    summary = main(["replay", "--tables", sf001, "--warehouse", warehouse], spark)
    assert summary["revenue_rows"] > 0
