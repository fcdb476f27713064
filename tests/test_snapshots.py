"""Snapshot jobs against their SQL statements, and the landing rules on made-up listings."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_as_sql

from innflow.plans import snapshots as jobs

CASES = [
    (jobs.landing_file_listing, jobs.LANDING_FILE_LISTING_SQL),
    (jobs.latest_snapshot_scan, jobs.LATEST_SNAPSHOT_SCAN_SQL),
    (jobs.pages_per_snapshot, jobs.PAGES_PER_SNAPSHOT_SQL),
    (jobs.revenue_by_snapshot, jobs.REVENUE_BY_SNAPSHOT_SQL),
    (jobs.null_profile_by_snapshot, jobs.NULL_PROFILE_BY_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_snapshot_job_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, path), path, sql)


LISTING_SCHEMA = "path string, file_name string, modified_at timestamp, size_bytes long"


def _listing(spark, rows):
    return spark.createDataFrame(
        [(f"/in/{name}", name, dt.datetime(2019, 1, day), size) for name, day, size in rows],
        LISTING_SCHEMA,
    )
