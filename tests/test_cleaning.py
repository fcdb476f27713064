"""Cleaning jobs against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_as_sql

from innflow.plans import cleaning as jobs

CASES = [
    (jobs.flatten_feed, jobs.FLATTEN_FEED_SQL),
    (jobs.normalize_types, jobs.NORMALIZE_TYPES_SQL),
    (jobs.null_profile, jobs.NULL_PROFILE_SQL),
    (jobs.null_status, jobs.NULL_STATUS_SQL),
    (jobs.check_not_empty, jobs.CHECK_NOT_EMPTY_SQL),
    (jobs.check_column_count, jobs.CHECK_COLUMN_COUNT_SQL),
    (jobs.lenient_cast_failures, jobs.LENIENT_CAST_FAILURES_SQL),
    (jobs.not_null_violations, jobs.NOT_NULL_VIOLATIONS_SQL),
    (jobs.drop_sparse_columns, jobs.DROP_SPARSE_COLUMNS_SQL),
    (jobs.drop_null_rows, jobs.DROP_NULL_ROWS_SQL),
    (jobs.null_row_stats, jobs.NULL_ROW_STATS_SQL),
    (jobs.duplicate_stats, jobs.DUPLICATE_STATS_SQL),
    (jobs.cleaning_losses_by_hotel, jobs.CLEANING_LOSSES_SQL),
    (jobs.duplicate_offer_summary, jobs.DUPLICATE_OFFER_SUMMARY_SQL),
    (jobs.deduplicate, jobs.DEDUPLICATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_cleaning_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, path), path, sql)


def test_column_count_checks(spark, odd):
    rows = {r["stage"]: r for r in jobs.check_column_count(spark, odd).collect()}
    assert (rows["typed"]["observed"], rows["typed"]["expected"], rows["typed"]["status"]) == (16, 16, "equal")
    after = rows["after_column_drop"]
    assert after["observed"] == after["expected"] == 12
    assert after["status"] == "equal"


def test_cleaning_losses_add_up(spark, odd):
    for r in jobs.cleaning_losses_by_hotel(spark, odd).collect():
        assert r["offers_in"] == r["null_dropped"] + r["duplicates_dropped"] + r["offers_out"]
