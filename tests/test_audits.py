"""Audit jobs against their SQL statements; approximate shares within their bound."""

from __future__ import annotations

import pytest
from conftest import assert_same_as_sql, duck_rows

from innflow.operators.audit import audit_database
from innflow.plans import audits as jobs

CASES = [
    (jobs.database_audit, jobs.DATABASE_AUDIT_SQL),
    (jobs.silver_database_audit, jobs.SILVER_DATABASE_AUDIT_SQL),
    (jobs.gold_database_audit, jobs.GOLD_DATABASE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_audit_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, path), path, sql)


def test_audit_skips_temporary_views_and_changes_nothing(spark, odd):
    database = jobs.attach_tables(spark, odd, jobs.GOLD_TABLES, "audit_views_check")
    spark.range(3).createOrReplaceTempView("scratch_view")
    before = {t: spark.table(f"{database}.{t}").count() for t in jobs.GOLD_TABLES}
    names = {r["table_name"] for r in audit_database(spark, database).collect()}
    assert names == set(jobs.GOLD_TABLES)
    assert {t: spark.table(f"{database}.{t}").count() for t in jobs.GOLD_TABLES} == before


def test_approx_duplicate_share_within_bound(spark, odd):
    rows = {r["table_name"]: r for r in jobs.approx_duplicate_share(spark, odd).collect()}
    for table in ("crawl_pages", "silver_offers") + jobs.GOLD_TABLES:
        _, ((exact, total),) = duck_rows(
            odd, f"SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})), count(*) FROM {table}"
        )
        row = rows[table]
        assert row["row_count"] == total
        assert abs(row["est_distinct_rows"] - exact) <= 0.03 * exact
        assert 0.0 <= row["est_duplicate_pct"] <= 100.0


def test_empty_table_gives_null_shares(spark):
    from innflow.operators.audit import audit_table

    empty = spark.createDataFrame([], "a int, b string")
    rows = audit_table(empty, "empty").collect()
    assert [(r["column_name"], r["row_count"], r["null_count"], r["null_pct"], r["duplicate_pct"]) for r in rows] == [
        ("a", 0, 0, None, None),
        ("b", 0, 0, None, None),
    ]
