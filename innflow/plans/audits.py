"""Audit jobs over stored tables: nulls and full-row duplicates, read-only.

The tables of a folder are attached to a database of their own as external
tables (no data is copied or changed), and the database is audited through
the catalog the way a scheduled audit of a live database would run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.operators.audit import approx_duplicate_share as approx_share
from innflow.operators.audit import audit_database, check_database
from innflow.schemas import DEMAND_SCHEMA, REVENUE_SCHEMA, ROOMS_SCHEMA, SILVER_TABLE_SCHEMA
from innflow.session import new_workspace
from innflow.sources.tables import read_table, table_path

CRAWL_TABLES = ("crawl_pages", "landing_files")
SILVER_TABLES = ("silver_offers",)
GOLD_TABLES = ("gold_revenue", "gold_month_quarter_demand", "gold_rooms_overview")

# Declared number of columns of the stored tables, under their names in a table folder.
DECLARED_WIDTHS = {
    "silver_offers": len(SILVER_TABLE_SCHEMA),
    "gold_revenue": len(REVENUE_SCHEMA),
    "gold_month_quarter_demand": len(DEMAND_SCHEMA),
    "gold_rooms_overview": len(ROOMS_SCHEMA),
}


def attach_tables(
    spark: SparkSession, tables_dir: str, names: Sequence[str], database: str, location: str | None = None
) -> str:
    """Register folder tables as external tables of ``database`` (created if absent).

    The database's own folder (which stays empty) is ``location``, by default a
    new folder below the shared folder.
    """
    where = location or new_workspace(spark, "audit")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")
    for name in names:
        spark.catalog.createTable(
            f"{database}.{name}", path=table_path(tables_dir, name), source="parquet"
        )
    return database


def _audit(spark: SparkSession, tables_dir: str, names: Sequence[str], role: str) -> DataFrame:
    database = f"{role}_audit_{uuid.uuid4().hex[:10]}"
    return audit_database(spark, attach_tables(spark, tables_dir, names, database))


def database_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and duplicate audit of all six stored tables, one row per table column."""
    return _audit(spark, tables_dir, CRAWL_TABLES + SILVER_TABLES + GOLD_TABLES, "all")


def silver_database_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the silver database (the cleaned offers table)."""
    return _audit(spark, tables_dir, SILVER_TABLES, "silver")


def gold_database_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the gold database (the three reporting tables)."""
    return _audit(spark, tables_dir, GOLD_TABLES, "gold")


def live_database_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, width, nulls and repeated rows of every table of the silver and the gold database."""
    parts = []
    for role, names in (("silver", SILVER_TABLES), ("gold", GOLD_TABLES)):
        database = attach_tables(spark, tables_dir, names, f"{role}_check_{uuid.uuid4().hex[:10]}")
        parts.append(check_database(spark, database, DECLARED_WIDTHS).withColumn("database", F.lit(role)))
    return parts[0].unionByName(parts[1])


def approx_duplicate_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated share of exact repeated rows per stored table, without exact distinct."""
    names = ("crawl_pages",) + SILVER_TABLES + GOLD_TABLES
    parts = [approx_share(read_table(spark, tables_dir, n), n) for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- SQL statements
#
# The audits in plain SQL (DuckDB dialect) over the stored tables registered
# under their names; the tests compare the jobs against them.

# Top-level columns of the stored tables, in stored order.
STORED_COLUMNS = {
    "crawl_pages": ("file_path", "pageurl", "record"),
    "landing_files": ("path", "file_name", "modified_at", "size_bytes"),
    "silver_offers": (
        "pageurl", "uniq_id", "hotel_id", "hotel_name", "ota", "crawled_date", "checkin_date",
        "room_type_breakfast", "room_type_cancellation", "room_type_name", "room_type_occupancy",
        "room_type_price", "review_count",
    ),
    "gold_revenue": ("hotel_id", "hotel_name", "revenue"),
    "gold_month_quarter_demand": (
        "hotel_id", "hotel_name", "bookings", "month", "quarter", "month_quarter", "demand",
    ),
    "gold_rooms_overview": (
        "hotel_id", "hotel_name", "breakfast", "cancelation", "room_name", "avg_price",
        "avg_num_persons", "bookings", "avg_days_dif",
    ),
}


def table_audit_sql(table: str) -> str:
    cols = STORED_COLUMNS[table]
    nulls = ", ".join(
        f"CAST(coalesce(sum(n) FILTER (WHERE \"{c}\" IS NULL), 0) AS BIGINT) AS \"{c}\"" for c in cols
    )
    return f"""
SELECT '{table}' AS table_name, column_name, row_count, null_count,
       CASE WHEN row_count = 0 THEN NULL ELSE CAST(null_count * 100 AS DOUBLE) / row_count END AS null_pct,
       distinct_rows, row_count - distinct_rows AS duplicate_rows,
       CASE WHEN row_count = 0 THEN NULL
            ELSE CAST((row_count - distinct_rows) * 100 AS DOUBLE) / row_count END AS duplicate_pct
FROM (UNPIVOT (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, count(*) AS distinct_rows, {nulls}
               FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL))
      ON {", ".join(f'"{c}"' for c in cols)} INTO NAME column_name VALUE null_count)
"""


def audit_sql(tables) -> str:
    return "\nUNION ALL\n".join(table_audit_sql(t) for t in tables)


DATABASE_AUDIT_SQL = audit_sql(CRAWL_TABLES + SILVER_TABLES + GOLD_TABLES)
SILVER_DATABASE_AUDIT_SQL = audit_sql(SILVER_TABLES)
GOLD_DATABASE_AUDIT_SQL = audit_sql(GOLD_TABLES)


def table_check_sql(database: str, table: str) -> str:
    cols = STORED_COLUMNS[table]
    observed, expected = len(cols), DECLARED_WIDTHS[table]
    width = "equal" if observed == expected else "above" if observed > expected else "below"
    nulls = ", ".join(f"CASE WHEN bool_or({c} IS NULL) THEN '{c}' END" for c in sorted(cols))
    return f"""
SELECT '{database}' AS database, '{table}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST({observed} AS INTEGER) AS observed_columns, CAST({expected} AS INTEGER) AS expected_columns,
       '{width}' AS width, list_filter([{nulls}], lambda x: x IS NOT NULL) AS null_columns,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)
"""


LIVE_DATABASE_CHECK_SQL = "\nUNION ALL\n".join(
    [table_check_sql("silver", t) for t in SILVER_TABLES] + [table_check_sql("gold", t) for t in GOLD_TABLES]
)
