"""Shared fixtures: a local Spark session, the table folders and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "crawl_pages",
    "landing_files",
    "silver_offers",
    "gold_revenue",
    "gold_month_quarter_demand",
    "gold_rooms_overview",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("innflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="innflow-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")


def duck_rows(folder: str, sql: str, time_zone: str = "UTC") -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_as_sql(df, folder: str, sql: str, time_zone: str = "UTC") -> None:
    """The DataFrame equals the SQL result as a multiset, column names and order included."""
    cols, expected = duck_rows(folder, sql, time_zone)
    assert df.columns == cols
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    assert len(got) == len(want)
    assert got == want
