"""Offers that the silver cleaning drops for nulls: kept aside, mended and loaded after all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innflow.operators.offers import typed_offers
from innflow.operators.quality import collect_null_report, rows_not_in
from innflow.operators.quarantine import unusable_offers, with_mended_types
from innflow.plans import warehouse as wh
from innflow.plans.cleaning import SILVER_NULL_THRESHOLD, flat_offers_sql, null_counts_sql, typed_expr_sql, typed_offers_sql
from innflow.plans.runs import SILVER_OFFERS_BUILD_SQL, build_stored_silver, kept_columns
from innflow.schemas import OFFER_COLUMNS, SILVER_COLUMNS
from innflow.sources.tables import read_table

QUARANTINE = wh.TableSpec(
    "ops",
    "offer_quarantine",
    T.StructType(
        [T.StructField("file_path", T.StringType())]
        + [T.StructField(c, T.LongType() if c == "room_type_occupancy" else T.StringType()) for c in OFFER_COLUMNS]
        + [T.StructField(c, T.ArrayType(T.StringType())) for c in ("missing", "unparseable")]
    ),
    required=(),
)


def fill_quarantine(
    lake: wh.Lakehouse, pages: DataFrame, threshold: float = SILVER_NULL_THRESHOLD, checked: Sequence[str] | None = None
) -> None:
    """Overwrite the quarantine with the raw offers of ``pages`` that the silver cleaning drops for nulls.

    ``checked`` names the columns with few nulls, if a silver build of these pages has found them already.
    """
    if checked is None:
        checked = collect_null_report(typed_offers(pages), threshold).below
    lake.overwrite(QUARANTINE, unusable_offers(pages, checked))


def mend_quarantine(lake: wh.Lakehouse) -> DataFrame:
    """Add quarantined offers that can be mended to the silver table; the others stay. Returns the added rows.

    Offers that silver already holds are not added again. Silver is extended before the quarantine
    shrinks, so a run that stopped in between can simply be repeated.
    """
    judged = with_mended_types(lake.read(QUARANTINE))
    silver = lake.read(wh.SILVER)
    columns = [c for c in silver.columns if c in judged.columns]
    mended = judged.where("mended").select(*columns)
    added = wh.stored(rows_not_in(mended, silver.select(*columns)), "mended-offers")
    lake.append(wh.SILVER, added)
    # Typing replaces the raw values, so the offers that stay are told apart before it.
    raw = lake.read(QUARANTINE)
    left = with_mended_types(raw.withColumn("__raw", F.struct(*raw.columns))).where(~F.col("mended"))
    lake.overwrite(QUARANTINE, left.select("__raw.*"))
    return added


def offer_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw offers that the silver cleaning drops for nulls, each with its reasons."""
    lake = wh.Lakehouse.fresh(spark, "quarantine")
    fill_quarantine(lake, read_table(spark, tables_dir, "crawl_pages"))
    return lake.read(QUARANTINE)


def quarantine_mend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver and the quarantine from the crawl; return the offers that mending adds to silver."""
    lake = wh.Lakehouse.fresh(spark, "mend")
    pages = read_table(spark, tables_dir, "crawl_pages")
    run = build_stored_silver(lake, pages)
    fill_quarantine(lake, pages, checked=run.below)
    return mend_quarantine(lake).select(*kept_columns(run))


# ---------------------------------------------------------------- SQL statements
#
# The same results in plain SQL (DuckDB dialect) over a table named crawl_pages; the tests
# compare the jobs against them.

_RAW = ", ".join(OFFER_COLUMNS)
_CHECKED = {c: f"p.n_{c} > 0 AND p.n_{c} * 100 <= 10 * p.n" for c in sorted(OFFER_COLUMNS)}
_MISSING = ", ".join(f"CASE WHEN {on} AND {c} IS NULL THEN '{c}' END" for c, on in _CHECKED.items())
_UNPARSEABLE = ", ".join(
    f"CASE WHEN {on} AND {c} IS NOT NULL AND ({typed_expr_sql(c)}) IS NULL THEN '{c}' END" for c, on in _CHECKED.items()
)

OFFER_QUARANTINE_SQL = f"""
WITH p AS ({null_counts_sql()} FROM ({typed_offers_sql()})),
     o AS (SELECT file_path, {_RAW},
                  list_filter([{_MISSING}], lambda x: x IS NOT NULL) AS missing,
                  list_filter([{_UNPARSEABLE}], lambda x: x IS NOT NULL) AS unparseable
           FROM ({flat_offers_sql(("file_path",))}), p)
SELECT * FROM o WHERE len(missing) + len(unparseable) > 0
"""


def _mended_sql(c: str) -> str:
    if c == "room_type_price":
        return (
            "CASE WHEN regexp_matches(trim_, '^[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]+)?$') "
            "THEN TRY_CAST(replace(trim_, ',', '') AS FLOAT) ELSE {typed} END"
        )
    if c == "checkin_date":
        return (
            "CASE WHEN regexp_matches(trim_, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
            "THEN CAST(try_strptime(trim_, '%d/%m/%Y') AS DATE) "
            "WHEN regexp_matches(trim_, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN TRY_CAST(trim_ AS DATE) END"
        )
    return (
        "CASE WHEN regexp_matches(trim_, "
        "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2} ?(Z|[+-][0-9]{2}:?[0-9]{2})$') "
        "THEN CAST(try_strptime(left(trim_, 10) || ' ' || substr(trim_, 12, 8) || ' ' || "
        "replace(replace(trim(substr(trim_, 20)), ':', ''), 'Z', '+0000'), '%Y-%m-%d %H:%M:%S %z') "
        "AT TIME ZONE 'UTC' AS TIMESTAMP) END"
    )


def _mended_expr(c: str) -> str:
    typed = typed_expr_sql(c)
    if c not in ("crawled_date", "checkin_date", "room_type_price"):
        return typed
    trimmed = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return _mended_sql(c).replace("{typed}", typed).replace("trim_", trimmed)


_KEPT = ", ".join(SILVER_COLUMNS)

QUARANTINE_MEND_SQL = f"""
WITH q AS ({OFFER_QUARANTINE_SQL}),
     m AS (SELECT {", ".join(f"{_mended_expr(c)} AS {c}" for c in OFFER_COLUMNS)}, missing, unparseable FROM q)
SELECT {_KEPT} FROM m
WHERE len(missing) = 0 AND {" AND ".join(f"(NOT list_contains(unparseable, '{c}') OR {c} IS NOT NULL)" for c in OFFER_COLUMNS)}
EXCEPT SELECT {_KEPT} FROM ({SILVER_OFFERS_BUILD_SQL})
"""
