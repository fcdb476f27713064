"""Jobs about crawl files: the landing listing and per-file figures.

Each job takes (spark, tables_dir) with ``landing_files.parquet`` and
``crawl_pages.parquet`` in ``tables_dir``; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.functions.numeric import percent, price_sum, round_half_away
from innflow.operators import offers as off
from innflow.operators.quality import distinct_rows, row_multiplicity
from innflow.plans.cleaning import page_form_sql, typed_offers_sql
from innflow.schemas import OFFER_COLUMNS
from innflow.sources.feed import page_form
from innflow.sources.landing import classify_landing_files, latest_snapshot_path
from innflow.sources.tables import read_table


def landing_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing file: eligible or skipped, why, and its recency among snapshots."""
    return classify_landing_files(read_table(spark, tables_dir, "landing_files"))


def latest_snapshot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pages of the newest eligible crawl file only (filter reaches the scan)."""
    path = latest_snapshot_path(read_table(spark, tables_dir, "landing_files"))
    return read_table(spark, tables_dir, "crawl_pages").where(F.col("file_path") == F.lit(path))


def latest_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page records of the newest eligible crawl file in page form."""
    return page_form(latest_snapshot_pages(spark, tables_dir))


def pages_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl file: pages, pages without rooms, offers, distinct listings, repeated pages.

    Pages are first counted per distinct page (map-side combined), then per
    file and listing id, then per file: each step shrinks the data.
    """
    pages = read_table(spark, tables_dir, "crawl_pages")
    rooms = F.col("record.room_type")
    room_count = F.when(rooms.isNull(), F.lit(0)).otherwise(F.size(rooms))
    distinct_pages = row_multiplicity(pages, "n")
    per_listing = distinct_pages.groupBy(
        "file_path", F.col("record.uniq_id").alias("uniq_id")
    ).agg(
        F.sum("n").alias("pages"),
        F.count(F.lit(1)).alias("distinct_pages"),
        F.sum(F.when(room_count == 0, F.col("n")).otherwise(F.lit(0))).alias("no_rooms"),
        F.sum(F.col("n") * room_count).alias("offers"),
    )
    return per_listing.groupBy("file_path").agg(
        F.sum("pages").cast("bigint").alias("pages"),
        F.sum("no_rooms").cast("bigint").alias("pages_without_rooms"),
        F.sum("offers").cast("bigint").alias("offers"),
        F.count("uniq_id").alias("distinct_listings"),
        (F.sum("pages") - F.sum("distinct_pages")).cast("bigint").alias("repeated_pages"),
    )


def revenue_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per crawl file and exact hotel pair, over that file's distinct priced offers."""
    pages = read_table(spark, tables_dir, "crawl_pages")
    offers = off.typed_offers(pages, carry=["file_path"]).where(
        F.col("hotel_id").isNotNull()
        & F.col("hotel_name").isNotNull()
        & F.col("room_type_price").isNotNull()
    )
    distinct_offers = distinct_rows(offers, ["file_path", "hotel_id", "hotel_name", "room_type_price"])
    return distinct_offers.groupBy("file_path", "hotel_id", "hotel_name").agg(
        F.count(F.lit(1)).alias("offers"),
        round_half_away(price_sum("room_type_price")).cast("bigint").alias("revenue"),
    )


def null_profile_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and share of every typed column within each crawl file."""
    pages = read_table(spark, tables_dir, "crawl_pages")
    offers = off.typed_offers(pages, carry=["file_path"])
    counts = offers.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(OFFER_COLUMNS)],
    )
    per_column = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                for i, c in enumerate(OFFER_COLUMNS)
            ]
        )
    )
    return counts.select("file_path", "row_count", per_column).select(
        "file_path",
        "column_name",
        "null_count",
        "row_count",
        percent(F.col("null_count"), F.col("row_count")).alias("null_pct"),
    )


# ---------------------------------------------------------------- SQL statements
#
# The same results in plain SQL (DuckDB dialect) over tables named
# landing_files and crawl_pages; the tests compare the jobs against them.

_REASON = """CASE WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'hidden'
            WHEN NOT ends_with(file_name, '.json') THEN 'suffix'
            WHEN size_bytes <= 0 THEN 'empty' ELSE 'eligible' END"""

LANDING_FILE_LISTING_SQL = f"""
WITH c AS (SELECT path, CAST(modified_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS modified_at,
                  {_REASON} AS reason
           FROM landing_files)
SELECT path, modified_at, reason = 'eligible' AS eligible, reason,
       CASE WHEN reason = 'eligible' THEN
         row_number() OVER (PARTITION BY reason = 'eligible' ORDER BY modified_at DESC, path DESC)
       END AS recency
FROM c
"""

ELIGIBLE_FILES_SQL = f"SELECT path, modified_at FROM landing_files WHERE {_REASON} = 'eligible'"

LATEST_SNAPSHOT_SCAN_SQL = f"""
WITH latest AS ({ELIGIBLE_FILES_SQL} ORDER BY modified_at DESC, path DESC LIMIT 1)
SELECT * FROM ({page_form_sql()}) WHERE file_path = (SELECT path FROM latest)
"""

PAGES_PER_SNAPSHOT_SQL = """
WITH d AS (SELECT file_path, pageurl, record, count(*) AS n FROM crawl_pages GROUP BY ALL)
SELECT file_path,
       CAST(sum(n) AS BIGINT) AS pages,
       CAST(coalesce(sum(n) FILTER (WHERE record.room_type IS NULL OR len(record.room_type) = 0), 0)
            AS BIGINT) AS pages_without_rooms,
       CAST(sum(n * coalesce(len(record.room_type), 0)) AS BIGINT) AS offers,
       count(DISTINCT record.uniq_id) AS distinct_listings,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_pages
FROM d GROUP BY file_path
"""

REVENUE_BY_SNAPSHOT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({typed_offers_sql(("file_path",))})
           WHERE hotel_id IS NOT NULL AND hotel_name IS NOT NULL AND room_type_price IS NOT NULL)
SELECT file_path, hotel_id, hotel_name, count(*) AS offers,
       CAST(round(sum(room_type_price)) AS BIGINT) AS revenue
FROM d GROUP BY file_path, hotel_id, hotel_name
"""

NULL_PROFILE_BY_SNAPSHOT_SQL = f"""
WITH t AS ({typed_offers_sql(("file_path",))}),
     c AS (SELECT file_path, count(*) AS row_count,
                  {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in OFFER_COLUMNS)}
           FROM t GROUP BY file_path),
     u AS (UNPIVOT c ON {", ".join(OFFER_COLUMNS)} INTO NAME column_name VALUE null_count)
SELECT file_path, column_name, null_count, row_count,
       CAST(null_count * 100 AS DOUBLE) / row_count AS null_pct
FROM u
"""
