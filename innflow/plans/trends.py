"""Price and timing views over offers and snapshots.

Each job takes (spark, tables_dir) and returns a DataFrame; nothing is written.
The ``*_SQL`` constants state the exact results in plain SQL (DuckDB dialect)
over tables of the same names; the tests compare the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.operators import reports as rep
from innflow.operators.offers import complete_offers, typed_offers
from innflow.operators.prices import with_expected_price
from innflow.operators.ranking import with_positions
from innflow.plans.cleaning import typed_offers_sql, utc_date_sql
from innflow.plans.snapshots import ELIGIBLE_FILES_SQL
from innflow.schemas import SILVER_COLUMNS
from innflow.sources.landing import eligible_files
from innflow.sources.tables import read_table


def _snapshot_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = read_table(spark, tables_dir, "landing_files")
    return with_positions(
        eligible_files(listing).select(F.col("path").alias("file_path"), "modified_at"),
        [F.col("modified_at").asc(), F.col("file_path").asc()],
        "snapshot_rank",
    )


def checkin_before_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel: silver offers whose check-in precedes the crawl date, and their share."""
    return rep.checkin_before_crawl(read_table(spark, tables_dir, "silver_offers"))


def hotel_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel: approximate price quartiles of the silver offers, with exact minimum and maximum."""
    return rep.price_quantiles(read_table(spark, tables_dir, "silver_offers"))


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel room kind: mean offer price in each eligible snapshot and the change between them.

    Offers are typed, restricted to the silver columns and to complete rows,
    and counted once per snapshot and distinct offer.
    """
    pages = read_table(spark, tables_dir, "crawl_pages")
    complete = complete_offers(pages, carry=["file_path"], columns=[*rep.ROOM_KIND_KEYS, "room_type_price"])
    return rep.price_changes(complete, _snapshot_order(spark, tables_dir))


def hotel_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact hotel id and name: the first and last eligible snapshot whose typed offers carry it.

    Follows renames and spelling variants across crawls; ``snapshots`` counts
    the files holding the pair and ``offers`` its typed offers in them.
    """
    pages = read_table(spark, tables_dir, "crawl_pages")
    offers = typed_offers(pages, carry=["file_path"]).select("file_path", "hotel_id", "hotel_name")
    return rep.name_history(offers, _snapshot_order(spark, tables_dir))


def ota_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stay and booking site: its lowest price, the best price of all sites, and their number."""
    return rep.site_prices(read_table(spark, tables_dir, "silver_offers"))


def demand_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel and calendar month, empty ones included: offers and the change from the month before."""
    return rep.demand_calendar(read_table(spark, tables_dir, "silver_offers"))


def offer_fair_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver offers next to what other listings suggest they cost, to find crawling errors and bargains."""
    offers = read_table(spark, tables_dir, "silver_offers")
    return with_expected_price(
        offers.select(
            "uniq_id", "hotel_id", "hotel_name", "ota", "crawled_date", "checkin_date", "room_type_breakfast",
            "room_type_cancellation", "room_type_name", "room_type_occupancy", "room_type_price",
        )
    )


CHECKIN_BEFORE_CRAWL_SQL = f"""
SELECT hotel_id, hotel_name, count(*) AS offers,
       count(*) FILTER (WHERE checkin_date < {utc_date_sql('crawled_date')}) AS early_offers,
       CAST(count(*) FILTER (WHERE checkin_date < {utc_date_sql('crawled_date')}) * 100 AS DOUBLE)
         / count(*) AS early_pct
FROM silver_offers
WHERE hotel_id IS NOT NULL AND hotel_name IS NOT NULL
GROUP BY hotel_id, hotel_name
"""

_SILVER = ", ".join(SILVER_COLUMNS)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in SILVER_COLUMNS)

LISTING_PRICE_CHANGES_SQL = f"""
WITH files AS (SELECT path AS file_path, row_number() OVER (ORDER BY modified_at, path) AS snapshot_rank
               FROM ({ELIGIBLE_FILES_SQL})),
     o AS (SELECT DISTINCT file_path, {_SILVER} FROM ({typed_offers_sql(("file_path",))})
           WHERE {_COMPLETE} AND NOT isnan(room_type_price)),
     g AS (SELECT file_path, hotel_id, hotel_name, room_type_breakfast, room_type_cancellation,
                  room_type_name, count(*) AS offers, avg(room_type_price) AS mean_price
           FROM o GROUP BY ALL)
SELECT g.file_path, snapshot_rank, hotel_id, hotel_name, room_type_breakfast, room_type_cancellation,
       room_type_name, offers, mean_price,
       lag(mean_price) OVER w AS previous_mean_price,
       mean_price - lag(mean_price) OVER w AS price_change
FROM g JOIN files ON g.file_path = files.file_path
WINDOW w AS (PARTITION BY hotel_id, hotel_name, room_type_breakfast, room_type_cancellation, room_type_name
             ORDER BY snapshot_rank)
"""

OTA_PRICE_COMPARISON_SQL = """
WITH l AS (SELECT hotel_id, hotel_name, room_type_breakfast AS breakfast, room_type_cancellation AS cancelation,
                  room_type_name AS room_name, checkin_date, ota, min(room_type_price) AS lowest_price
           FROM silver_offers WHERE NOT isnan(room_type_price) GROUP BY ALL)
SELECT *, min(lowest_price) OVER w AS best_price, count(*) OVER w AS ota_count
FROM l WINDOW w AS (PARTITION BY hotel_id, hotel_name, breakfast, cancelation, room_name, checkin_date)
"""

DEMAND_CALENDAR_SQL = """
WITH c AS (SELECT hotel_id, hotel_name, date_trunc('month', checkin_date) AS m, count(*) AS n
           FROM silver_offers WHERE checkin_date IS NOT NULL GROUP BY ALL),
     s AS (SELECT hotel_id, hotel_name, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m
           FROM c GROUP BY hotel_id, hotel_name),
     f AS (SELECT s.*, coalesce(n, 0) AS n FROM s LEFT JOIN c USING (hotel_id, hotel_name, m))
SELECT hotel_id, hotel_name, strftime(m, '%Y-%m') AS month, 'Q' || quarter(m) AS quarter,
       CAST(n AS INTEGER) AS bookings,
       CAST(n - coalesce(lag(n) OVER (PARTITION BY hotel_id, hotel_name ORDER BY m), 0) AS INTEGER) AS demand
FROM f
"""

HOTEL_NAME_HISTORY_SQL = f"""
WITH files AS (SELECT path AS file_path, row_number() OVER (ORDER BY modified_at, path) AS snapshot_rank
               FROM ({ELIGIBLE_FILES_SQL})),
     o AS (SELECT file_path, hotel_id, hotel_name FROM ({typed_offers_sql(("file_path",))})
           WHERE hotel_id IS NOT NULL AND hotel_name IS NOT NULL),
     g AS (SELECT o.file_path, snapshot_rank, hotel_id, hotel_name, count(*) AS n
           FROM o JOIN files ON o.file_path = files.file_path GROUP BY ALL)
SELECT hotel_id, hotel_name,
       arg_min(file_path, snapshot_rank) AS first_snapshot,
       arg_max(file_path, snapshot_rank) AS last_snapshot,
       count(*) AS snapshots,
       CAST(sum(n) AS BIGINT) AS offers
FROM g GROUP BY hotel_id, hotel_name
"""
