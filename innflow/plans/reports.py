"""Report jobs over the stored silver and gold tables.

Each job takes (spark, tables_dir) with ``silver_offers.parquet`` and the
gold tables in ``tables_dir``, and returns a DataFrame; nothing is written.
The ``*_SQL`` constants state the same results in plain SQL over tables of
the same names (DuckDB dialect); the tests compare the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innflow.operators import reports as rep
from innflow.operators.loads import insert_if_absent as admit
from innflow.plans.cleaning import utc_date_sql
from innflow.sources.tables import read_table


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_offers")


def hotel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded total offer price per hotel id and exact name."""
    return rep.hotel_revenue(_silver(spark, tables_dir))


def monthly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per hotel and check-in month, quarter labels and month-on-month change."""
    return rep.monthly_demand(_silver(spark, tables_dir))


def rooms_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel and room kind: mean price, occupancy, lead time and offer count."""
    return rep.rooms_overview(_silver(spark, tables_dir))


def revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels by total offer price, highest first, with a gap-free position."""
    return rep.revenue_ranking(_silver(spark, tables_dir))


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue rows an insert-only load would append to the stored revenue table."""
    stored = read_table(spark, tables_dir, "gold_revenue")
    return admit(hotel_revenue(spark, tables_dir), stored, rep.HOTEL_KEYS)


def insert_if_absent_other_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand rows admitted when the revenue table is the guard (the historical load)."""
    guard = read_table(spark, tables_dir, "gold_revenue")
    return admit(monthly_demand(spark, tables_dir), guard, rep.HOTEL_KEYS)


def insert_if_absent_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room rows admitted when the guard compares hotel id alone (the historical load)."""
    guard = read_table(spark, tables_dir, "gold_rooms_overview")
    return admit(rooms_overview(spark, tables_dir), guard, ["hotel_id"])


def insert_if_absent_full_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand rows admitted when keyed on hotel id, name and month."""
    guard = read_table(spark, tables_dir, "gold_month_quarter_demand")
    return admit(monthly_demand(spark, tables_dir), guard, ["hotel_id", "hotel_name", "month"])


def stale_gold_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored revenue figures that differ from the revenue computed from silver now."""
    stored = read_table(spark, tables_dir, "gold_revenue")
    return rep.stale_revenue(hotel_revenue(spark, tables_dir), stored)


def hotel_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel ids appearing under more than one exact name in silver."""
    return rep.hotel_name_conflicts(_silver(spark, tables_dir))


def gold_orphan_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored revenue pairs that silver no longer holds."""
    stored = read_table(spark, tables_dir, "gold_revenue")
    return rep.orphan_pairs(stored, _silver(spark, tables_dir))


def demand_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel id, whether demand values add up to the last month's bookings."""
    return rep.demand_consistency(monthly_demand(spark, tables_dir))


def approx_distinct_hotels_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hotels and exact offers per check-in 'yyyy-MM'."""
    return rep.approx_hotels_by_month(_silver(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements

def revenue_totals_sql(source: str) -> str:
    return f"""
  SELECT hotel_id, hotel_name, sum(room_type_price) AS price_total
  FROM {source}
  WHERE hotel_id IS NOT NULL AND hotel_name IS NOT NULL
  GROUP BY hotel_id, hotel_name
"""


def revenue_sql(source: str) -> str:
    """Rounded revenue per hotel pair of the offers in ``source``."""
    return f"""
WITH t AS ({revenue_totals_sql(source)})
SELECT hotel_id, hotel_name, CAST(round(price_total) AS INTEGER) AS revenue FROM t
"""


def demand_sql(source: str) -> str:
    """Monthly demand rows of the offers in ``source``."""
    return f"""
WITH c AS (
  SELECT hotel_id, hotel_name, CAST(month(checkin_date) AS INTEGER) AS month, count(*) AS n
  FROM {source}
  WHERE hotel_id IS NOT NULL AND hotel_name IS NOT NULL
  GROUP BY hotel_id, hotel_name, month(checkin_date)
), q AS (
  SELECT *, 'Q' || CAST(coalesce((month - 1) // 3 + 1, 4) AS VARCHAR) AS quarter FROM c
)
SELECT hotel_id, hotel_name, CAST(n AS INTEGER) AS bookings, month, quarter,
       lpad(CAST(month AS VARCHAR), 2, '0') || '_' || quarter AS month_quarter,
       CAST(n - coalesce(lag(n) OVER (PARTITION BY hotel_id
                                      ORDER BY month ASC NULLS FIRST, hotel_name ASC), 0)
            AS INTEGER) AS demand
FROM q
"""


def rooms_sql(source: str) -> str:
    """Room overview rows of the offers in ``source``."""
    return f"""
SELECT hotel_id, hotel_name,
       room_type_breakfast AS breakfast,
       room_type_cancellation AS cancelation,
       room_type_name AS room_name,
       CAST(round(avg(room_type_price)) AS INTEGER) AS avg_price,
       CAST(round(avg(room_type_occupancy)) AS INTEGER) AS avg_num_persons,
       CAST(count(crawled_date) AS INTEGER) AS bookings,
       CAST(round(avg(date_diff('day', {utc_date_sql('crawled_date')}, checkin_date)))
            AS INTEGER) AS avg_days_dif
FROM {source}
WHERE hotel_id IS NOT NULL AND hotel_name IS NOT NULL AND room_type_breakfast IS NOT NULL
  AND room_type_cancellation IS NOT NULL AND room_type_name IS NOT NULL
GROUP BY hotel_id, hotel_name, room_type_breakfast, room_type_cancellation, room_type_name
"""


HOTEL_REVENUE_SQL = revenue_sql("silver_offers")
MONTHLY_DEMAND_SQL = demand_sql("silver_offers")
ROOMS_OVERVIEW_SQL = rooms_sql("silver_offers")

REVENUE_RANKING_SQL = f"""
WITH t AS ({revenue_totals_sql("silver_offers")})
SELECT hotel_id, hotel_name, CAST(round(price_total) AS INTEGER) AS revenue,
       row_number() OVER (ORDER BY price_total DESC NULLS LAST, hotel_id ASC, hotel_name ASC)
         AS position
FROM t
"""

REVENUE_ADMITTED_SQL = f"""
WITH batch AS ({HOTEL_REVENUE_SQL})
SELECT * FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM gold_revenue g
                  WHERE g.hotel_id = b.hotel_id AND g.hotel_name = b.hotel_name)
"""

DEMAND_ADMITTED_BY_REVENUE_SQL = f"""
WITH batch AS ({MONTHLY_DEMAND_SQL})
SELECT * FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM gold_revenue g
                  WHERE g.hotel_id = b.hotel_id AND g.hotel_name = b.hotel_name)
"""

ROOMS_ADMITTED_BY_ID_SQL = f"""
WITH batch AS ({ROOMS_OVERVIEW_SQL})
SELECT * FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM gold_rooms_overview g WHERE g.hotel_id = b.hotel_id)
"""

DEMAND_ADMITTED_BY_MONTH_SQL = f"""
WITH batch AS ({MONTHLY_DEMAND_SQL})
SELECT * FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM gold_month_quarter_demand g
                  WHERE g.hotel_id = b.hotel_id AND g.hotel_name = b.hotel_name
                    AND g.month = b.month)
"""

STALE_REVENUE_SQL = f"""
WITH cur AS ({HOTEL_REVENUE_SQL}),
     old AS (SELECT DISTINCT hotel_id, hotel_name, revenue FROM gold_revenue)
SELECT o.hotel_id, o.hotel_name, o.revenue AS stored_revenue, c.revenue AS current_revenue,
       CAST(c.revenue AS BIGINT) - CAST(o.revenue AS BIGINT) AS difference
FROM old o JOIN cur c ON o.hotel_id = c.hotel_id AND o.hotel_name = c.hotel_name
WHERE o.revenue IS DISTINCT FROM c.revenue
"""

NAME_CONFLICTS_SQL = """
SELECT hotel_id, count(DISTINCT hotel_name) AS name_count,
       list_sort(list(DISTINCT hotel_name) FILTER (WHERE hotel_name IS NOT NULL)) AS names,
       count(*) AS offers
FROM silver_offers
GROUP BY hotel_id
HAVING count(DISTINCT hotel_name) >= 2
"""

ORPHAN_PAIRS_SQL = """
SELECT hotel_id, hotel_name, count(*) AS stored_rows
FROM gold_revenue g
WHERE NOT EXISTS (SELECT 1 FROM silver_offers s
                  WHERE s.hotel_id = g.hotel_id AND s.hotel_name = g.hotel_name)
GROUP BY hotel_id, hotel_name
"""

DEMAND_CONSISTENCY_SQL = f"""
WITH d AS ({MONTHLY_DEMAND_SQL})
SELECT hotel_id, count(*) AS months, CAST(sum(demand) AS BIGINT) AS demand_sum,
       CAST(arg_max(bookings, (coalesce(month, 0), hotel_name)) AS BIGINT) AS last_bookings,
       sum(demand) = arg_max(bookings, (coalesce(month, 0), hotel_name)) AS consistent
FROM d GROUP BY hotel_id
"""
