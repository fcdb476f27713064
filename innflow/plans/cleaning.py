"""Jobs over the raw crawl: unnesting, typing, checks and the cleaning steps.

Each job takes (spark, tables_dir) where ``tables_dir`` holds
``crawl_pages.parquet`` and returns a DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innflow.operators import offers as off
from innflow.operators import quality as q
from innflow.schemas import OFFER_COLUMNS, REQUIRED_COLUMNS
from innflow.sources.feed import page_form
from innflow.sources.tables import read_table

# Null share (percent) above which the silver cleaning drops a column.
SILVER_NULL_THRESHOLD = 10
# Width of the typed offers.
TYPED_WIDTH = len(OFFER_COLUMNS)


def crawl_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_pages")


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return off.typed_offers(crawl_pages(spark, tables_dir))


def silver_cleaning(spark: SparkSession, tables_dir: str) -> q.Cleaning:
    """The cleaning of the whole crawl, profiled once at the silver threshold."""
    return q.plan_cleaning(typed(spark, tables_dir), SILVER_NULL_THRESHOLD, TYPED_WIDTH)


def flatten_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per room offer, page and record fields repeated as raw text."""
    return off.flatten_offers(crawl_pages(spark, tables_dir))


def normalize_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened offers with declared types; unreadable text becomes null."""
    return typed(spark, tables_dir)


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the typed offers hold at least one row."""
    return q.check_not_empty(typed(spark, tables_dir))


def check_column_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed width against 16, and width after the sparse-column drop against 16 minus dropped."""
    rows = silver_cleaning(spark, tables_dir).width_checks()
    schema = T.StructType(
        [
            T.StructField("stage", T.StringType()),
            T.StructField("observed", T.IntegerType()),
            T.StructField("expected", T.IntegerType()),
            T.StructField("status", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count, share and bucket of every typed column at the 10 percent threshold."""
    return q.null_profile(typed(spark, tables_dir), SILVER_NULL_THRESHOLD)


def null_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning flag and the columns above and below the threshold."""
    return q.null_status(null_profile(spark, tables_dir), SILVER_NULL_THRESHOLD)


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed offers without the columns whose null share exceeds the threshold."""
    return silver_cleaning(spark, tables_dir).without_sparse_columns


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After the column drop, rows without a null in any below-threshold column."""
    return silver_cleaning(spark, tables_dir).without_null_rows


def null_row_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many offers the null-row removal takes away."""
    cleaning = silver_cleaning(spark, tables_dir)
    return q.null_row_stats(cleaning.without_sparse_columns, cleaning.below).select(
        "rows_before", "rows_after", "rows_removed", "pct_removed"
    )


def duplicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many full-row duplicate offers the cleaning removes."""
    return q.duplicate_stats(silver_cleaning(spark, tables_dir).without_null_rows)


def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw pages, compared in full including the room list."""
    return q.deduplicate(page_form(crawl_pages(spark, tables_dir)))


def lenient_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per converted column: raw values present and how many did not convert."""
    return off.cast_failures(crawl_pages(spark, tables_dir))


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null hotel ids and names among typed offers; any such row blocks the silver write."""
    df = typed(spark, tables_dir)
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_COLUMNS],
    )
    per_column = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                for c in REQUIRED_COLUMNS
            ]
        )
    )
    return counts.select("row_count", per_column).select(
        "column_name", "null_count", "row_count", (F.col("null_count") > 0).alias("violated")
    )


def cleaning_losses_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact hotel id and name: offers in, dropped for nulls, dropped as copies, kept.

    The cleaning's row filter depends only on kept columns, so one grouping
    over the kept columns yields every figure: a distinct kept row with k
    copies is k null-drops when filtered out, else k-1 duplicate drops and
    one kept offer.
    """
    cleaning = silver_cleaning(spark, tables_dir)
    kept = cleaning.without_sparse_columns
    dropped = q.has_null_in(kept, cleaning.below)
    groups = q.row_multiplicity(kept.withColumn("__dropped", dropped), "n", ["hotel_id", "hotel_name", "__dropped"])
    return groups.groupBy("hotel_id", "hotel_name").agg(
        F.sum("n").cast("bigint").alias("offers_in"),
        F.coalesce(F.sum(F.when(F.col("__dropped"), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "null_dropped"
        ),
        F.coalesce(F.sum(F.when(~F.col("__dropped"), F.col("n") - 1)), F.lit(0)).cast("bigint").alias(
            "duplicates_dropped"
        ),
        F.count_if(~F.col("__dropped")).alias("offers_out"),
    )


def duplicate_offer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact hotel: groups of identical typed offers, surplus copies, largest group."""
    groups = q.row_multiplicity(typed(spark, tables_dir), "n", ["hotel_id", "hotel_name"]).where(F.col("n") >= 2)
    return groups.groupBy("hotel_id", "hotel_name").agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.sum(F.col("n") - 1).cast("bigint").alias("surplus_rows"),
        F.max("n").cast("bigint").alias("largest_group"),
    )


# ---------------------------------------------------------------- SQL statements
#
# The same results in plain SQL (DuckDB dialect) over a table named
# crawl_pages; the tests compare the jobs against them. The typing rules are
# restated here independently of the Spark expressions. Instants come out as
# UTC wall-clock TIMESTAMP values, so no session time zone changes them.


def utc_date_sql(ts: str) -> str:
    """UTC calendar date of a TIMESTAMP (UTC wall clock) or TIMESTAMPTZ value."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch({ts}) / 86400) AS INTEGER))"

_TRIMMED = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_NUMBER = "'^[+-]?[0-9]+(\\.[0-9]+)?$'"
_FLOATING = ("review_count", "rating_count", "room_type_price")


def typed_expr_sql(name: str) -> str:
    """A raw offer column converted to its declared type."""
    t = _TRIMMED.format(c=name)
    if name in ("hotel_id", "default_rank", "price_rank"):
        whole = f"regexp_extract({t}, '^([+-]?[0-9]+)', 1)"
        return f"CASE WHEN regexp_matches({t}, {_NUMBER}) THEN TRY_CAST({whole} AS INTEGER) END"
    if name in _FLOATING:
        return f"CASE WHEN regexp_matches({t}, {_NUMBER}) THEN TRY_CAST({t} AS FLOAT) END"
    if name == "checkin_date":
        return f"CASE WHEN regexp_matches({name}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({name} AS DATE) END"
    if name == "crawled_date":
        pattern = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$'"
        return (
            f"CASE WHEN regexp_matches({name}, {pattern}) "
            f"THEN CAST(try_strptime({name}, '%Y-%m-%d %H:%M:%S %z') AT TIME ZONE 'UTC' AS TIMESTAMP) END"
        )
    return name


def flat_offers_sql(carry: tuple[str, ...] = ()) -> str:
    """One row per room element, page and record fields repeated."""
    front = "".join(f"{c}, " for c in carry)
    record = ", ".join(f"record.{f} AS {f}" for f in OFFER_COLUMNS[1:11])
    rooms = ", ".join(f"r.{f} AS {f}" for f in OFFER_COLUMNS[11:])
    return (
        f"SELECT {front}pageurl, {record}, {rooms} "
        f"FROM (SELECT {front}pageurl, record, unnest(record.room_type) AS r FROM crawl_pages)"
    )


def typed_offers_sql(carry: tuple[str, ...] = ()) -> str:
    """Flattened offers with the declared types."""
    front = "".join(f"{c}, " for c in carry)
    cols = ", ".join(f"{typed_expr_sql(c)} AS {c}" for c in OFFER_COLUMNS)
    return f"SELECT {front}{cols} FROM ({flat_offers_sql(carry)})"


FLATTEN_FEED_SQL = flat_offers_sql()
NORMALIZE_TYPES_SQL = typed_offers_sql()


def null_counts_sql() -> str:
    """The start of a query that counts rows as n and each offer column's nulls as n_<column>."""
    return "SELECT count(*) AS n, " + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in OFFER_COLUMNS)


_NULL_COUNTS = null_counts_sql()

NULL_PROFILE_SQL = f"""
WITH t AS ({NORMALIZE_TYPES_SQL}),
     c AS ({_NULL_COUNTS} FROM t),
     u AS (UNPIVOT (SELECT n, {", ".join(f"n_{c} AS {c}" for c in OFFER_COLUMNS)} FROM c)
           ON {", ".join(OFFER_COLUMNS)} INTO NAME column_name VALUE null_count)
SELECT column_name, null_count, n AS row_count,
       CASE WHEN n = 0 THEN NULL ELSE CAST(null_count * 100 AS DOUBLE) / n END AS null_pct,
       CASE WHEN null_count * 100 > 10 * n THEN 'above'
            WHEN null_count > 0 THEN 'below' ELSE 'none' END AS bucket
FROM u
"""

NULL_STATUS_SQL = f"""
WITH p AS ({NULL_PROFILE_SQL})
SELECT CAST(10 AS INTEGER) AS threshold,
       coalesce(bool_or(bucket = 'above'), false) AS warning,
       coalesce(list_sort(list(column_name) FILTER (WHERE bucket = 'above')), []) AS above_columns,
       coalesce(list_sort(list(column_name) FILTER (WHERE bucket = 'below')), []) AS below_columns
FROM p
"""

CHECK_NOT_EMPTY_SQL = f"""
SELECT 'not_empty' AS "check", count(*) AS observed, CAST(1 AS BIGINT) AS expected,
       CASE WHEN count(*) >= 1 THEN 'valid' ELSE 'invalid' END AS status
FROM ({NORMALIZE_TYPES_SQL})
"""

LENIENT_CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NOT NULL) AS raw_non_null,
       count(*) FILTER (WHERE {c} IS NOT NULL AND ({typed_expr_sql(c)}) IS NULL) AS failed,
       CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND ({typed_expr_sql(c)}) IS NULL) * 100 AS DOUBLE)
                 / count(*) FILTER (WHERE {c} IS NOT NULL) END AS failed_pct
FROM ({FLATTEN_FEED_SQL})"""
    for c in ("hotel_id", "review_count", "rating_count", "default_rank", "price_rank",
              "checkin_date", "crawled_date", "room_type_price")
)

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) > 0 AS violated
FROM ({NORMALIZE_TYPES_SQL})"""
    for c in REQUIRED_COLUMNS
)

# Columns left when the four sparse rank and count fields exceed the threshold.
_KEPT = ("pageurl", "uniq_id", "hotel_id", "hotel_name", "ota", "checkin_date", "crawled_date",
         "room_type_breakfast", "room_type_cancellation", "room_type_name",
         "room_type_occupancy", "room_type_price")


def null_drop_condition_sql(counts: str = "p") -> str:
    """True when a row is null (or NaN) in a column whose share is in (0, 10] percent."""
    parts = []
    for c in OFFER_COLUMNS:
        hit = f"t.{c} IS NULL" + (f" OR isnan(t.{c})" if c in _FLOATING else "")
        parts.append(f"({counts}.n_{c} > 0 AND {counts}.n_{c} * 100 <= 10 * {counts}.n AND ({hit}))")
    return " OR ".join(parts)


_KEPT_T = ", ".join(f"t.{c}" for c in _KEPT)

DROP_SPARSE_COLUMNS_SQL = f"SELECT {', '.join(_KEPT)} FROM ({NORMALIZE_TYPES_SQL})"

DROP_NULL_ROWS_SQL = f"""
WITH t AS ({NORMALIZE_TYPES_SQL}), p AS ({_NULL_COUNTS} FROM t)
SELECT {_KEPT_T} FROM t, p WHERE NOT ({null_drop_condition_sql()})
"""

NULL_ROW_STATS_SQL = f"""
WITH t AS ({NORMALIZE_TYPES_SQL}), p AS ({_NULL_COUNTS} FROM t),
     s AS (SELECT count(*) AS rows_before,
                  count(*) FILTER (WHERE NOT ({null_drop_condition_sql()})) AS rows_after
           FROM t, p)
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed,
       CASE WHEN rows_before = 0 THEN NULL
            ELSE CAST((rows_before - rows_after) * 100 AS DOUBLE) / rows_before END AS pct_removed
FROM s
"""

DUPLICATE_STATS_SQL = f"""
WITH k AS ({DROP_NULL_ROWS_SQL}),
     s AS (SELECT (SELECT count(*) FROM k) AS rows_before,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM k)) AS rows_after)
SELECT rows_before, rows_after, rows_before - rows_after AS duplicates_removed,
       CASE WHEN rows_before = 0 THEN NULL
            ELSE CAST((rows_before - rows_after) * 100 AS DOUBLE) / rows_before END AS pct_removed,
       rows_before - rows_after > 0 AS has_duplicates
FROM s
"""

CLEANING_LOSSES_SQL = f"""
WITH t AS ({NORMALIZE_TYPES_SQL}), p AS ({_NULL_COUNTS} FROM t),
     k AS (SELECT {_KEPT_T}, ({null_drop_condition_sql()}) AS dropped FROM t, p),
     g AS (SELECT {', '.join(_KEPT)}, dropped, count(*) AS n FROM k GROUP BY ALL)
SELECT hotel_id, hotel_name,
       CAST(sum(n) AS BIGINT) AS offers_in,
       CAST(coalesce(sum(n) FILTER (WHERE dropped), 0) AS BIGINT) AS null_dropped,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT dropped), 0) AS BIGINT) AS duplicates_dropped,
       count(*) FILTER (WHERE NOT dropped) AS offers_out
FROM g GROUP BY hotel_id, hotel_name
"""

DUPLICATE_OFFER_SUMMARY_SQL = f"""
WITH g AS (SELECT *, count(*) AS n FROM ({NORMALIZE_TYPES_SQL}) GROUP BY ALL)
SELECT hotel_id, hotel_name, count(*) AS duplicate_groups,
       CAST(sum(n - 1) AS BIGINT) AS surplus_rows, CAST(max(n) AS BIGINT) AS largest_group
FROM g WHERE n >= 2 GROUP BY hotel_id, hotel_name
"""


def page_form_sql(source: str = "crawl_pages") -> str:
    """Pages with record fields as columns and room fields as parallel lists."""
    record = ", ".join(f"record.{f} AS {f}" for f in OFFER_COLUMNS[1:11])
    rooms = ", ".join(
        f"list_transform(record.room_type, lambda r: r.{f}) AS {f}" for f in OFFER_COLUMNS[11:]
    )
    return f"SELECT file_path, pageurl, {record}, {rooms} FROM {source}"


DEDUPLICATE_SQL = f"SELECT DISTINCT * FROM ({page_form_sql()})"

CHECK_COLUMN_COUNT_SQL = f"""
WITH p AS ({NULL_PROFILE_SQL}),
     w AS (SELECT CAST(count(*) AS INTEGER) AS typed,
                  CAST(count(*) FILTER (WHERE bucket <> 'above') AS INTEGER) AS kept
           FROM p)
SELECT 'typed' AS stage, typed AS observed, CAST(16 AS INTEGER) AS expected,
       CASE WHEN typed = 16 THEN 'equal' WHEN typed > 16 THEN 'above' ELSE 'below' END AS status
FROM w
UNION ALL
SELECT 'after_column_drop', kept, kept, 'equal' FROM w
"""
