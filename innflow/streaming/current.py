"""Running reports kept in a stream's own state and read from there.

The committed distinct offers are added up as a streaming aggregation whose only result is its
state. A report reads that state, so neither a micro-batch nor a report costs more the more
batches came before; both grow with the number of groups alone. The checkpoint holds the state
together with the progress it stands for, so a restarted stream loses and repeats nothing. It is kept
on local disk, since a report by listing has about as many groups as there are pages.
All sums combine map-side first: one hotel or listing with very many offers sends one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.functions.numeric import checked_int, round_half_away
from innflow.operators.reports import HOTEL_KEYS
from innflow.session import new_workspace
from innflow.streaming.offers import STREAM_OFFER_INGEST_SQL, StreamFolders, ingest, offers_stream, start_on_disk, table_glob

_UNIT = float(2**30)
# What the state holds for each group, in the order of the sums below. Spark keeps a flag beside
# a decimal sum that says whether anything was added.
_STATE = "struct<offers: bigint, units: decimal(38,0), no_units: boolean, rest: double>"


def offer_sums(offers: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Number of offers and their prices per group, as sums that add up in any order.

    Prices count in units of 2**-30, which most are whole multiples of; those too large for such
    units are added up apart.
    """
    price = F.col("room_type_price").cast("double")
    units = (price * F.lit(_UNIT)).try_cast("decimal(28,0)")
    named = offers.select(*keys, "room_type_price")  # the state names its keys after columns
    return named.groupBy(*named.columns[:-1]).agg(
        F.count(F.lit(1)).alias("offers"),
        F.sum(units).alias("units"),
        F.sum(F.when(units.isNull(), price).otherwise(0.0)).alias("rest"),
    )


def _revenue() -> Column:
    total = F.coalesce(F.sum("units").cast("double") / F.lit(_UNIT), F.lit(0.0)) + F.sum("rest")
    return checked_int(round_half_away(total), "revenue").alias("revenue")


def keep_sums(
    spark: SparkSession, folders: StreamFolders, name: str, keys: Sequence[str | Column]
) -> DataFrame:
    """Add the offers committed since the last call to the sums called ``name``; all groups so far.

    Columns: the keys, offers, units, rest. A call with other keys needs another name.
    """
    sums = offer_sums(offers_stream(spark, folders), keys)
    checkpoint = folders.checkpoint(name)
    writer = sums.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    start_on_disk(spark, writer.trigger(availableNow=True)).awaitTermination()
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", F.col("value").cast(_STATE).alias("value")).select(
        *sums.columns[: len(keys)], "value.offers", "value.units", "value.rest"
    )


def current_revenue(sums: DataFrame) -> DataFrame:
    """Offers and revenue per hotel, each listing counting with its latest crawl only.

    ``sums`` are per uniq_id, crawled_date, hotel_id and hotel_name. A hotel whose listings have
    all moved elsewhere has no row.
    """
    latest = sums.groupBy("uniq_id").agg(F.max("crawled_date").alias("crawled_date"))
    return (
        sums.join(latest, ["uniq_id", "crawled_date"])
        .groupBy(*HOTEL_KEYS)
        .agg(F.sum("offers").alias("offers"), _revenue())
    )


def _ingested(spark: SparkSession, tables_dir: str, purpose: str) -> StreamFolders:
    folders = StreamFolders(new_workspace(spark, purpose))
    ingest(spark, table_glob(tables_dir), folders)
    return folders


def stream_hotel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running revenue per hotel over the streamed distinct offers."""
    folders = _ingested(spark, tables_dir, "stream-revenue")
    return keep_sums(spark, folders, "hotel_sums", HOTEL_KEYS).groupBy(*HOTEL_KEYS).agg(_revenue())


def stream_monthly_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running offer count per hotel and check-in month over the streamed distinct offers."""
    folders = _ingested(spark, tables_dir, "stream-monthly")
    keys = [*HOTEL_KEYS, F.month("checkin_date").alias("month")]
    return keep_sums(spark, folders, "month_sums", keys).select(
        *HOTEL_KEYS, "month", F.col("offers").alias("bookings")
    )


LISTING_KEYS = ["uniq_id", "crawled_date", *HOTEL_KEYS]


def stream_current_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and revenue per hotel while crawls stream in, a listing's newer crawl replacing its older one."""
    folders = _ingested(spark, tables_dir, "stream-current")
    return current_revenue(keep_sums(spark, folders, "listing_sums", LISTING_KEYS))


# The same result as plain batch SQL (DuckDB dialect) over a table named crawl_pages.

STREAM_CURRENT_REVENUE_SQL = f"""
WITH o AS ({STREAM_OFFER_INGEST_SQL}),
     l AS (SELECT uniq_id, max(crawled_date) AS crawled_date FROM o GROUP BY uniq_id)
SELECT hotel_id, hotel_name, count(*) AS offers, CAST(round(sum(room_type_price)) AS INTEGER) AS revenue
FROM o JOIN l USING (uniq_id, crawled_date) GROUP BY hotel_id, hotel_name
"""
