"""Sudden changes between crawls, judged from a small summary stored with each one.

A summary holds sketches: fixed-size digests from which the number of distinct hotels and the
price quantiles can be estimated, and which can be merged. A new crawl file is read once, to
summarise it; every comparison and every figure over several crawls comes from summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innflow.operators.offers import complete_offers
from innflow.operators.ranking import with_positions
from innflow.plans import warehouse as wh
from innflow.sources.landing import eligible_files
from innflow.sources.tables import read_table

# 2**14 registers: a standard error of 0.8 % in the number of hotels (about 16 kB a summary).
HOTEL_REGISTERS = 14
# A rank error of about 0.4 % in the median (about 20 kB a summary).
PRICE_DETAIL = 800
# Crawls are merged in blocks of this many, so that no task sees the summaries of all.
BLOCK = 256

SUMMARIES = wh.TableSpec(
    "ops",
    "crawl_summaries",
    T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("modified_at", T.TimestampType()),
            T.StructField("offers", T.LongType()),
            T.StructField("hotel_sketch", T.BinaryType()),
            T.StructField("price_sketch", T.BinaryType()),
        ]
    ),
    required=("path",),
)


def summarize(files: DataFrame, crawl_pages: DataFrame) -> DataFrame:
    """One summary for each of ``files`` (path, modified_at), from the offers of its pages.

    Offers count once per file. A file without offers has null sketches. The sketches are built
    map-side, so a file with very many offers sends one of them per task.
    """
    pages = crawl_pages.join(files.select(F.col("path").alias("file_path")), "file_path", "left_semi")
    sketches = (
        complete_offers(pages, carry=["file_path"], columns=["hotel_id", "room_type_price"])
        .groupBy(F.col("file_path").alias("path"))
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.hll_sketch_agg("hotel_id", F.lit(HOTEL_REGISTERS)).alias("hotel_sketch"),
            F.kll_sketch_agg_double(F.col("room_type_price").cast("double"), F.lit(PRICE_DETAIL)).alias("price_sketch"),
        )
    )
    return files.select("path", "modified_at").join(sketches, "path", "left").fillna(0, ["offers"])


def add_summaries(lake: wh.Lakehouse, listing: DataFrame, crawl_pages: DataFrame) -> int:
    """Store a summary of every eligible crawl file that has none yet; the number stored."""
    lake.create_if_absent([SUMMARIES])
    before = lake.read(SUMMARIES).count()
    new = eligible_files(listing).join(lake.read(SUMMARIES).select("path"), "path", "left_anti")
    lake.append(SUMMARIES, summarize(new, crawl_pages))
    return lake.read(SUMMARIES).count() - before


def _merged(order: str, *partition: str) -> list:
    """Both sketches merged over the rows up to each row."""
    rows = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return [
        F.hll_union_agg("hotel_sketch").over(rows).alias("hotels_to_here"),
        F.kll_merge_agg_double("price_sketch").over(rows).alias("prices_to_here"),
    ]


def _sketches_so_far(versions: DataFrame) -> DataFrame:
    """Per version, its sketches merged with those of all earlier ones: within blocks, then over blocks."""
    blocks = versions.withColumn("block", F.floor((F.col("version") - 1) / BLOCK))
    within = blocks.select("version", "block", *_merged("version", "block"))
    ends = within.groupBy("block").agg(
        F.max_by("hotels_to_here", "version").alias("hotel_sketch"),
        F.max_by("prices_to_here", "version").alias("price_sketch"),
    )
    earlier = ends.select((F.col("block") + 1).alias("block"), *_merged("block")).toDF("block", "hotels_before", "prices_before")
    return within.join(earlier, "block", "left").select(
        "version",
        F.when(F.col("hotels_before").isNull(), F.col("hotels_to_here"))
        .otherwise(F.hll_union("hotels_to_here", "hotels_before")).alias("hotels_all"),
        F.when(F.col("prices_before").isNull(), F.col("prices_to_here"))
        .otherwise(F.kll_sketch_merge_double("prices_to_here", "prices_before")).alias("prices_all"),
    )


def _median(sketch: str):
    filled = F.kll_sketch_get_n_double(sketch) > 0
    return F.when(filled, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))


def _hotels(sketch: str):
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")


def drift_report(summaries: DataFrame) -> DataFrame:
    """Each crawl next to the one before: estimated hotels, median price, and whether either jumped.

    A jump is a change of more than a tenth. It is null for the first crawl, and for prices also
    where one of the two crawls has none. Crawls are numbered by time, then path.
    """
    versions = with_positions(summaries, [F.col("modified_at").asc(), F.col("path").asc()], "version")
    figures = versions.select(
        "path", "version", "offers", _hotels("hotel_sketch").alias("hotels"), _median("price_sketch").alias("median_price")
    )
    before = figures.select(
        (F.col("version") + 1).alias("version"),
        F.col("hotels").alias("hotels_before"),
        F.col("median_price").alias("price_before"),
    )
    so_far = _sketches_so_far(versions).select(
        "version", _hotels("hotels_all").alias("hotels_so_far"), _median("prices_all").alias("median_so_far")
    )

    def jump(now: str, then: str):
        return F.abs(F.col(now) - F.col(then)) * 10 > F.abs(F.col(then))

    return (
        figures.join(so_far, "version")
        .join(before, "version", "left")
        .select(
            "path", "version", "offers", "hotels", "hotels_so_far", "median_price", "median_so_far",
            jump("hotels", "hotels_before").alias("hotels_jump"),
            jump("median_price", "price_before").alias("price_jump"),
        )
    )


def crawl_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise every eligible crawl file and report sudden changes in hotels or prices."""
    lake = wh.Lakehouse.fresh(spark, "drift")
    add_summaries(lake, read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "crawl_pages"))
    return drift_report(lake.read(SUMMARIES))
