"""Crawl pages as a stream: distinct typed offers and running reports.

The stream reuses the batch operators. Offers are flattened and typed,
projected to the fixed silver columns (a stream has no up-front null
profile), offers with a null or NaN in any of them are dropped, and one row
is kept per distinct offer for the whole life of the stream, however far
apart the copies arrive. Each offer is looked up in one state, which holds a
digest of each distinct offer instead of its twelve columns, spread over the
shuffle partitions. Where single offers come in very many copies, a first step
can reduce them in several tasks (``salt_buckets``), at the price of a second
state. State grows with the distinct offers for the whole life of the stream, so
it is kept on local disk by the RocksDB state store instead of in the JVM heap,
unless the session names another store.

Progress and state live in checkpoint folders, and the offer sink is
Spark's file sink, whose commit log makes every micro-batch land exactly
once: a stopped stream restarted with the same folders neither loses nor
repeats an offer. For systems that follow changes, a report over the committed
offers can append the rows each micro-batch changed to a change log, whose
current state is the latest row per key. Reports that are only read are kept
without a log, in ``innflow.streaming.current``. Nothing is ever rewritten or
deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from innflow.functions.numeric import checked_int, price_sum, round_half_away
from innflow.operators.offers import typed_offers
from innflow.operators.quality import drop_null_rows
from innflow.plans.cleaning import typed_offers_sql
from innflow.schemas import DOCUMENT_SCHEMA, SILVER_COLUMNS
from innflow.session import STREAMING_CONF, new_workspace
from innflow.sources.tables import read_table

ROCKSDB_PROVIDER = STREAMING_CONF["spark.sql.streaming.stateStore.providerClass"]


def page_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Crawl pages arriving as Parquet files in ``folder`` (schema taken from the files)."""
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    return reader.schema(schema).parquet(folder)


def document_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.json", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Crawl pages of JSON documents arriving in a landing folder (declared schema).

    Only complete files matching ``file_glob`` are picked up (so '.json.tmp'
    uploads and markers are ignored); each page carries its document's path
    as ``file_path``.
    """
    reader = (
        spark.readStream.schema(DOCUMENT_SCHEMA)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", file_glob)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    docs = reader.json(folder)
    return docs.select(
        F.col("_metadata.file_path").alias("file_path"), F.explode("root.page").alias("page")
    ).select("file_path", F.col("page.pageurl").alias("pageurl"), F.col("page.record").alias("record"))


def offer_digest() -> Column:
    """SHA-256 of an offer's silver columns, none of them null: equal for equal offers only."""
    exact = {"crawled_date": F.unix_micros("crawled_date"), "room_type_price": F.col("room_type_price") + F.lit(0.0)}  # -0.0 is 0.0
    texts = [exact.get(c, F.col(c)).cast("string") for c in SILVER_COLUMNS]
    # Lengths keep the columns apart, whatever characters they hold.
    return F.unhex(F.sha2(F.concat(*[part for t in texts for part in (F.octet_length(t).cast("string"), F.lit(":"), t)]), 256))


def distinct_offers(pages: DataFrame, salt_buckets: int = 0) -> DataFrame:
    """Typed offers in the silver columns, without nulls or NaN, one row per distinct offer.

    With ``salt_buckets`` above 1 the copies are first reduced per input
    partition bucket (see the module notes); 0 or 1 deduplicates in one step.
    """
    typed = drop_null_rows(typed_offers(pages).select(*SILVER_COLUMNS), SILVER_COLUMNS)
    named = typed.withColumn("__digest", offer_digest())
    if salt_buckets > 1:
        bucket = F.pmod(F.spark_partition_id(), F.lit(salt_buckets))
        named = named.withColumn("__bucket", bucket).dropDuplicates(["__digest", "__bucket"]).drop("__bucket")
    return named.dropDuplicates(["__digest"]).drop("__digest")


def running_revenue(offers: DataFrame) -> DataFrame:
    """Revenue per exact (hotel_id, hotel_name) over the offers seen so far."""
    return (
        offers.groupBy("hotel_id", "hotel_name")
        .agg(price_sum("room_type_price").alias("price_total"))
        .select(
            "hotel_id",
            "hotel_name",
            checked_int(round_half_away(F.col("price_total")), "revenue").alias("revenue"),
        )
    )


def running_monthly_bookings(offers: DataFrame) -> DataFrame:
    """Offers per exact hotel and check-in month (years pooled) seen so far."""
    return (
        offers.groupBy("hotel_id", "hotel_name", F.month("checkin_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("bookings"))
        .select("hotel_id", "hotel_name", "month", "bookings")
    )


def start_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state is kept by RocksDB, unless the session names another state store."""
    unset = [key for key in STREAMING_CONF if spark.conf.get(key, None) is None]
    for key in unset:
        spark.conf.set(key, STREAMING_CONF[key])
    try:
        return writer.start()  # a query keeps the settings that it started with
    finally:
        for key in unset:
            spark.conf.unset(key)


def start_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet file sink, exactly once per micro-batch."""
    writer = df.writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_on_disk(df.sparkSession, writer)


def start_change_log(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every changed row of a streaming aggregate, tagged with its micro-batch id.

    Nothing is rewritten or deleted. A micro-batch replayed after a failure
    appends the same rows again under the same id, which
    :func:`latest_rows` reads as one.
    """

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    writer = df.writeStream.outputMode("update").foreachBatch(append_changes)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current state of a change log: per key, the row of the latest micro-batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("latest")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col("latest")[c].alias(c) for c in values])


@dataclass(frozen=True)
class StreamFolders:
    """Sink and checkpoint folders of the offer stream and its reports."""

    root: str

    @property
    def offers(self) -> str:
        return f"{self.root}/offers"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"


def ingest(
    spark: SparkSession,
    source_folder: str,
    folders: StreamFolders,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    documents: bool = False,
) -> DataFrame:
    """Run the offer stream over everything available, then return the sink's rows.

    The source is Parquet page tables, or crawl JSON documents when
    ``documents`` is set. ``max_files_per_trigger`` bounds each micro-batch.
    """
    source = document_stream if documents else page_stream
    start_append(
        distinct_offers(source(spark, source_folder, file_glob, max_files_per_trigger)),
        folders.offers,
        folders.checkpoint("offers"),
    ).awaitTermination()
    return spark.read.parquet(folders.offers)


def offers_stream(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The committed distinct offers, read as a stream (only committed files are seen)."""
    schema = spark.read.parquet(folders.offers).schema
    return spark.readStream.schema(schema).parquet(folders.offers)


def maintain_report(
    spark: SparkSession, folders: StreamFolders, name: str, build, keys: list[str]
) -> DataFrame:
    """Bring a running report up to date with the committed offers; return its rows."""
    start_change_log(
        build(offers_stream(spark, folders)), folders.report(name), folders.checkpoint(name)
    ).awaitTermination()
    return latest_rows(spark, folders.report(name), keys)


# ---------------------------------------------------------------- jobs


def _crawl_stream_folders(spark: SparkSession, tables_dir: str, purpose: str) -> StreamFolders:
    read_table(spark, tables_dir, "crawl_pages").schema  # fail early if the table is missing
    return StreamFolders(new_workspace(spark, purpose))


def table_glob(tables_dir: str) -> str:
    """crawl_pages as a pattern, which a stream reads from a single file and from a folder of files."""
    return f"{tables_dir.rstrip('/')}/{{crawl_pages.parquet}}"


def stream_offer_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream crawl_pages into distinct typed offers with the silver columns."""
    folders = _crawl_stream_folders(spark, tables_dir, "stream-ingest")
    return ingest(spark, table_glob(tables_dir), folders).select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- SQL statements
#
# The final results of the streams as plain batch SQL (DuckDB dialect) over a
# table named crawl_pages; the tests compare the streams against them.


def _stream_offers_sql() -> str:
    cols = ", ".join(SILVER_COLUMNS)
    no_nulls = " AND ".join(f"{c} IS NOT NULL" for c in SILVER_COLUMNS)
    return f"SELECT DISTINCT {cols} FROM ({typed_offers_sql()}) WHERE {no_nulls} AND NOT isnan(room_type_price)"


STREAM_OFFER_INGEST_SQL = _stream_offers_sql()

STREAM_HOTEL_REVENUE_SQL = f"""
SELECT hotel_id, hotel_name, CAST(round(sum(room_type_price)) AS INTEGER) AS revenue
FROM ({STREAM_OFFER_INGEST_SQL}) GROUP BY hotel_id, hotel_name
"""

STREAM_MONTHLY_BOOKINGS_SQL = f"""
SELECT hotel_id, hotel_name, CAST(month(checkin_date) AS INTEGER) AS month, count(*) AS bookings
FROM ({STREAM_OFFER_INGEST_SQL}) GROUP BY hotel_id, hotel_name, month(checkin_date)
"""
