"""Crawl pages: reading crawl documents and the flat "page form".

A crawl document is one multi-line JSON object ``{"root": {"page": [...]}}``.
Each page holds a ``pageurl`` and a ``record`` whose ``room_type`` list holds
the room offers. Documents are read with a declared schema (no inference
pass) and many files in parallel, one task per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.schemas import DOCUMENT_SCHEMA, RECORD_FIELDS, ROOM_FIELDS


def read_crawl_documents(
    spark: SparkSession,
    paths: str | Sequence[str],
    rebalance: bool = False,
    infer_schema: bool = False,
) -> DataFrame:
    """Page records of crawl documents: file_path, pageurl, record.

    ``file_path`` is the document's own location. A document that does not
    parse fails the job. The declared schema is used unless ``infer_schema``
    asks Spark to infer one (an extra pass over the files; inferred fields come
    back in alphabetical order, so they are addressed by name only).
    ``rebalance`` spreads the pages of a few very large documents over the
    cluster before further work.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("multiLine", "true").option("mode", "FAILFAST")
    if not infer_schema:
        reader = reader.schema(DOCUMENT_SCHEMA)
    docs = reader.json(paths)
    pages = docs.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.explode("root.page").alias("page"),
    ).select("file_path", F.col("page.pageurl").alias("pageurl"), F.col("page.record").alias("record"))
    return pages.hint("rebalance") if rebalance else pages


def page_form(pages: DataFrame) -> DataFrame:
    """Pages with record fields as columns and room fields as parallel arrays.

    The i-th element of every room array belongs to the i-th room. A null room
    list gives null arrays, an empty list empty arrays, a null record nulls in
    all fifteen fields, a null room null at its position.
    """
    rooms = F.col("record.room_type")
    return pages.select(
        "file_path",
        "pageurl",
        *[F.col("record")[f].alias(f) for f in RECORD_FIELDS],
        *[F.transform(rooms, _field(f)).alias(f) for f in ROOM_FIELDS],
    )


def _field(name: str):
    return lambda room: room[name]
