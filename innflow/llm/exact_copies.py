"""Exact duplicates of texts, screened by static filters of what is already stored.

Texts are equal when they are identical after lower-casing A-Z; a null text counts as
empty. A snapshot of stored documents never changes, so each of its buckets carries a
binary fuse filter of its digests. An incoming batch is first grouped by digest on its own;
its distinct digests then pass the filters, and only the few that may be stored go on to
the exact join. Texts that share a digest are compared byte for byte; a table of bits, of one size
for any corpus, tells every task which texts may share theirs, so that most texts never move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innflow.llm import binary_fuse
from innflow.llm.compact import compress, compressed_schema, expand_texts, with_compressed_text
from innflow.llm.stages import beside_other_columns
from innflow.llm.words import pieces, texts_of
from innflow.session import new_workspace
from innflow.sources.tables import read_table

DIGEST = "_text_digest"
KEYS_PER_FILTER = 1 << 18
# Bits that mark shared digests; 8 MB go to every task.
MARK_BITS = 26
_BITMAP_BITS = 8 * 4096


def _normal_texts(column: pa.Array) -> list[bytes]:
    data, bounds = texts_of(column)
    return [data[a:b].tobytes().lower() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _digests(normal: list[bytes]) -> pa.Array:
    return pa.array([hashlib.sha256(x).digest() for x in normal], pa.binary())


def mark_digests(digests: DataFrame) -> np.ndarray:
    """A table of bits in which each digest of the column ``digest`` has its place.

    Spark sets the bits. The more digests there are, the more others share a set bit; an exact
    join follows, so that costs time and never a result.
    """
    place = F.shiftright(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), 32 - MARK_BITS) + 1
    number, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    rows = digests.select(number.alias("number"), bit.alias("bit")).groupBy("number").agg(F.bitmap_construct_agg("bit").alias("bits"))
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for row in rows.collect():
        at = (row["number"] - 1) * _BITMAP_BITS // 8
        marks[at : at + _BITMAP_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return marks


def _marked(digests: pa.Array, marks: np.ndarray) -> pa.Array:
    """Whether each digest has a set bit."""
    place = np.frombuffer(b"".join(x[:4] for x in digests.to_pylist()), ">u4").astype(np.int64) >> (32 - MARK_BITS)
    return pa.array((marks[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool))


def with_digest(docs: DataFrame, marks: Broadcast) -> DataFrame:
    """The documents that may share their text with another: SHA-256 of the normalised text added, text compressed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            digests = _digests(_normal_texts(batch.column("text")))
            shared = _marked(digests, marks.value)
            packed = with_compressed_text(batch.filter(shared))
            yield pa.RecordBatch.from_arrays([*packed.columns, digests.filter(shared)], names=[*packed.schema.names, DIGEST])

    return docs.mapInArrow(run, T.StructType([*compressed_schema(docs.schema), T.StructField(DIGEST, T.BinaryType())]))


def without_marked(docs: DataFrame, marks: Broadcast) -> DataFrame:
    """The documents whose text no other has; they stay where they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            shared = _marked(_digests(_normal_texts(batch.column("text"))), marks.value)
            yield batch.filter(pc.invert(shared))

    return docs.mapInArrow(run, docs.schema)


def text_digests(docs: DataFrame) -> DataFrame:
    """The SHA-256 of each normalised text: doc_id, digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            digests = _digests(_normal_texts(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), digests], names=["doc_id", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, digest binary")


def shared_texts(docs: DataFrame, marks: Broadcast) -> DataFrame:
    """Texts that may be shared: digest, normal_text (compressed)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            normal = _normal_texts(batch.column("text"))
            digests = _digests(normal)
            shared = _marked(digests, marks.value)
            packed = compress(x for x, kept in zip(normal, shared.to_pylist(), strict=True) if kept)
            yield pa.RecordBatch.from_arrays([digests.filter(shared), packed], names=["digest", "normal_text"])

    return docs.select("text").mapInArrow(run, "digest binary, normal_text binary")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def _keys(table: pa.Table) -> np.ndarray:
    """The first eight bytes of each digest."""
    digests = b"".join(x[:8] for x in table.column("digest").to_pylist())
    return np.frombuffer(digests, np.uint64)


def _build_filter(table: pa.Table) -> pa.Table:
    keys = np.unique(_keys(table))
    seed, prints = binary_fuse.build(keys)
    return pa.table(
        {"bucket": table.column("bucket")[:1], "size": [len(keys)], "seed": [seed], "prints": pa.array([prints], pa.binary())}
    )


def _screen(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    incoming = incoming.select(["digest", "copies", "last_id"])
    if not filters.num_rows:
        return incoming.slice(0, 0)
    held = filters.to_pylist()[0]
    hit = binary_fuse.contains(_keys(incoming), held["size"], held["seed"], held["prints"])
    return incoming.filter(pa.array(hit))


class Snapshot:
    """Digests of stored documents with their filters, written once and never changed."""

    def __init__(self, digests: DataFrame, folder: str):
        """``digests`` has the columns digest, copies, last_id, each digest once."""
        spark = digests.sparkSession
        digests.write.parquet(f"{folder}/digests")
        self.digests = spark.read.schema(digests.schema).parquet(f"{folder}/digests")
        self.buckets = self.digests.count() // KEYS_PER_FILTER + 1
        (
            self.digests.select("digest", _bucket(self.buckets).alias("bucket"))
            .groupBy("bucket")
            .applyInArrow(_build_filter, "bucket long, size long, seed long, prints binary")
            .write.parquet(f"{folder}/filters")
        )
        self.filters = spark.read.parquet(f"{folder}/filters")

    def stored(self, batch: DataFrame) -> DataFrame:
        """The distinct digests of a batch that the snapshot holds, with both sides' figures."""
        maybe = (
            batch.withColumn("bucket", _bucket(self.buckets))
            .groupBy("bucket")
            .cogroup(self.filters.groupBy("bucket"))
            .applyInArrow(_screen, batch.schema)
        )
        old = self.digests.select("digest", F.col("copies").alias("old_copies"), F.col("last_id").alias("old_last_id"))
        return maybe.join(old, "digest")


def group_by_digest(digests: DataFrame) -> DataFrame:
    """Each digest once, with its number of rows and largest id."""
    return digests.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.max("doc_id").alias("last_id"))


def copy_groups(docs: DataFrame, rows: DataFrame, is_stored: Column, folder: str) -> DataFrame:
    """The digests that more than one document has: digest, copies, last_id.

    ``rows`` has doc_id and digest of every document of ``docs``. Rows for which ``is_stored``
    holds form the snapshot, the others the incoming batch.
    """
    snapshot = Snapshot(group_by_digest(rows.filter(is_stored)), folder)
    batch = group_by_digest(rows.filter(~is_stored))
    stored = snapshot.stored(batch)
    figures = (
        snapshot.digests.unionByName(batch.join(stored, "digest", "left_anti"))
        .filter("copies > 1")
        .join(stored.select("digest"), "digest", "left_anti")
        .unionByName(
            stored.select(
                "digest",
                (F.col("copies") + F.col("old_copies")).alias("copies"),
                F.greatest("last_id", "old_last_id").alias("last_id"),
            )
        )
    )
    figures.write.parquet(f"{folder}/groups")
    groups = docs.sparkSession.read.schema(figures.schema).parquet(f"{folder}/groups")
    return groups.join(_compared(docs, groups), "digest").select(
        "digest",
        F.when(F.col("equal"), F.col("copies"))
        .otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long"))
        .alias("copies"),
        "last_id",
    )


def _compared(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Whether the least and the greatest text of each shared digest, in byte order, are equal.

    Texts without a marked digest stay behind. Each task first brings its copies of a text down to
    one, so a very frequent text moves once for each task, compressed. The join is a merge join at every size, since neither side
    has a bound.
    """
    marks = docs.sparkSession.sparkContext.broadcast(mark_digests(groups))
    return (
        shared_texts(docs, marks)
        .groupBy("digest")
        .agg(F.min("normal_text").alias("least"), F.max("normal_text").alias("greatest"))
        .join(groups.select("digest").hint("merge"), "digest", "left_semi")
        .select("digest", (F.col("least") == F.col("greatest")).alias("equal"))
    )


def find_exact_copies(docs: DataFrame, is_stored: Column | None = None) -> DataFrame:
    """Each document with the copy that stays: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays; a null doc_id counts as the
    smallest. ``is_stored`` (over doc_id) says which documents were stored before; the
    default takes one half by the hash of the id. It decides which digests are screened, not
    the result. Repeated rows are each returned. An empty table gives an empty result.
    """
    folder = new_workspace(docs.sparkSession, "exact-copies")
    if is_stored is None:
        is_stored = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    docs = docs.select("doc_id", "text")
    text_digests(docs).write.parquet(f"{folder}/rows")
    rows = docs.sparkSession.read.parquet(f"{folder}/rows")
    groups = copy_groups(docs, rows, is_stored, folder)
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("last_id"))
    return rows.join(groups, "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row for each distinct text, all columns kept.

    Rows that repeat both id and text are reduced to one of them. An empty table stays empty.
    """
    return beside_other_columns(docs, _without_copies)


def _without_copies(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    folder = new_workspace(spark, "exact-copies")
    (
        find_exact_copies(docs)
        .filter("kept AND group_size > 1")
        .groupBy(F.unhex("text_sha256").alias(DIGEST), F.col("keep_id").alias("_keep_id"))
        .agg(F.count(F.lit(1)).alias("_repeats"))
        .write.parquet(f"{folder}/keepers")
    )
    keepers = spark.read.parquet(f"{folder}/keepers")
    marks = spark.sparkContext.broadcast(mark_digests(keepers.select(F.col(DIGEST).alias("digest"))))
    tagged = with_digest(docs, marks).join(keepers.hint("merge"), DIGEST, "left")
    stays = tagged.filter(
        F.col("_repeats").isNull() | (F.col("_repeats") == 1) & F.col("doc_id").eqNullSafe(F.col("_keep_id"))
    )
    if not keepers.filter("_repeats > 1").isEmpty():
        repeated = tagged.filter((F.col("_repeats") > 1) & F.col("doc_id").eqNullSafe(F.col("_keep_id")))
        stays = stays.unionByName(repeated.dropDuplicates([DIGEST]))
    return without_marked(docs, marks).unionByName(expand_texts(stays.select(*docs.columns)))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents of a table folder."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"))
