"""Texts in compressed form while they move between tasks.

A job that exchanges whole documents writes all of their texts to disk once more. Each text is
compressed on its own, so a row stays whole and needs no other row to be read again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from innflow.llm.words import PIECE, pieces, release_memory


def compressed_schema(schema: T.StructType) -> T.StructType:
    """The schema with a binary ``text``."""
    return T.StructType([T.StructField(f.name, T.BinaryType() if f.name == "text" else f.dataType) for f in schema])


def _with_text(batch: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
    names = batch.schema.names
    return pa.RecordBatch.from_arrays([texts if n == "text" else c for n, c in zip(names, batch.columns, strict=True)], names=names)


def compress(texts: Iterable[bytes | None]) -> pa.Array:
    """Each text compressed; nulls stay null. Equal texts have equal compressed bytes."""
    tool = zstandard.ZstdCompressor(level=1)
    return pa.array([None if t is None else tool.compress(t) for t in texts], pa.binary())


def with_compressed_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    return _with_text(batch, compress(batch.column("text").cast(pa.large_binary()).to_pylist()))


def expanded_pieces(batches: Iterable[pa.RecordBatch], limit: int = PIECE) -> Iterator[pa.RecordBatch]:
    """The rows with their texts restored, in pieces of about ``limit`` bytes of text.

    A longer text stays whole, in a piece of its own.
    """
    tool = zstandard.ZstdDecompressor()
    for batch in batches:
        packed = batch.column("text").to_pylist()
        ends = np.cumsum([0 if t is None else zstandard.frame_content_size(t) for t in packed], dtype=np.int64)
        at = 0
        while at < len(packed):
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            texts = pa.array([None if t is None else tool.decompress(t) for t in packed[at:upto]], pa.binary())
            yield _with_text(batch.slice(at, upto - at), texts.cast(pa.string()))
            at = upto
    release_memory()


def compress_texts(docs: DataFrame) -> DataFrame:
    """The documents with a compressed ``text``, all other columns as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield with_compressed_text(batch)

    return docs.mapInArrow(run, compressed_schema(docs.schema))


def expand_texts(docs: DataFrame) -> DataFrame:
    """The documents with their texts restored."""
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == "text" else f.dataType) for f in docs.schema])
    return docs.mapInArrow(expanded_pieces, schema)
