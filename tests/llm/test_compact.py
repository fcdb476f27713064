"""Compressed texts come back as they were."""

import os

import numpy as np
import pyarrow as pa

from innflow.llm.compact import compress, compress_texts, expand_texts, expanded_pieces
from innflow.llm.words import pieces


def test_texts_survive_the_round_trip(spark):
    rows = [(1, "a b c"), (2, ""), (3, None), (4, "żółć 中文 " * 50_000), (4, "a b c"), (None, "\x00\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = compress_texts(docs)
    assert dict(packed.dtypes)["text"] == "binary"
    assert sorted(map(tuple, expand_texts(packed).collect()), key=str) == sorted(rows, key=str)


def test_pieces_follow_the_size_of_the_restored_text():
    texts = [b"x" * 600, b"y" * 600, b"z" * 5000, None, b"w"]
    batch = pa.RecordBatch.from_arrays([compress(texts)], names=["text"])
    pieces = [p.column("text").to_pylist() for p in expanded_pieces([batch], limit=1300)]
    assert [len(p) for p in pieces] == [2, 1, 2]
    assert [t for p in pieces for t in p] == [t and t.decode() for t in texts]


def test_memory_of_freed_arrays_is_given_back_after_the_last_piece():
    def resident():
        with open("/proc/self/statm") as figures:
            return int(figures.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    arrays = [np.ones(12_000) for _ in range(3000)]  # 288 MB, each too small for a mapping of its own
    del arrays[:-1]
    before = resident()
    assert list(pieces(iter([]), "text")) == []
    assert before - resident() > 100_000_000

