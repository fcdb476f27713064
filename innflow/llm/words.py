"""Words of many texts at once, as NumPy arrays inside a task.

A word is a longest run of bytes other than space and \\t \\n \\v \\f \\r. Texts arrive as one
Arrow string column; its words are described by their byte bounds and 64-bit hashes, so
that counting, comparing and windowing need no Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.Generator(np.random.PCG64(20190601))
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[WHITE] = 0
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 20
# Bytes of text that a task works on at once; arrays over them take many times as much.
PIECE = 1 << 20


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of consecutive texts; text i has the words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def release_memory() -> None:
    """Give back what freed texts and arrays took, as the worker process goes on to other tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc keeps freed arrays otherwise
        trim(0)


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = PIECE) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each piece has about ``limit`` bytes of text.

    A longer text stays whole, in a piece of its own. Empty batches are left out.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(np.asarray(lengths, dtype=np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, upto - at)
            at = upto
    release_memory()


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return Texts(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def spans(data: np.ndarray, inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of ``inside`` bytes that cross no bound."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    cut[1:-1] |= inside[1:] != inside[:-1]
    return np.flatnonzero(inside & cut[:-1]), np.flatnonzero(inside & cut[1:]) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray = _BYTE) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(start), np.uint64)
    if not len(start):
        return out
    power = np.cumprod(np.full(int((end - start).max()), _STEP | np.uint64(1)))
    at = 0
    while at < len(start):
        upto = max(at + 1, int(np.searchsorted(end, start[at] + _CHUNK, "right")))
        lengths = end[at:upto] - start[at:upto]
        heads = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
        values = table[data[place + np.repeat(start[at:upto], lengths)]] * power[place]
        out[at:upto] = np.add.reduceat(values, heads)
        at = upto
    return mix(out)


def words_of(texts: Texts, fold_case: bool = False) -> Words:
    """Bounds and hashes of all words; ``fold_case`` hashes A-Z as a-z."""
    start, end = spans(texts.data, ~WHITE[texts.data], texts.bounds)
    hashes = hash_spans(texts.data, start, end, _FOLDED if fold_case else _BYTE)
    return Words(start, end, np.searchsorted(start, texts.bounds), hashes)


def windows(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive values within a text.

    Returns the hashes, the index of each run's first value, and per text the index of
    its first run. A text with fewer values has none.
    """
    counts = np.maximum(np.diff(first) - width + 1, 0)
    begin = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = total * _STEP + values[at + k]
    return mix(total), at, begin
