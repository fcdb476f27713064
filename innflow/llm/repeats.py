"""Removing passages that an earlier document already has.

Words are combined into larger symbols by recompression: in each round, runs of one symbol and
then neighbouring symbols of two kinds are joined, and the name of the new symbol depends on its
content alone. So a passage is cut in the same way wherever it occurs, except near its ends.
After some rounds most symbols span more than a window of thirteen words. Where an earlier
document has the same symbol, all windows inside are repeats, found and confirmed at once.

Windows at the edges of a long repeat, and short repeats, lie in no shared symbol. For them, the
cuts of the first two rounds serve: each window contains one with eight words behind it, its
anchor.

Documents are dealt into shards. Shards first exchange the names of their long symbols and short
forms of their anchors; only windows that no symbol has settled and whose anchor is shared are then
compared in full. Symbols and windows are compared by two independent hashes of 96 bits together,
so that even in 10**13 windows no two different ones are likely to be taken for equal. A passage
counts once for each shard, however many documents have it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.llm.words import Texts, Words, mix, texts_of, windows, words_of
from innflow.sources.tables import read_table

WINDOW = 13
ANCHOR = 8
SHARD_LETTERS = 8 << 20
BUCKET_LETTERS = 24 << 20
# Symbols of this many words join no further pair, so that a passage of some length has whole ones.
LONG = 24
ROUNDS = 12
_LAST = np.iinfo(np.int64).max
_STEP = np.uint64(0x9E3779B97F4A7C15)
_OTHER_STEP = np.uint64(0xD6E8FEB86659FD93)


def cuts(words: Words) -> np.ndarray:
    """Whether a symbol starts at each word after two rounds of pairing; symbols have up to four words."""
    start = np.arange(len(words.hashes))
    name = words.hashes
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for _ in range(2):
        kind = (mix(name) & np.uint64(1)).astype(bool)
        pair = np.append(kind[:-1] & ~kind[1:] & (owner[start[:-1]] == owner[start[1:]]), False)[: len(name)]
        alone = np.ones(len(name), bool)
        alone[1:] = ~pair[:-1]
        joined = np.where(pair, mix(name * _STEP + np.roll(name, -1)), name)
        start, name = start[alone], joined[alone]
    out = np.zeros(len(words.hashes), bool)
    out[start] = True
    return out


def anchored_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and anchor of each window.

    The anchor is the least hash of the eight words behind a cut, among the cuts at the third to
    sixth word. Whether there is a cut depends on two words on either side, all in the window.
    """
    hashes, at, _ = windows(words.hashes, words.first, WINDOW)
    behind, place, _ = windows(words.hashes, words.first, ANCHOR)
    value = np.full(len(words.hashes), np.iinfo(np.uint64).max)
    value[place] = behind
    value[~cuts(words)] = np.iinfo(np.uint64).max
    return hashes, at, np.minimum.reduce([value[at + k] for k in range(2, WINDOW - ANCHOR + 1)])


def second_hashes(words: Words, at: np.ndarray) -> np.ndarray:
    """Another hash, of 32 bits, of the windows that start at the given words."""
    total = np.zeros(len(at), np.uint64)
    for k in range(WINDOW):
        total = mix(total + words.hashes[at + k]) * _OTHER_STEP
    return (total >> np.uint64(32)).astype(np.uint32)


def span_hashes(words: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash, of 32 bits, of the words from each start to its end, whatever symbols they form."""
    count = len(words.hashes)
    back = np.uint64(pow(int(_OTHER_STEP), -1, 1 << 64))
    power = np.cumprod(np.concatenate(([np.uint64(1)], np.full(count, _OTHER_STEP))))
    total = np.concatenate(([np.uint64(0)], np.cumsum(words.hashes * power[:-1])))
    shift = np.cumprod(np.concatenate(([np.uint64(1)], np.full(count, back))))
    return (mix((total[end] - total[start]) * shift[start]) >> np.uint64(32)).astype(np.uint32)


def long_symbols(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and name of the symbols that span a window or more after all rounds."""
    start, name = np.arange(len(words.hashes)), words.hashes
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for number in range(ROUNDS):
        run = np.ones(len(name), bool)
        run[1:] = (name[1:] != name[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(run)
        times = np.diff(first, append=len(name))
        start, name, owner = start[first], name[first], owner[first]
        name = np.where(times > 1, mix(name * _OTHER_STEP + times.astype(np.uint64)), name)
        small = np.diff(start, append=len(words.hashes)) < LONG
        kind = (mix(name + np.uint64(number)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(name), bool)
        pair[:-1] = (kind & small)[:-1] & (~kind & small)[1:] & (owner[1:] == owner[:-1])
        alone = np.ones(len(name), bool)
        alone[1:] = ~pair[:-1]
        name = np.where(pair, mix(name * _STEP + np.roll(name, -1)), name)
        start, name, owner = start[alone], name[alone], owner[alone]
    end = np.append(start[1:], len(words.hashes))[: len(start)]
    wide = end - start >= WINDOW
    return start[wide], end[wide], name[wide]


def settled_windows(words: Words, ids: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Whether the window from each word on lies in a long symbol that an earlier document has too.

    ``answers`` has the earlier documents of other shards. The earliest document with a window
    never counts as settled there, so it is still present when windows are compared.
    """
    start, end, names = long_symbols(words)
    owner = ids[np.searchsorted(words.first, start, "right") - 1]
    elsewhere, seconds, earlier, _ = _unpacked(answers, np.uint64)
    least, _ = _least_ids(
        np.concatenate((names, elsewhere)),
        np.concatenate((span_hashes(words, start, end), seconds)),
        np.concatenate((owner, earlier)),
    )
    later = owner > least[: len(owner)]
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edge, start[later], 1)
    np.add.at(edge, end[later] - WINDOW + 1, -1)
    return np.cumsum(edge[:-1]) > 0


def _documents(table: pa.Table) -> tuple[np.ndarray, Texts]:
    """Ids (null: the largest) and texts of a shard."""
    ids = table.column("doc_id").fill_null(_LAST).to_numpy()
    text = table.column("text").cast(pa.large_string()).combine_chunks()
    return ids, texts_of(text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text)


def _by_bucket(keys: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Bucket numbers with the positions of their keys."""
    number = (keys & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
    order = np.argsort(number, kind="stable")
    found, first = np.unique(number[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, first[1:]), strict=True)) if len(keys) else []


def _packed(rows: list[tuple], symbols: bool = False) -> pa.Table:
    """Rows of to, sender, keys, seconds, ids; the last three are arrays sent as bytes.

    ``symbols`` tells names of long symbols from anchors and windows.
    """
    return pa.table(
        {
            "symbols": pa.array([symbols] * len(rows), pa.bool_()),
            "to": pa.array([r[0] for r in rows], pa.int64()),
            "sender": pa.array([r[1] for r in rows], pa.int64()),
            "keys": pa.array([r[2].tobytes() for r in rows], pa.binary()),
            "seconds": pa.array([r[3].tobytes() for r in rows], pa.binary()),
            "ids": pa.array([r[4].tobytes() for r in rows], pa.binary()),
        }
    )


PACKED = "symbols boolean, to long, sender long, keys binary, seconds binary, ids binary"
_NONE = np.zeros(0, np.int64)


def _unpacked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, second hashes, ids and for each key its row; rows are in order."""
    parts = [np.frombuffer(x, kind) for x in table.column("keys").to_pylist()]
    seconds, ids = (b"".join(table.column(name).to_pylist()) for name in ("seconds", "ids"))
    keys = np.concatenate(parts) if parts else np.zeros(0, kind)
    row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return keys, np.frombuffer(seconds, np.uint32), np.frombuffer(ids, np.int64), row


def _split(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The rows about symbols and the others."""
    return table.filter(table.column("symbols")), table.filter(pc.invert(table.column("symbols")))


def _answers(table: pa.Table, row: np.ndarray, *values: np.ndarray, symbols: bool = False) -> pa.Table:
    """Send each sender the values that belong to its row; ``row`` is in order."""
    bucket, senders = table.column("to")[0].as_py() if table.num_rows else 0, table.column("sender").to_pylist()
    found, first = np.unique(row, return_index=True)
    parts = [np.split(v, first[1:]) if len(v) else [v] * len(found) for v in values]
    return _packed([(senders[k], bucket, *mine) for k, *mine in zip(found.tolist(), *parts)], symbols)


def _earlier(table: pa.Table, symbols: bool = False) -> pa.Table:
    """Tell each sender which of its symbols or windows an earlier document has, and which document."""
    hashes, seconds, ids, row = _unpacked(table, np.uint64)
    least, _ = _least_ids(hashes, seconds, ids)
    later = ids > least
    return _answers(table, row[later], hashes[later], seconds[later], least[later], symbols=symbols)


def repeated_words(docs: DataFrame) -> DataFrame:
    """Each document without the words that repeat an earlier one: doc_id, n_words, n_removed, kept_text.

    A word goes if it lies in a window of thirteen words that a document with a smaller doc_id
    has too. All windows are judged on the input. The words left are joined by one space. A
    null text has no words; a null doc_id counts as the largest; rows with the same doc_id leave each
    other alone. An empty table gives an empty result.
    """
    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards, buckets = letters // SHARD_LETTERS + 1, letters // BUCKET_LETTERS + 1
    dealt = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard")
    )

    def send_names(table: pa.Table) -> pa.Table:
        ids, texts = _documents(table)
        words = words_of(texts)
        shard = table.column("shard")[0].as_py()
        anchors = np.unique(anchored_windows(words)[2])
        short = [(b, shard, np.unique((anchors[at] >> np.uint64(32)).astype(np.uint32)), _NONE, _NONE) for b, at in _by_bucket(anchors, buckets)]
        start, end, names = long_symbols(words)
        seconds = span_hashes(words, start, end)
        least, once = _least_ids(names, seconds, ids[np.searchsorted(words.first, start, "right") - 1])
        names, seconds, least = names[once], seconds[once], least[once]
        symbols = [(b, shard, names[k], seconds[k], least[k]) for b, k in _by_bucket(names, buckets)]
        return pa.concat_tables([_packed(short), _packed(symbols, symbols=True)])

    def share_names(table: pa.Table) -> pa.Table:
        symbols, anchors = _split(table)
        keys, *_, row = _unpacked(anchors, np.uint32)
        _, same, times = np.unique(keys, return_inverse=True, return_counts=True)
        shared = times[same] > 1
        return pa.concat_tables([_answers(anchors, row[shared], keys[shared], _NONE, _NONE), _earlier(symbols, symbols=True)])

    def send_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows or not replies.num_rows:
            return _packed([])
        ids, texts = _documents(table)
        words = words_of(texts)
        hashes, at, anchors = anchored_windows(words)
        symbols, replies = _split(replies)
        keys, *_, row = _unpacked(replies, np.uint32)
        known = np.array(replies.column("sender").to_pylist(), np.uint64)[row] << np.uint64(32) | keys
        short = ((anchors & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)) << np.uint64(32) | anchors >> np.uint64(32)
        maybe = np.isin(short, known) & ~settled_windows(words, ids, symbols)[at]
        hashes, at = hashes[maybe], at[maybe]
        seconds = second_hashes(words, at)
        least, once = _least_ids(hashes, seconds, ids[np.searchsorted(words.first, at, "right") - 1])
        hashes, seconds, least = hashes[once], seconds[once], least[once]
        shard = table.column("shard")[0].as_py()
        return _packed([(b, shard, hashes[k], seconds[k], least[k]) for b, k in _by_bucket(hashes, buckets)])

    def compare_windows(table: pa.Table) -> pa.Table:
        return _earlier(table)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept_text": pa.array([], pa.string())})
        ids, texts = _documents(table)
        words = words_of(texts)
        hashes, at, _ = windows(words.hashes, words.first, WINDOW)
        owner = ids[np.searchsorted(words.first, at, "right") - 1]
        symbols, replies = _split(replies)
        elsewhere, seconds, earlier, _ = _unpacked(replies, np.uint64)
        least, _ = _least_ids(
            np.concatenate((hashes, elsewhere)), np.concatenate((second_hashes(words, at), seconds)), np.concatenate((owner, earlier))
        )
        repeated = at[(owner > least[: len(at)]) | settled_windows(words, ids, symbols)[at]]
        edge = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(edge, repeated, 1)
        np.add.at(edge, repeated + WINDOW, -1)
        gone = np.cumsum(edge[:-1]) > 0
        removed = np.concatenate(([0], np.cumsum(gone)))[words.first]
        kept = []
        data = texts.data.tobytes()
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            left = np.flatnonzero(~gone[a:b]) + a
            kept.append(b" ".join([data[i:j] for i, j in zip(words.start[left].tolist(), words.end[left].tolist(), strict=True)]))
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_words": pa.array(np.diff(words.first)),
                "n_removed": pa.array(np.diff(removed)),
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    by_shard = dealt.groupBy("shard")
    shared = by_shard.applyInArrow(send_names, PACKED).groupBy("to").applyInArrow(share_names, PACKED)
    candidates = by_shard.cogroup(shared.groupBy("to")).applyInArrow(send_windows, PACKED)
    earlier = candidates.groupBy("to").applyInArrow(compare_windows, PACKED).unionByName(shared.filter("symbols"))
    return by_shard.cogroup(earlier.groupBy("to")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")


def _least_ids(hashes: np.ndarray, seconds: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window the smallest id among equal ones, and the place of one window of each kind."""
    if not len(hashes):
        return ids, _NONE
    order = np.lexsort((seconds, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(seconds[order]) != 0)
    first = np.flatnonzero(new)
    least = np.empty_like(ids)
    least[order] = np.minimum.reduceat(ids[order], first)[np.cumsum(new) - 1]
    return least, order[first]


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents of a table folder, as the digest of the text kept."""
    found = repeated_words(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
