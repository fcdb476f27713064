"""Packing tokenized documents into as few training sequences as possible.

Only lengths decide how well documents fill a sequence, and there are no more lengths than
a sequence has tokens. So the packing is planned on the number of pieces of each length:
around the longest piece left, a branch-and-bound search completes the sequence, and the
filling found is used as often as its pieces last. Spark then deals the pieces out.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.llm.running import running_total
from innflow.llm.words import pieces as text_pieces
from innflow.session import new_workspace
from innflow.sources.tables import read_table

SEQUENCE = 2048
END_OF_TEXT = 0
# The split pattern that belongs to this kind of byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file whose merges are in the order of their ids.

    Such files write each byte as a printable character: printable Latin-1 bytes stand for
    themselves, the others follow from code point 256 on.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        model = json.load(file)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if [model["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
        raise ValueError(f"{tokenizer_json}: the merges are not in the order of their ids")
    tokens = [t for t, i in model["vocab"].items() if i < 256 + len(merged)]
    return {bytes(byte[c] for c in t): model["vocab"][t] for t in tokens}


def special_ids(tokenizer_json: str) -> dict[str, int]:
    """The tokenizer's added tokens, which it recognises anywhere in a text."""
    with open(tokenizer_json, encoding="utf-8") as file:
        added = json.load(file)["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError(f"{tokenizer_json}: added tokens that take in white space or need word bounds")
    return {t["content"]: t["id"] for t in added}


def tokenize_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE) -> DataFrame:
    """Token pieces of each document: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and an end-of-text id; a null text is empty. Only a longer one
    is cut, into pieces of ``capacity`` ids of which the first may be shorter. The name of a
    special token within a text becomes that token, as the tokenizer file says.
    """
    ranks, special = byte_ranks(tokenizer_json), special_ids(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        for batch in text_pieces(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), END_OF_TEXT], "<u4")
                cuts = [0, *range(len(ids) % capacity or min(capacity, len(ids)), len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    rows.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            columns = list(zip(*rows, strict=True))
            kinds = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def fullest(room: int, ascending: list[int], left: dict[int, int]) -> list[int]:
    """A choice of pieces that fills as much of ``room`` as any can, found through all reachable sums.

    Bit k of ``sums[i]`` says whether the i shortest lengths can fill exactly k.
    """
    within = (1 << room + 1) - 1
    sums = [1]
    for size in ascending:
        reached, more = sums[-1], min(left[size], room // size)
        step = 1
        while more:
            step = min(step, more)
            reached |= reached << size * step & within
            more -= step
            step *= 2
        sums.append(reached)
    total, chosen = sums[-1].bit_length() - 1, []
    for i in range(len(ascending) - 1, -1, -1):
        while not sums[i] >> total & 1:
            total -= ascending[i]
            chosen.append(ascending[i])
    return chosen


def complete(room: int, lengths: list[int], left: dict[int, int], effort: int = 2000) -> list[int]:
    """The fullest choice of pieces for the room that is left in a sequence.

    ``lengths`` are those still available, longest first. The first descent is best fit and
    gives the incumbent. A branch ends when all pieces it may still use add up to less than the
    incumbent needs. Fillings in which a longer available piece could replace the last one are
    dominated and never tried. After ``effort`` branches, the sums that lengths can reach decide.
    """
    ascending = lengths[::-1]
    together = np.cumsum([size * left[size] for size in ascending]).tolist()
    best: list[int] = []
    waste = room
    tried = 0

    def descend(chosen: list[int], room: int, longest: int) -> None:
        nonlocal best, waste, tried
        if room < waste:
            best, waste = list(chosen), room
        at = int(np.searchsorted(ascending, min(room, longest), "right"))
        full = False
        while at and waste and tried < effort:
            at -= 1
            size = ascending[at]
            if room - together[at] >= waste:
                break
            last = room - size < ascending[0]
            if chosen.count(size) < left[size] and not (last and full):
                full = full or last
                tried += 1
                descend([*chosen, size], room - size, size)

    descend([], room, room)
    return fullest(room, ascending, left) if waste and tried >= effort else best


def plan(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[int, list[int]]]:
    """How often to build which sequence, so that every piece is used once."""
    left = {size: n for size, n in counts.items() if n}
    out = []
    while left:
        lengths = sorted(left, reverse=True)
        first = lengths[0]
        left[first] -= 1
        filling = [first, *complete(capacity - first, lengths, left)]
        left[first] += 1
        times = min(left[size] // filling.count(size) for size in set(filling))
        out.append((times, filling))
        for size in filling:
            left[size] -= times
        left = {size: n for size, n in left.items() if n}
    return out


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE) -> DataFrame:
    """Each piece with its sequence and its place there: sequence_id, offset.

    Sequences have no gaps. Repeated rows are packed as often as they occur. The driver sees
    one count for each length, at most ``capacity`` of them. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "packing")
    tokenize_pieces(docs, tokenizer_json, capacity).write.parquet(f"{folder}/pieces")
    cut = spark.read.parquet(f"{folder}/pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}

    keys, sequences, offsets, shares = [], [], [], []  # one entry for each length in each kind of sequence
    used = dict.fromkeys(counts, 0)
    sequence = 0
    for times, filling in plan(counts, capacity):
        for size in sorted(set(filling), reverse=True):
            keys.append((size << 44) + used[size])
            sequences.append(sequence)
            offsets.append(sum(x for x in filling if x > size))
            shares.append(filling.count(size))
            used[size] += times * filling.count(size)
        sequence += times
    order = np.argsort(np.array(keys, np.int64))
    keys, sequences, offsets, shares = (np.array(x, np.int64)[order] for x in (keys, sequences, offsets, shares))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            key = (length << 44) + batch.column("number").to_numpy() - 1
            at = np.searchsorted(keys, key, "right") - 1
            turn = key - keys[at]
            columns = [*batch.columns[:-1], sequences[at] + turn // shares[at], offsets[at] + turn % shares[at] * length]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = running_total(
        cut.withColumns({"place": F.xxhash64("doc_id", "piece"), "one": F.lit(1)}), "length", "place", "one", "number"
    ).select(*cut.columns, "number")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in cut.dtypes)
    return numbered.mapInArrow(deal, f"{fields}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_json: str | None = None) -> DataFrame:
    """Training sequences of all documents of a table folder, one row for each piece."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_json or default_tokenizer())


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
