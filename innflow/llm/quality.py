"""Rules that tell well-formed documents from junk, with an n-gram perplexity band.

Plain counts reject texts that are very short or repeat themselves. The others are scored by a
modified Kneser-Ney model of how words are spelled, over sequences of five bytes. Texts of one
language have similar perplexities; those far outside their language's band are garbled (above)
or monotonous (below).

Spark counts the sequences of all documents, and the model grows with them. So it is a table that
no task holds whole: documents are dealt into shards, and each shard looks up the sequences that
it has and keeps them as a sorted array. Only the lower order, over three bytes, goes to every
task; it has at most 2**24 entries whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innflow.llm.compact import compress_texts, compressed_schema, expand_texts, expanded_pieces
from innflow.llm.stages import beside_other_columns
from innflow.llm.words import Texts, Words, hash_spans, mix, pieces, spans, texts_of, windows, words_of
from innflow.session import new_workspace
from innflow.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
LEAST_WORDS = 50
MOST_REPEATED = 50
# Quartile distances beyond the quartiles at which a perplexity is far outside its language's band.
REACH = 2.5
LEAST_WIDTH = 0.05
SEQUENCE = 5
SHARD_LETTERS = 32 << 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)


def _per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(mask)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _within(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text."""
    return mix(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def base_counts(texts: Texts, words: Words) -> list[np.ndarray]:
    """The figures of COUNTS for each text.

    n_words; code points in words; characters of #*$%&|<>; lines with a word that equal an
    earlier line; words in a three-word window that the text holds more than once.
    """
    data, bounds = texts
    n_texts = len(bounds) - 1
    spaces = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    chars = _per_text(~spaces & (data & 0xC0 != 0x80), bounds)

    start, end = spans(data, data != 10, bounds)
    worded = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end = start[worded], end[worded]
    owner = np.searchsorted(bounds, start, "right") - 1
    _, firsts = np.unique(_within(hash_spans(data, start, end, _LINE_BYTES), owner), return_index=True)
    repeats = np.bincount(owner, minlength=n_texts) - np.bincount(owner[firsts], minlength=n_texts)

    triples, at, begin = windows(words.hashes, words.first, 3)
    _, same, times = np.unique(
        _within(triples, np.repeat(np.arange(n_texts), np.diff(begin))), return_inverse=True, return_counts=True
    )
    covered = np.zeros(len(words.start), bool)
    again = at[times[same] > 1]
    for k in range(3):
        covered[again + k] = True
    return [np.diff(words.first), chars, _per_text(SYMBOLS[data], bounds), repeats, _per_text(covered, words.first)]


def spellings(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The five-byte sequences of each distinct word, the word of each, and each word's distinct word.

    A word starts after four spaces and ends with one, so it has one sequence for each byte and
    one for its end. A sequence is written as one number.
    """
    _, where, same = np.unique(words.hashes, return_index=True, return_inverse=True)
    start, size = words.start[where], words.end[where] - words.start[where]
    owner = np.repeat(np.arange(len(where)), size + 1)
    heads = np.cumsum(size + 1) - size - 1
    step = np.arange(len(owner)) - heads[owner]
    place = np.arange(len(owner)) + (SEQUENCE - 1) * (owner + 1)
    padded = np.full(len(owner) + (SEQUENCE - 1) * len(where), 32, np.int64)
    letter = step < size[owner]
    padded[place[letter]] = texts.data[(start[owner] + step)[letter]]
    codes = np.zeros(len(owner), np.int64)
    for back in range(SEQUENCE - 1, -1, -1):
        codes = codes << 8 | padded[place - back]
    return codes, owner, same


class Model(NamedTuple):
    """Log probabilities of a byte after the two bytes before it.

    Seen trigrams are in ``keys`` (sorted) and ``logs``; for others the weight of the lower
    order, by the two bytes before, is added to the bigram's log probability.
    """

    keys: np.ndarray
    logs: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray

    def score(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return self.backoff[codes >> 8] + self.pairs[codes & 0xFFFF]
        at = np.minimum(np.searchsorted(self.keys, codes), len(self.keys) - 1)
        return np.where(self.keys[at] == codes, self.logs[at], self.backoff[codes >> 8] + self.pairs[codes & 0xFFFF])


def discounts(n: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many sequences occur 1, 2, 3 and 4 times."""
    n = [max(x, 1) for x in n]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))])


def _discounted(counts: np.ndarray, context: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Discounted relative frequencies, and per context the weight left to the lower order."""
    discount = discounts([int((counts == k).sum()) for k in (1, 2, 3, 4)])[np.minimum(counts, 3)]
    total = np.bincount(context, counts, size)
    left = np.bincount(context, discount, size)
    return (counts - discount) / total[context], np.where(total > 0, left / np.maximum(total, 1), 1.0)


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> Model:
    """The model of these trigram counts; lower orders count in how many contexts a byte was seen."""
    order = np.argsort(codes)
    codes, counts = codes[order].astype(np.uint32), counts[order]
    pairs, before = np.unique(codes & 0xFFFF, return_counts=True)
    single, heads = np.unique(pairs & 0xFF, return_counts=True)
    ones = np.full(256, 1 / 256)
    if len(codes):
        seen, left = _discounted(heads, np.zeros(len(single), np.int64), 1)
        ones *= left[0]
        ones[single] += seen
    seen, left = _discounted(before, pairs >> 8, 256)
    twos = (left[:, None] * ones[None, :]).ravel()
    twos[pairs] += seen
    seen, left = _discounted(counts, codes >> 8, 1 << 16)
    logs = np.log(seen + left[codes >> 8] * twos[codes & 0xFFFF])
    return Model(codes, logs.astype(np.float32), np.log(left).astype(np.float32), np.log(twos).astype(np.float32))


def count_sequences(docs: DataFrame) -> DataFrame:
    """The five-byte sequences in the words of all documents: code, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = texts_of(batch.column("text"))
            codes, owner, same = spellings(texts, words_of(texts))
            found, at = np.unique(codes, return_inverse=True)
            n = np.bincount(at, np.bincount(same)[owner], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["code", "n"])

    return docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def sequence_logs(sequences: DataFrame) -> DataFrame:
    """The log probability of each sequence's last byte after the four before it: code, log.

    The lower order counts in how many sequences its three bytes end. At most 256 sequences
    share their first four bytes.
    """
    ends = sequences.groupBy(F.col("code").bitwiseAND(0xFFFFFF).alias("code")).count().toArrow()
    lower = kneser_ney(ends.column("code").to_numpy(), ends.column("count").to_numpy())
    often = sequences.agg(*(F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4))).first()
    off = F.element_at(F.array(*map(F.lit, discounts(list(often)).tolist())), F.least("n", F.lit(3)).cast("int") + 1)
    context = Window.partitionBy(F.shiftright("code", 8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, seen, left = (batch.column(name).to_numpy() for name in ("code", "seen", "left"))
            logs = np.log(seen + left * np.exp(lower.score((code & 0xFFFFFF).astype(np.uint32))))
            yield pa.RecordBatch.from_arrays([batch.column("code"), pa.array(logs.astype(np.float32))], names=["code", "log"])

    total = F.sum("n").over(context)
    shares = sequences.withColumn("off", off).select(
        "code", ((F.col("n") - F.col("off")) / total).alias("seen"), (F.sum("off").over(context) / total).alias("left")
    )
    return shares.mapInArrow(run, "code long, log float")


def measure(docs: DataFrame, folder: str, keep_text: bool = False) -> DataFrame:
    """Add the figures of COUNTS and ``log_perplexity`` (per byte of the words; null without words).

    The texts are left out, or returned compressed with ``keep_text``. The model is fitted on the same documents and written below ``folder``.
    """
    spark = docs.sparkSession
    count_sequences(docs).write.parquet(f"{folder}/sequences")
    sequences = spark.read.parquet(f"{folder}/sequences")
    sequence_logs(sequences).write.parquet(f"{folder}/model")
    model = spark.read.parquet(f"{folder}/model")
    shards = (sequences.agg(F.sum("n")).first()[0] or 0) // SHARD_LETTERS + 1
    given = [f for f in compressed_schema(docs.schema) if keep_text or f.name != "text"]
    names = [*(f.name for f in given), *(f"_{n}" for n in COUNTS), "_log_perplexity"]

    def look_up(table: pa.Table) -> pa.Table:
        codes = np.zeros(0, np.int64)
        for batch in expanded_pieces(table.to_batches()):
            texts = texts_of(batch.column("text"))
            codes = np.union1d(codes, spellings(texts, words_of(texts))[0])
        return pa.table({"_shard": pa.array(np.full(len(codes), table.column("_shard")[0].as_py())), "code": codes})

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        keys, logs = known.column("code").to_numpy(), known.column("log").to_numpy()
        order = np.argsort(keys)
        keys, logs = keys[order], logs[order]
        out = []
        for batch in expanded_pieces(table.to_batches()):
            texts = texts_of(batch.column("text"))
            words = words_of(texts)
            codes, owner, same = spellings(texts, words)
            of_word = np.bincount(owner, -logs[np.searchsorted(keys, codes)])
            surprise = _per_text(of_word[same], words.first)
            size = _per_text(words.end - words.start + 1, words.first)
            columns = [pa.array(x.astype(np.int64)) for x in base_counts(texts, words)]
            columns.append(pa.array(surprise / np.maximum(size, 1), pa.float64(), mask=size == 0))
            out.append(pa.RecordBatch.from_arrays(columns, names=names[len(given) :]))
        counts = pa.Table.from_batches(out)
        return pa.table([*(table.column(f.name) for f in given), *counts.columns], names=names)

    added = [T.StructField(f"_{n}", T.LongType()) for n in COUNTS] + [T.StructField("_log_perplexity", T.DoubleType())]
    by_shard = compress_texts(docs.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))).groupBy("_shard")
    wanted = by_shard.applyInArrow(look_up, "_shard long, code long")
    found = wanted.join(model.hint("merge"), "code").select("_shard", "code", "log")
    return by_shard.cogroup(found.groupBy("_shard")).applyInArrow(score, T.StructType([*given, *added]))


def _base_failed() -> Column:
    return (F.col("_n_words") < LEAST_WORDS) | (100 * F.col("_n_repeat_words") > MOST_REPEATED * F.col("_n_words"))


def perplexity_bands(measured: DataFrame) -> DataFrame:
    """Per language the lowest and highest log perplexity of ordinary documents."""
    q = F.percentile_approx("_log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), F.lit(10000))
    width = F.greatest(F.col("_q")[1] - F.col("_q")[0], F.lit(LEAST_WIDTH / REACH))
    return (
        measured.filter(~_base_failed())
        .groupBy(F.col("lang").alias("_band_lang"))
        .agg(q.alias("_q"))
        .select("_band_lang", (F.col("_q")[0] - REACH * width).alias("_low"), (F.col("_q")[1] + REACH * width).alias("_high"))
    )


def _judged(measured: DataFrame, bands: DataFrame) -> DataFrame:
    inside = F.col("_log_perplexity").between(F.col("_low"), F.col("_high"))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("_band_lang")), "left").withColumn(
        "_kept", ~_base_failed() & F.coalesce(inside, F.lit(False))
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Each document's figures and verdict: doc_id, the counts, base_failed, kept, log_perplexity.

    A null text has no words and fails. Documents without a language share one band. Repeated
    rows are each returned; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "quality")
    measure(docs.select("doc_id", "lang", "text"), folder).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    return _judged(measured, perplexity_bands(measured)).select(
        "doc_id",
        *(F.col(f"_{n}").alias(n) for n in COUNTS),
        _base_failed().alias("base_failed"),
        F.col("_kept").alias("kept"),
        F.col("_log_perplexity").alias("log_perplexity"),
        F.col("_low").alias("lowest"),
        F.col("_high").alias("highest"),
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass, all columns kept; an empty table stays empty."""
    return beside_other_columns(docs, _passing)


def _passing(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    folder = new_workspace(spark, "quality")
    measure(docs, folder, keep_text=True).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    return expand_texts(_judged(measured, perplexity_bands(measured)).filter("_kept").select(*docs.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdicts of all documents of a table folder."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
