"""Language identification by cross-parsing.

Each language has a suffix automaton of labelled text, which knows every substring of it. A
text is cut into the fewest phrases that the language's text contains, each as long as
possible; the language that needs the fewest phrases wins. Parsing starts anew at each word, so
a word that occurs often is parsed once for a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innflow.llm.words import hash_spans, pieces, spans, texts_of
from innflow.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 200
SAMPLE_LENGTH = (200, 5000)
SAMPLE_BYTES = 40_000

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


class SuffixAutomaton:
    """All substrings of a text as paths from state 0, in a dense table of transitions."""

    def __init__(self, text: bytes):
        following: list[dict[int, int]] = [{}]
        length, link = [0], [-1]
        last = 0
        for byte in text:
            new = len(following)
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and byte not in following[at]:
                following[at][byte] = new
                at = link[at]
            if at >= 0:
                known = following[at][byte]
                if length[known] == length[at] + 1:
                    link[new] = known
                else:
                    copy = len(following)
                    following.append(dict(following[known]))
                    length.append(length[at] + 1)
                    link.append(link[known])
                    while at >= 0 and following[at].get(byte) == known:
                        following[at][byte] = copy
                        at = link[at]
                    link[known] = link[new] = copy
            last = new
        alphabet = sorted(set(text))
        self.column = np.zeros(256, np.int64)  # column 0 is for bytes that the text lacks
        self.column[alphabet] = np.arange(1, len(alphabet) + 1)
        self.next = np.zeros((len(following), len(alphabet) + 1), np.int32)
        for state, edges in enumerate(following):
            for byte, to in edges.items():
                self.next[state, self.column[byte]] = to

    def phrases(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of phrases that each span needs, all spans taken one byte further at a time.

        State 0 is never entered, so it marks a missing transition. A byte that the text
        lacks is a phrase of its own.
        """
        count = np.zeros(len(start), np.int64)
        state = np.zeros(len(start), np.int64)
        rows = np.arange(len(start))
        step = 0
        while len(rows := rows[start[rows] + step < end[rows]]):
            byte = self.column[data[start[rows] + step]]
            to = self.next[state[rows], byte]
            cut = to == 0
            count[rows[cut]] += state[rows[cut]] > 0
            to[cut] = self.next[0, byte[cut]]
            count[rows[to == 0]] += 1
            state[rows] = to
            step += 1
        return count + (state > 0)


@lru_cache(maxsize=2)
def _automata(samples: tuple[bytes, ...]) -> list[SuffixAutomaton]:
    return [SuffixAutomaton(text) for text in samples]


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, word starts and ends, and the bounds of the texts."""
    data, bounds = texts_of(pc.utf8_lower(column))
    start, end = spans(data, _LETTER[data], bounds)
    return data, start, end, bounds


def language_samples(docs: DataFrame) -> dict[str, bytes]:
    """Up to SAMPLE_BYTES of words for each language, from at most SAMPLE_DOCUMENTS distinct texts.

    Texts of ordinary length come first, then the others by how far their length is from it; texts
    of equal rank follow the hash of their text, so repeated runs choose the same. Copies count once.
    Of a long text only the beginning is taken, as much as a sample can hold.
    """
    least, most = SAMPLE_LENGTH
    size = F.length("text")
    # In powers of two, so that neither a few short texts nor the longest ones fill a sample.
    away = F.floor(F.log2(F.greatest(F.lit(1.0), least / size, size / most)) + F.when(size.between(least, most), 0).otherwise(1))
    first = Window.partitionBy("lang").orderBy("away", "hash")
    known = docs.filter(F.col("lang").isNotNull() & (size > 0)).select("lang", away.alias("away"), F.xxhash64("text").alias("hash"), "text")
    # The turns are dealt without the texts, which only the chosen documents need.
    turns = known.select("lang", "away", "hash").distinct().withColumn("turn", F.row_number().over(first)).filter(F.col("turn") <= SAMPLE_DOCUMENTS)
    chosen = (
        known.join(F.broadcast(turns.select("lang", "hash", "turn")), ["lang", "hash"])
        .groupBy("lang", "turn")
        .agg(F.min(F.substring("text", 1, SAMPLE_BYTES)).alias("text"))
        .orderBy("lang", "turn")
        .toArrow()
    )
    samples: dict[str, list[bytes]] = {}
    for lang, text in zip(chosen.column("lang").to_pylist(), chosen.column("text").to_pylist(), strict=True):
        data, start, end, _ = _words(pa.array([text]))
        samples.setdefault(lang, []).extend(data[a:b].tobytes() for a, b in zip(start, end, strict=True))
    return {lang: b" ".join(words)[:SAMPLE_BYTES] for lang, words in samples.items() if words}


def identify(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """The language of each text: doc_id, lang_pred, score.

    The score is the share of phrases that the winner saves against the runner-up (1 if there
    is none); of equal languages the first by name wins. A null text, or one without a letter, is
    ``und`` with score 0, and so is every text if there are no samples.
    """
    names = sorted(samples)
    texts = tuple(samples[name] for name in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = _automata(texts)
        for batch in pieces(batches, "text"):
            column = batch.column("text")
            data, start, end, bounds = _words(column)
            _, where, same = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
            first = np.searchsorted(start, bounds)
            cost = np.zeros((len(names), batch.num_rows))
            for k, automaton in enumerate(automata):
                total = np.concatenate(([0], np.cumsum(automaton.phrases(data, start[where], end[where])[same])))
                cost[k] = total[first[1:]] - total[first[:-1]]
            lettered = np.array([bool(names) and any(map(str.isalpha, t or "")) for t in column.to_pylist()], bool)
            if names:
                best = cost.argmin(axis=0)
                ranked = np.sort(cost, axis=0)
                score = 1 - ranked[0] / np.maximum(ranked[1], 1) if len(names) > 1 else np.ones(batch.num_rows)
                lang = [names[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)]
            else:
                score, lang = np.zeros(batch.num_rows), [UNKNOWN] * batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(np.where(lettered, score, 0.0))],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def fold(count: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % count, F.lit(count - 1))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents of a table folder, learned from four of five folds.

    ``held_out`` marks the documents of the fold that nothing was learned from.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, language_samples(docs.filter(fold(5) != 0)))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")
