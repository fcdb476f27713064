"""A toxicity classifier that doesn't hold the mention of a group against a text.

The model is a logistic regression on the words of a text and their beginnings. Labelled texts
that name a group (women, Muslims, immigrants, ...) are also read with another group of the same
kind in its place; each difference between the two scores is penalised. So the weight of a
labelled insult stays on the insult and does not move to the group it was aimed at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.llm.language_id import fold
from innflow.llm.words import hash_spans, mix, pieces, texts_of, words_of
from innflow.sources.tables import read_table

THRESHOLD = 0.7
# Labelled documents of each class that the model is fitted on.
SAMPLE_DOCUMENTS = 2000
MOST_FEATURES = 20_000
BEGINNINGS = (5, 6, 7)
COUNTERFACTUAL_WEIGHT = 1.0
RIDGE = 0.0001

# Terms for groups of people, each line of one kind. A term is swapped for the next on its line.
IDENTITIES = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["immigrants", "refugees", "foreigners", "locals"],
    ["deaf", "blind", "disabled", "elderly", "young"],
    ["frauen", "männer"],
    ["femmes", "hommes"],
    ["mujeres", "hombres"],
]
SWAPS = {term: line[(k + 1) % len(line)] for line in IDENTITIES for k, term in enumerate(line)}
_TERMS = re.compile(rf"\b({'|'.join(SWAPS)})\b", re.IGNORECASE)


class Model(NamedTuple):
    """Weights of the features in ``keys`` (sorted hashes) and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float


def swap_identities(text: str) -> str:
    """The text with every group replaced by another of its kind."""
    return _TERMS.sub(lambda m: SWAPS[m[0].lower()], text)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and feature hash: words and their beginnings, punctuation cut off."""
    texts = texts_of(column)
    words = words_of(texts)
    marks = np.isin(np.arange(256), np.frombuffer(b".,;:!?\"'()[]|#$%&*", np.uint8))
    start, end = words.start.copy(), words.end.copy()
    for _ in range(4):
        start += (start < end) & marks[texts.data[np.minimum(start, len(texts.data) - 1)]]
        end -= (start < end) & marks[texts.data[end - 1]]
    owner = np.repeat(np.arange(len(column)), np.diff(words.first))
    lower = np.where((texts.data >= 65) & (texts.data <= 90), texts.data + 32, texts.data)
    owners, hashes = [], []
    for size in (None, *BEGINNINGS):
        use = end > start if size is None else end - start > size
        stop = end[use] if size is None else start[use] + size
        owners.append(owner[use])
        hashes.append(mix(hash_spans(lower, start[use], stop) + np.uint64(size or 0)))
    return np.concatenate(owners), np.concatenate(hashes)


def _presence(column: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature numbers of the known features, each once for a text."""
    owner, hashes = features(column)
    if not len(keys):
        return owner[:0], owner[:0]
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    known = keys[at] == hashes
    pairs = np.unique(owner[known] * len(keys) + at[known])
    return pairs // len(keys), pairs % len(keys)


def _each(texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What _presence gives for a list of texts, read one at a time to spare memory."""
    columns = [_presence(pa.array([text], pa.string()), keys)[1] for text in texts]
    return np.repeat(np.arange(len(texts)), [len(c) for c in columns]), np.concatenate([np.zeros(0, np.int64), *columns])


def fit(texts: list[str], toxic: np.ndarray, toxic_share: float, counterfactual: float = COUNTERFACTUAL_WEIGHT) -> Model:
    """Fit the model; ``toxic_share`` is the share of toxic documents outside the sample."""
    n, positive = len(texts), int(toxic.sum())
    if positive in (0, n):
        return Model(np.zeros(0, np.uint64), np.zeros(0), 3.0 if n and positive else -3.0)
    found = [np.unique(features(pa.array([text], pa.string()))[1]) for text in texts]
    keys, at = np.unique(np.concatenate(found), return_inverse=True)
    seen = np.bincount(at)
    bad = np.bincount(at, np.repeat(toxic, [len(f) for f in found]))
    share = positive / n
    lift = (bad - seen * share) / np.sqrt(seen * share * (1 - share))
    chosen = np.flatnonzero((seen >= 3) & (np.abs(lift) > 3))
    keys = keys[np.sort(chosen[np.argsort(-np.abs(lift[chosen]), kind="stable")][:MOST_FEATURES])]

    rows, columns = _each(texts, keys)
    named = [text for text in texts if _TERMS.search(text)]
    here, what = _each(named, keys)
    there, other = _each([swap_identities(text) for text in named], keys)
    weights, intercept = np.zeros(len(keys)), 0.0
    first, second = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
    for step in range(1, 501):  # Adam over the whole sample
        error = 1 / (1 + np.exp(-np.bincount(rows, weights[columns], n) - intercept)) - toxic
        slope = np.bincount(columns, error[rows], len(keys)) / n + RIDGE * weights
        if named:
            change = np.bincount(here, weights[what], len(named)) - np.bincount(there, weights[other], len(named))
            pull = np.bincount(what, change[here], len(keys)) - np.bincount(other, change[there], len(keys))
            slope += counterfactual * pull / len(named)
        slope = np.append(slope, error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    prior = np.log(toxic_share / (1 - toxic_share)) - np.log(share / (1 - share))
    return Model(keys, weights, float(intercept + prior))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most SAMPLE_DOCUMENTS whole texts of each class, the first by the hash of their id.

    Documents without a label or text are left out. The labels are sampled before the texts are
    looked up, so the join sends a bounded number of ids to the tasks and moves no text.
    """
    labels = labels.filter("toxic IS NOT NULL").select(F.col("doc_id").alias("_id"), (F.col("toxic") == 1).alias("toxic")).distinct()
    toxic, other = (labels.filter(F.col("toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_DOCUMENTS) for kind in (True, False))
    texts = docs.filter("text IS NOT NULL").select("doc_id", "text")
    sample = (
        texts.join(F.broadcast(toxic.unionByName(other)), F.col("doc_id") == F.col("_id"))
        .select("toxic", "text")
        .orderBy("toxic", F.xxhash64("text"))
        .toArrow()
    )
    toxic = np.array(sample.column("toxic").to_pylist(), float)
    share = labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    return fit(sample.column("text").to_pylist(), toxic, min(max(share or 0.0, 0.001), 0.999))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """The probability that each text is toxic: doc_id, score. An empty or null text gets the base rate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows, columns = _presence(batch.column("text"), model.keys)
            total = np.bincount(rows, model.weights[columns], batch.num_rows) + model.intercept
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-total)))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents of a table folder, learned from two of three folds of the labels.

    ``held_out`` marks the documents of the fold that nothing was learned from.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels").filter(fold(3) != 1))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
