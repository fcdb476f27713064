"""Repeated passages compared with a search through all windows of small texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from innflow.llm import repeats
from innflow.llm.repeats import repeated_words

SCHEMA = "doc_id long, text string, shard string, kept_text string"


def plain(rows: list[tuple]) -> Counter:
    first: dict[tuple, float] = {}
    texts = [(float("inf") if i is None else i, i, (text or "").encode().split()) for i, text, *_ in rows]
    for order, _, words in texts:
        for k in range(len(words) - 12):
            key = tuple(words[k : k + 13])
            first[key] = min(first.get(key, order), order)
    out = Counter()
    for order, i, words in texts:
        gone = {k + n for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < order for n in range(13)}
        out[i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()] += 1
    return out


@pytest.mark.parametrize("shard_letters", [1 << 23, 4000])
def test_kept_words_match_plain_search(spark, monkeypatch, shard_letters):
    monkeypatch.setattr(repeats, "SHARD_LETTERS", shard_letters)
    monkeypatch.setattr(repeats, "BUCKET_LETTERS", 2 * shard_letters)
    choose = random.Random(9)
    words = [f"w{k}" for k in range(60)] + ["é", "東"]
    passages = [choose.choices(words, k=choose.randint(10, 40)) for _ in range(12)] + [["a"] * 25, ["a", "b"] * 10]
    rows = []
    for i in range(150):
        parts = [choose.choice(passages) if choose.random() < 0.5 else choose.choices(words, k=choose.randint(1, 20)) for _ in range(4)]
        rows.append((i, choose.choice((" ", "\n", "  ")).join(w for p in parts for w in p), "s", "k"))
    rows += [(None, rows[3][1], None, None), (None, None, None, None), (200, "", None, None), rows[4], (201, "a " * 30000, None, None)]
    got = Counter(tuple(r) for r in repeated_words(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == plain(rows)


@pytest.mark.parametrize("shard_letters", [1 << 23, 4000])
def test_long_passages_and_whole_copies_match_plain_search(spark, monkeypatch, shard_letters):
    monkeypatch.setattr(repeats, "SHARD_LETTERS", shard_letters)
    monkeypatch.setattr(repeats, "BUCKET_LETTERS", 2 * shard_letters)
    choose = random.Random(4)
    words = [f"w{k}" for k in range(900)]
    passages = [choose.choices(words, k=choose.randint(60, 300)) for _ in range(8)] + [["a"] * 90, ["a", "b", "c"] * 40]
    rows = []
    for i in range(120):
        parts = [choose.choices(words, k=choose.randint(1, 60))]
        for _ in range(2):
            passage = choose.choice(passages)
            begin = choose.randrange(len(passage) - 20)
            parts += [passage[begin : begin + choose.randint(5, 300)], choose.choices(words, k=choose.randint(0, 30))]
        rows.append((i, " ".join(w for p in parts for w in p), "s", "k"))
    rows += [(1000 - i, rows[i][1], "s", "k") for i in range(0, 120, 4)] + [(None, rows[7][1], None, None)]
    choose.shuffle(rows)
    got = Counter(tuple(r) for r in repeated_words(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == plain(rows)


def test_long_symbols_recur_wherever_their_passage_does():
    choose = random.Random(2)
    passage, before, after = ([f"{kind}{choose.randrange(500)}" for _ in range(size)] for kind, size in (("p", 400), ("b", 70), ("a", 50)))
    texts = [" ".join(t) for t in (passage + after, before + passage, before[:9] + passage[100:300] + after[:5])]
    words = repeats.words_of(repeats.texts_of(repeats.pa.array(texts)))
    start, end, names = repeats.long_symbols(words)
    assert (end - start >= repeats.WINDOW).all()
    content = {}
    for a, b, name, second in zip(start, end, names, repeats.span_hashes(words, start, end), strict=True):
        key = tuple(words.hashes[a:b].tolist())
        assert content.setdefault((name, second), key) == key
    owner = np.searchsorted(words.first, start, "right") - 1
    first, second, third = (set(names[owner == k].tolist()) for k in range(3))
    assert len(first & second) >= 8 and len(first & second & third) >= 3


def test_empty_table(spark):
    assert repeated_words(spark.createDataFrame([], SCHEMA)).count() == 0


def test_windows_with_one_hash_in_common_stay_apart(monkeypatch):
    # Made-up collision: the first hash of every window is one of two values, in all steps.
    real = repeats.windows

    def colliding(values, first, width):
        hashes, at, begin = real(values, first, width)
        return (hashes % np.uint64(2) if width == repeats.WINDOW else hashes), at, begin

    monkeypatch.setattr(repeats, "windows", colliding)
    least, once = repeats._least_ids(np.array([1, 1, 1, 0], np.uint64), np.array([7, 8, 7, 7], np.uint32), np.array([5, 2, 3, 1]))
    assert least.tolist() == [3, 2, 3, 1] and len(once) == 3
    text = " ".join(f"w{k}" for k in range(40))
    words = repeats.words_of(repeats.texts_of(repeats.pa.array([text])))
    hashes, at, _ = repeats.windows(words.hashes, words.first, repeats.WINDOW)
    assert len(set(hashes.tolist())) <= 2 and len(set(repeats.second_hashes(words, at).tolist())) == len(at)
