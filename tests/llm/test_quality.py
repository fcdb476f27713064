"""Quality figures against a plain count, and the perplexity band on text made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from innflow.llm.quality import COUNTS, discounts, drop_low_quality, judge_quality, kneser_ney, perplexity_bands

SCHEMA = "doc_id long, text string, lang string, kept string, _n_word string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if times[t] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark):
    choose = random.Random(3)
    parts = ["a", "B", "é東", "#x&", "\n", "\n", " ", "  ", "\t", "\x1c", "<b>", "tail "]
    rows = [(i, " ".join(choose.choices(parts, k=i % 90)), "xx", "k", "w") for i in range(300)]
    rows += [(None, None, None, None, None), (1000, "", "xx", None, None), (1001, "w " * 40000, "xx", None, None), rows[80]]
    got = Counter((r.doc_id, *(r[c] for c in COUNTS), r.base_failed) for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect())
    want = Counter()
    for i, text, *_ in rows:
        counts = plain_counts(text or "")
        want[i, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]] += 1
    assert got == want


def test_band_keeps_prose_and_rejects_noise(spark):
    choose = random.Random(4)
    words = ["".join(choose.choices("aeioulnrst", k=choose.randint(1, 8))) for _ in range(500)]
    rows = [(i, " ".join(choose.choices(words, k=80)), "xx", None, None) for i in range(200)]
    rows.append((999, " ".join("".join(choose.choices("QXZ0123456789qjk=+/", k=9)) for _ in range(80)), "xx", None, None))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.doc_id for r in judge_quality(docs).filter("NOT kept").collect()] == [999]
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))


def test_band_ends_close_to_ordinary_documents(spark):
    rows = [("xx", 1.60 + 0.0006 * i, 100, 0) for i in range(101)]
    band = perplexity_bands(spark.createDataFrame(rows, "lang string, _log_perplexity double, _n_words long, _n_repeat_words long")).first()
    lower, upper = 1.615, 1.645
    assert lower - 3 * 0.03 < band._low < 1.60
    assert 1.66 < band._high < upper + 3 * 0.03


def test_model_gives_probabilities():
    random_ = np.random.default_rng(1)
    codes, counts = np.unique(random_.integers(97, 103, (5000, 3)) @ np.array([65536, 256, 1]), return_counts=True)
    model = kneser_ney(codes, counts)
    for context in (b"ab", b"zz", b"fz"):
        following = (context[0] << 16) + (context[1] << 8) + np.arange(256)
        assert abs(np.exp(model.score(following.astype(np.uint32))).sum() - 1) < 1e-4


def test_perplexity_matches_a_plain_model(spark):
    choose = random.Random(5)
    words = ["".join(choose.choices("abcdé", k=choose.randint(1, 6))) for _ in range(60)]
    texts = [" \t".join(choose.choices(words, k=choose.randint(0, 40))) for _ in range(50)]
    spelled = [[b"    " + w.encode() + b" " for w in WORD.findall(text)] for text in texts]
    sequences = [[w[i : i + 5] for w in text for i in range(len(w) - 4)] for text in spelled]
    times = Counter(s for text in sequences for s in text)
    off = discounts([sum(n == k for n in times.values()) for k in (1, 2, 3, 4)])
    total, left = Counter(), Counter()
    for s, n in times.items():
        total[s[:4]] += n
        left[s[:4]] += off[min(n, 3)]
    ends = Counter(int.from_bytes(s[2:]) for s in times)
    lower = kneser_ney(np.array(list(ends)), np.array(list(ends.values())))

    def log(s: bytes) -> float:
        below = math.exp(lower.score(np.array([int.from_bytes(s[2:])], np.uint32))[0])
        return math.log((times[s] - off[min(times[s], 3)] + left[s[:4]] * below) / total[s[:4]])

    docs = spark.createDataFrame([(i, t, "xx", None, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.log_perplexity for r in judge_quality(docs).collect()}
    for i, text in enumerate(sequences):
        if text:
            assert abs(got[i] + sum(map(log, text)) / len(text)) < 1e-4
        else:
            assert got[i] is None


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert judge_quality(empty).count() == 0
    assert drop_low_quality(empty).count() == 0
