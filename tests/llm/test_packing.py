"""Packing: an exact round trip through the tokenizer, gap-free sequences and near-full use."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from innflow.llm.packing import complete, default_tokenizer, fullest, pack, plan

SCHEMA = "doc_id long, text string, length string"


def first_fit_decreasing(lengths: list[int]) -> int:
    """Sequences that the usual greedy rule needs."""
    free: list[int] = []
    for size in sorted(lengths, reverse=True):
        k = next((k for k, room in enumerate(free) if room >= size), len(free))
        free[k:] = [free[k] - size, *free[k + 1 :]] if k < len(free) else [2048 - size]
    return len(free)


def test_pieces_hold_all_tokens_without_gaps(spark):
    words = "the of and näive 東京 12345 \n\n  it's #$% <|endoftext|> unbelievable".split(" ")
    choose = random.Random(5)
    rows = [(i, " ".join(choose.choices(words, k=choose.choice((0, 3, 200, 700, 3000)))), None) for i in range(120)]
    rows += [(None, None, None), (500, "", "x"), rows[7]]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = Counter()
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) if len(ids) <= 2048 else len(ids) % 2048 or 2048
        bounds = [0, *range(first, len(ids) + 1, 2048)]
        for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            want[i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    got = pack(spark.createDataFrame(rows, SCHEMA), default_tokenizer()).collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= first_fit_decreasing([r["length"] for r in got])


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA), default_tokenizer()).count() == 0


def fewest(sizes: list[int], capacity: int) -> int:
    """Bins needed, by trying every placement."""
    best = len(sizes)

    def place(i: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for k in {free: k for k, free in enumerate(bins) if free >= sizes[i]}.values():
            place(i + 1, [*bins[:k], bins[k] - sizes[i], *bins[k + 1 :]])
        place(i + 1, [*bins, capacity - sizes[i]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(20))
def test_plan_is_close_to_the_best_packing(seed):
    choose = random.Random(seed)
    sizes = sorted((choose.randint(1, 20) for _ in range(9)), reverse=True)
    found = plan(Counter(sizes), 20)
    assert Counter(x for times, filling in found for x in filling * times) == Counter(sizes)
    assert sum(times for times, _ in found) <= fewest(sizes, 20) + 1


@pytest.mark.parametrize("seed", range(40))
def test_filling_is_as_full_as_any(seed):
    choose = random.Random(seed)
    left = Counter(choose.choices(range(3, 60), k=choose.randint(1, 14)))
    room = choose.randint(1, 150)
    sums = {0}
    for size in left.elements():
        sums |= {s + size for s in sums if s + size <= room}
    lengths = sorted(left, reverse=True)
    for filling in (complete(room, lengths, left), complete(room, lengths, left, effort=1), fullest(room, lengths[::-1], left)):
        assert sum(filling) == max(sums)
        assert not Counter(filling) - left
