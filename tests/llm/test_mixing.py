"""The mix of sources compared with its targets, worked out row by row."""

from __future__ import annotations

from collections import defaultdict

import pytest

from innflow.llm.mixing import mix_sources, take_mix

SCHEMA = "doc_id long, text string, source string, size string"


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share the total by weight, again and again, until no source is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    out, left = {}, float(sum(sizes.values()))
    while len(out) < len(order):
        open_ = [s for s in order if s not in out]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not full:
            return out | share
        for s in full:
            out[s] = 3.0 * sizes[s]
            left -= out[s]
    return out


def rows(counts: dict[str | None, int]) -> list[tuple]:
    out = []
    for source, n in counts.items():
        for _ in range(n):
            i = len(out)
            out.append((i, " \n".join(["w"] * (i * 7 % 23)), source, "x"))
    return out


@pytest.mark.parametrize("counts", [{"a": 900, "b": 60, "c": 30, None: 10}, {"a": 5, "B": 500, "é": 500}, {"only": 50}])
def test_sources_come_near_their_targets(spark, counts):
    data = rows(counts)
    source = {r[0]: r[2] for r in data}
    sizes = defaultdict(int)
    for _, text, s, _ in data:
        sizes[s] += len(text.split())
    want = targets(sizes)
    got = mix_sources(spark.createDataFrame(data, SCHEMA)).collect()
    assert len(got) == len(data)
    taken = defaultdict(int)
    for r in got:
        assert r["size"] == len(data[r.doc_id][1].split())
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
        assert r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
    for s, words in taken.items():
        assert abs(words - want[s]) <= 50
    assert sum(taken.values()) <= sum(sizes.values())


def test_mix_repeats_documents_and_keeps_columns(spark):
    data = rows({"a": 4, "b": 200})
    docs = spark.createDataFrame(data, SCHEMA)
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    out = take_mix(docs)
    assert out.columns == docs.columns
    got = defaultdict(int)
    for r in out.collect():
        got[r.doc_id] += 1
    assert dict(got) == {i: n for i, n in copies.items() if n}
    assert max(got.values()) == 3


def test_nulls_repeats_and_empty_tables(spark):
    data = [(None, None, None, None), (1, "a b", None, None), (1, "a b", None, None), (2, "", "s", None)]
    got = mix_sources(spark.createDataFrame(data, SCHEMA)).collect()
    assert sorted(r.taken for r in got) == [0, 0, 2, 2]
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).count() == 0
    assert take_mix(empty).count() == 0
    assert mix_sources(spark.createDataFrame([(1, None, "s", None)], SCHEMA)).first().taken == 0
