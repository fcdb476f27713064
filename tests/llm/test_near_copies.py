"""Groups of near copies compared with an exact comparison of all pairs of small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from corpus_pipeline import remove_near_copies
from innflow.operators.components import connected
from innflow.llm.near_copies import drop_near_copies, find_near_copies

SCHEMA = "doc_id long, text string, node string, kept string"


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def groups(rows: list[tuple]) -> dict[int, int]:
    """The smallest id that links reach from each row with an id."""
    sets = {i: shingles(text) for i, text, *_ in rows if i is not None}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def edited_copies() -> list[tuple]:
    choose = random.Random(11)
    words = [f"w{k}" for k in range(3000)]
    rows = []
    for _ in range(40):
        base = choose.choices(words, k=choose.randint(30, 300))
        for _ in range(choose.choice((1, 2, 12))):
            copy = list(base)
            for _ in range(choose.randint(0, 3)):
                copy[choose.randrange(len(copy))] = choose.choice(words)
            rows.append((len(rows), " ".join(copy), "n", "k"))
    few = ["", "  \n", None, "one", "ONE", "one two three", "One two three four", "one two three four five"]
    return rows + [(len(rows) + i, text, None, None) for i, text in enumerate(few)]


def test_groups_match_exact_comparison(spark):
    rows = edited_copies()
    want = groups(rows)
    got = find_near_copies(spark.createDataFrame([*rows, rows[0], (None, "no id", None, None)], SCHEMA)).collect()
    assert Counter(r.doc_id for r in got)[0] == 2
    for r in got:
        assert r.component_id == want.get(r.doc_id)
        assert r.kept == (r.doc_id == r.component_id)
        if r.doc_id is not None:
            assert r.n_shingles == len(shingles(rows[r.doc_id][1]))


def filled_forms(count: int) -> tuple[list[tuple], dict[int, int]]:
    """Forms with one text that are 80 % alike, each 50th with a copy at 86 %, and the group of each."""
    choose = random.Random(12)
    form = [f"t{k}" for k in range(400)]
    places = range(10, 400, 45)

    def filled(base: list[str], places: range) -> list[str]:
        return [f"v{choose.randrange(10**9)}" if k in places else w for k, w in enumerate(base)]

    rows, group = [], {}
    for i in range(count):
        one = filled(form, places)
        for text in [one, filled(one, places[:6])] if i % 50 == 0 else [one]:
            group[len(rows)] = len(rows) - (text is not one)
            rows.append((len(rows), " ".join(text), None, None))
    choose.shuffle(rows)
    return rows, group


def test_copies_among_many_similar_documents(spark, monkeypatch):
    monkeypatch.setattr("innflow.llm.near_copies.CELL", 50)
    rows, want = filled_forms(4000)
    got = find_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_one_document_of_each_group_stays(spark):
    rows = edited_copies()
    docs = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, low in groups(rows).items() if i == low)


def test_similarity_can_be_chosen(spark):
    words = [f"w{k}" for k in range(204)]
    other = [f"v{k}" if k in range(10, 180, 47) else w for k, w in enumerate(words)]
    rows = [(1, " ".join(words), None, None), (2, " ".join(other), None, None)]
    assert 0.8 < len(shingles(rows[0][1]) & shingles(rows[1][1])) / len(shingles(rows[0][1]) | shingles(rows[1][1])) < 0.85
    docs = spark.createDataFrame(rows, SCHEMA)
    assert drop_near_copies(docs).count() == 2
    assert remove_near_copies(spark, docs, "").count() == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_near_copies(empty).count() == 0
    assert drop_near_copies(empty).count() == 0


def test_long_chain_is_one_component(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 999)], "a long, b long")
    got = {r.node: r.component for r in connected(links, str(tmp_path / "steps")).collect()}
    assert got == dict.fromkeys(range(301), 0) | {999: 999, 1000: 999}
