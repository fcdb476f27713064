"""The tree of shared openings compared with a plain dictionary of all prefixes, on made-up chats."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from innflow.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def plain_tree(rows: list[tuple], ids: list[int]) -> tuple[list[tuple], dict]:
    chats = {i: [] for i in sorted(ids)}
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        chats[conv].append((role or "", text or ""))
    members, children, saved, leaves = defaultdict(list), defaultdict(list), {}, {}
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(WORDS.findall(p[-1][1])) if p else 0
        saved[p] = own + sum(saved[c] for c in children[p])
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
    nodes = [
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p])
        for p, m in members.items()
    ]
    return sorted(nodes, key=str), {c: len(t) for c, t in chats.items()}


def random_chats(seed: int) -> tuple[list[tuple], list[int]]:
    rng = random.Random(seed)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 3, 8, 9, 16, 17, 40])):
            text = rng.choice(["yes", "no no", None, ""]) if turn % 8 in (2, 7) else "same words here"
            rows.append((conv, turn or None, rng.choice(["user", "user", None]) if turn == 5 else "user", text, "clash"))
    return rows, [*range(60), 75]


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_all_prefixes(spark, seed):
    rows, ids = random_chats(seed)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    nodes, ends = prefix_tree(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    want, lengths = plain_tree(rows, ids)
    found = nodes.collect()
    assert sorted((tuple(r[c] for c in COLUMNS) for r in found), key=str) == want
    depth = {bytes(r["node"]): r["depth"] for r in found}
    assert {r["conv_id"]: depth[bytes(r["node"])] for r in ends.collect()} == lengths


def test_empty_table_has_no_node(spark):
    nodes, ends = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0
    assert ends.count() == 0


def test_very_long_text(spark):
    rows = [(1, 0, "user", "word " * 200_000, None), (2, 0, "user", "word " * 200_000, None)]
    nodes, _ = prefix_tree(spark.createDataFrame(rows, SCHEMA))
    assert {r["depth"]: r["saved_tokens"] for r in nodes.collect()} == {0: 200_000, 1: 200_000}
