"""Conversation repairs compared with trying every edit in turn, on made-up conversations."""

from __future__ import annotations

import itertools
import random
import re
from functools import cache

from innflow.llm.turn_repair import apply_repairs, cheapest_repairs, find_faults, plan_repairs

GRAMMAR = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id long, turn long, role string, text string, places string"


def cheapest(signature: str) -> tuple[int, str]:
    """Least cost and least initials over all edit sequences with up to four insertions."""

    @cache
    def ways(at: int, roles: str, inserts: int) -> tuple[int, str] | None:
        found = [(0, "")] if at == len(signature) and GRAMMAR.match(roles) else []
        steps = []
        if inserts:
            steps += [(3, "I", r, at, inserts - 1) for r in "ua"]
        if at < len(signature):
            letter = signature[at]
            steps.append((4, "D", "", at + 1, inserts))
            if letter != "x":
                extra = 3 if letter.isupper() else 0
                steps.append((extra, "K", letter.lower(), at + 1, inserts))
                steps += [(3 + extra, "R", r, at + 1, inserts) for r in "ua"]
        for cost, initial, role, then, left in steps:
            rest = ways(then, roles + role, left)
            if rest:
                found.append((cost + rest[0], initial + rest[1]))
        return min(found, default=None)

    return ways(0, "", 4)


def test_repairs_equal_trying_every_edit(spark):
    letters = "suaoSUAOx"
    signatures = ["".join(s) for n in range(1, 4) for s in itertools.product(letters, repeat=n)]
    rng = random.Random(7)
    signatures += ["".join(rng.choices("suaUAox", k=rng.randint(4, 7))) for _ in range(300)]
    df = spark.createDataFrame([(s,) for s in signatures], "signature string").repartition(5)
    got = {r["signature"]: (r["cost"], r["audit"]) for r in cheapest_repairs(df).collect()}
    assert set(got) == set(signatures)
    assert {s: v for s, v in got.items() if v != cheapest(s)} == {}


# Made-up chats. 1: well-formed. 2: cut off, blank, repeated and null turns. 3: only a repeated row.
# 4: a very long text. 5: null turn numbers, unknown role. The last column clashes with the library's.
ROWS = [
    (1, 0, "system", "Be kind.", "p"), (1, 1, "user", "Hi?", "p"), (1, 2, "assistant", "Hello. ", None),
    (2, 4, "assistant", "An answer without its question.", "p"), (2, 7, "user", " \t\n", "p"),
    (2, 8, "user", "And then it stops in the", "p"), (2, 8, "user", "And then it stops in the", "p"), (2, 9, None, None, "p"),
    (3, 0, "assistant", "Same.", "p"), (3, 0, "assistant", "Same.", "p"),
    (4, 0, "user", "long " * 100_000 + "?", "p"),
    (5, None, "tool", "42.", "p"), (5, None, "user", "Why?", "p"), (5, 3, "assistant", "Because !", "p"),
]


def test_faults_and_repaired_turns(spark):
    faults = find_faults(spark.createDataFrame(ROWS, SCHEMA))
    plans = plan_repairs(faults)
    got = {r["conv_id"]: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for r in plans.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 2, 1, 1, 3, 19, "IKDDDD"),
        3: (0, 0, 1, 0, 1, 7, "IKD"),
        4: (0, 0, 0, 0, 0, 3, "KI"),
        5: (0, 0, 0, 0, 1, 4, "DKK"),
    }
    repaired = apply_repairs(faults, plans).orderBy("conv_id", "place", "part").collect()
    for conv in range(1, 6):
        assert GRAMMAR.match("".join(r["role"][0] for r in repaired if r["conv_id"] == conv))
    assert [(r["role"], r["text"]) for r in repaired if r["conv_id"] == 5] == [("user", "Why?"), ("assistant", "Because !")]
    assert [(r["role"], len(r["text"])) for r in repaired if r["conv_id"] == 4] == [("user", 500_001), ("assistant", 0)]


def test_empty_table(spark):
    faults = find_faults(spark.createDataFrame([], SCHEMA))
    plans = plan_repairs(faults)
    assert plans.count() == 0
    assert apply_repairs(faults, plans).count() == 0


def test_long_conversation(spark):
    length = 2000
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(length)]
    plan = plan_repairs(find_faults(spark.createDataFrame(rows, SCHEMA))).first()
    assert (plan["cost"], plan["audit"]) == (0, "K" * length)
