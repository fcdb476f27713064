"""Entries of one hotel: against a comparison of all pairs, and keys that close names must share."""

from __future__ import annotations

import random

import pytest

from innflow.operators import identity
from innflow.plans import directories
from innflow.session import new_workspace
from innflow.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(entries) -> list[tuple[int, int, int]]:
    """entry_id, hotel_key, entries, by comparing every two entries."""
    folded = {e: (identity.fold_text(name), identity.fold_text(code)) for e, name, code in entries}
    group = {e: {e} for e in folded}
    ids = sorted(folded)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            (name, code), (other, other_code) = folded[a], folded[b]
            if None in (name, code, other, other_code) or code != other_code or group[a] is group[b]:
                continue
            allowed = max(len(name), len(other)) // 10
            if abs(len(name) - len(other)) <= allowed and edits(name, other) <= allowed:
                joined = group[a] | group[b]
                for e in joined:
                    group[e] = joined
    return [(e, min(group[e]), len(group[e])) for e in ids]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_groups_match_a_comparison_of_all_pairs(spark, request, folder):
    path = request.getfixturevalue(folder)
    entries = read_table(spark, path, "site_hotels").select("entry_id", "hotel_name", "postcode").collect()
    assert sorted(map(tuple, directories.hotel_identity(spark, path).collect())) == all_pairs(map(tuple, entries))


def test_made_up_variants(spark):
    long_name = "The Old Harbour Customs House and Maritime Museum Hotel"
    rows = [
        (1, "Hôtel Étoile", "AA 1"), (2, "HOTEL-ETOILE", "aa1"), (3, "Hotel Etoille", "AA-1"), (4, "Hotel Etoile", "AA 2"),
        (5, None, "AA 1"), (6, "Hotel Etoile", None), (7, "!!", "AA 1"), (8, "Inn 1", "AA 1"), (9, "Inn 2", "AA 1"),
        (10, long_name, "B"), (11, long_name.replace("Harbour", "Harbor").replace("Museum", "Musuem"), "B"), (12, long_name + " Annexe 2", "B"),
    ]
    entries = spark.createDataFrame(rows, "entry_id bigint, hotel_name string, postcode string")
    got = sorted(map(tuple, identity.same_hotels(entries, new_workspace(spark, "identity-test")).collect()))
    assert got == all_pairs(rows)
    assert got[:4] == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)] and got[9:11] == [(10, 10, 2), (11, 10, 2)]
    nothing = identity.same_hotels(entries.limit(0), new_workspace(spark, "identity-test"))
    assert nothing.collect() == []


def test_close_names_share_a_key():
    rng = random.Random(5)
    for _ in range(6000):
        size = rng.choice([rng.randint(9, 45), rng.randint(40, 130)])
        name = "".join(rng.choice("abc") for _ in range(size))
        other = name
        for _ in range(rng.randint(0, size // 10 + 1)):
            at = rng.randrange(len(other))
            other = other[:at] + rng.choice(["", "x", "x" + other[at]]) + other[at + 1 :]
        short, long = sorted((name, other), key=len)
        if len(long) >= 10 and edits(short, long) <= len(long) // 10:
            assert identity.own_keys(long) & identity.search_keys(short), (short, long)


def test_names_are_compared_without_sending_all_keys_to_every_task(spark, sf001):
    names = read_table(spark, sf001, "site_hotels").selectExpr("entry_id AS id", "postcode", "hotel_name AS name").dropna()
    folder = new_workspace(spark, "identity-plan")
    names.write.parquet(folder)
    plan = identity.close_names(spark.read.parquet(folder))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
