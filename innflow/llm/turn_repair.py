"""Repairs of conversation structure at the least cost.

A well-formed conversation has an optional system turn and then pairs of a user and an
assistant turn. Each turn is first reduced to one letter for its role and fault, so that a
conversation becomes a short signature. What it costs to repair the rest of a conversation
depends only on the rest of its signature and on the roles seen so far. Signatures are therefore
sorted from their ends: equal endings lie next to each other and share the nodes of one acyclic
automaton, and the cheapest repair from a node on is worked out once for each node and state of
the grammar, for all conversations together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# A turn that must go; otherwise the role's initial, in upper case when the text is cut off.
MUST_GO, OTHER_ROLE = "x", "o"

# Grammar states: nothing yet, system turn seen, user turn last, assistant turn last.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
# The only user or assistant turn that each state admits.
EXPECTED = ["u", "u", "a", "u"]
FINAL = (START, AFTER_ASSISTANT)

WORD_CHARACTER = r"[^\x20\x09-\x0D]"


class Node(NamedTuple):
    """The cheapest repairs of one signature ending: cost and first edit by grammar state."""

    cost: list[int]
    edit: list[str]


def _cheapest(options: list[dict[str, int]]) -> Node:
    """Add insertions to each state's other options and pick the least cost, then the least letter."""
    cost = [min(o.values(), default=1 << 60) for o in options]
    for _ in options:
        cost = [min(c, INSERT + cost[NEXT[g][EXPECTED[g]]]) for g, c in enumerate(cost)]
    edit = []
    for g, others in enumerate(options):
        every = others | {"I": INSERT + cost[NEXT[g][EXPECTED[g]]]}
        edit.append(min(e for e, c in every.items() if c == cost[g]))
    return Node(cost, edit)


END = _cheapest([{"": 0} if g in FINAL else {} for g in range(4)])


def _before(symbol: str, rest: Node) -> Node:
    """The node for a signature ending that is one letter longer than ``rest``'s."""
    options = []
    role, extra = symbol.lower(), CUT_OFF if symbol.isupper() else 0
    for g in range(4):
        ways = {"D": DELETE + rest.cost[g]}
        if symbol != MUST_GO:
            ways["R"] = REROLE + extra + rest.cost[NEXT[g][EXPECTED[g]]]
            if role in NEXT[g]:
                ways["K"] = extra + rest.cost[NEXT[g][role]]
        options.append(ways)
    return _cheapest(options)


def _edits(signature: str, nodes: list[Node]) -> tuple[str, list[str]]:
    """The edits' initials, and for each turn what stands in its place.

    ``nodes[k]`` belongs to the last k letters. A place is written as the turns inserted before
    it (u, a), then '-' for deleted, '=' for kept or U, A for a new role; insertions at the end
    follow in the last place.
    """
    audit, places, written, state, left = [], [], "", START, len(signature)
    while edit := nodes[left].edit[state]:
        audit.append(edit)
        if edit == "I":
            written += EXPECTED[state]
            state = NEXT[state][EXPECTED[state]]
            continue
        if edit == "D":
            written += "-"
        elif edit == "K":
            written += "="
            state = NEXT[state][signature[-left].lower()]
        else:
            written += EXPECTED[state].upper()
            state = NEXT[state][EXPECTED[state]]
        places.append(written)
        written, left = "", left - 1
    if written:
        places[-1] += written
    return "".join(audit), places


def cheapest_repairs(signatures: DataFrame) -> DataFrame:
    """The cheapest repair of each distinct signature: signature, cost, audit, places.

    Of equally cheap repairs, the one whose initials come first in ASCII order is taken. Each task
    holds the nodes of one signature at a time: those of the ending it shares with the one before
    it stay, the others are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, nodes = "", [END]
        for batch in batches:
            found = []
            for signature in batch.column(0).to_pylist():
                shared = 0
                while shared < min(len(last), len(signature)) and last[-1 - shared] == signature[-1 - shared]:
                    shared += 1
                del nodes[shared + 1 :]
                for k in range(shared, len(signature)):
                    nodes.append(_before(signature[-1 - k], nodes[k]))
                audit, places = _edits(signature, nodes)
                found.append({"signature": signature, "cost": nodes[-1].cost[START], "audit": audit, "places": places})
                last = signature
            yield pa.RecordBatch.from_pylist(found, schema=kind)

    kind = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("places", pa.list_(pa.string()))])
    distinct = signatures.select("signature").distinct().withColumn("_end", F.reverse("signature"))
    ordered = distinct.repartitionByRange("_end").sortWithinPartitions("_end").select("signature")
    return ordered.mapInArrow(run, "signature string, cost long, audit string, places array<string>")


def find_faults(turns: DataFrame) -> DataFrame:
    """Each turn with its place and first fault: conv_id, turn, role, text, place, fault.

    A conversation's turns are taken by turn number (nulls first), then role and text. A turn is
    blank without a character that isn't white space, duplicate when an earlier one has the same
    role and text, truncated when its last such character isn't one of ``.!?``. Null roles and
    texts count as empty. Other columns are left out.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.withColumn("place", F.row_number().over(in_order))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    ending = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    return placed.withColumn(
        "fault",
        F.when(~F.col("text").rlike(WORD_CHARACTER), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~ending.isin(".", "!", "?"), "truncated"),
    )


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`find_faults`: its faults and cheapest repair.

    Columns: conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbouring turns whose roles may not follow each other), cost, audit,
    places. A conversation's signature, one letter a turn, is held in memory; its texts aren't.
    """
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
    symbol = (
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(F.col("fault") == "truncated", F.upper(role))
        .otherwise(role)
    )
    in_order = Window.partitionBy("conv_id").orderBy("place")
    follows = F.concat(F.lag(initial).over(in_order), initial)
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))
    letters = faults.select(
        "conv_id", "turn", "place", "fault", symbol.alias("symbol"), follows.alias("follows"), new_turn.alias("new_turn")
    )
    figures = letters.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("follows").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda x: x["symbol"]), "").alias("signature"),
    )
    return figures.join(cheapest_repairs(figures), "signature").drop("signature")


def apply_repairs(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place, part, role, text; ordered by place, then part.

    Inserted turns have an empty text. A conversation whose turns all go has no row.
    """
    planned = faults.join(plans.select("conv_id", "places"), "conv_id").select(
        "conv_id", "place", "role", "text", F.element_at("places", F.col("place")).alias("written")
    )
    parts = planned.select("conv_id", "place", "role", "text", F.posexplode(F.split("written", "")).alias("part", "sign"))
    new_role = F.when(F.lower("sign") == "u", "user").when(F.lower("sign") == "a", "assistant").otherwise(F.col("role"))
    inserted = F.col("sign").isin("u", "a")
    return parts.filter(F.col("sign").isin("u", "a", "U", "A", "=")).select(
        "conv_id", "place", "part", new_role.alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text")
    )
