"""A tree of the openings that conversations share.

Conversations that start with the same turns share a path from the root, and each distinct
opening is a node. Turns are laid out in blocks of positional columns, and one ROLLUP over them
aggregates every opening at once. A conversation longer than a block goes on in a further row,
keyed by the node where the block before it ended, so any length needs the same number of steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innflow.session import new_workspace

BLOCK = 8
TURNS = [f"t{i}" for i in range(BLOCK)]
KEY_BYTES = 16
WORD = r"[^\x20\x09-\x0D]+"
_BLOCKS = "conv_id long, block long, prior binary, last binary, " + ", ".join(f"{t} struct<id: binary, words: long>" for t in TURNS)


def _key(*parts: Column) -> Column:
    """The first bytes of the SHA-256 of joined binaries."""
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 2 * KEY_BYTES))


def turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Rows of up to eight turns: conv_id, block, prior, last and the turns t0 to t7.

    ``prior`` is the node before the block and ``last`` the node where the conversation ends, null
    if it goes on. Only digests and word counts of the texts are sorted and exchanged.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    identity = _key(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "utf-8"))
    listed = conversations.select("conv_id").distinct().select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("id"), F.lit(0).cast("long").alias("words"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), identity.alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    ordered = (
        rows.unionByName(listed)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), F.col("id").asc_nulls_first())
        .select("conv_id", "id", "words")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, started, block, prior, held = None, False, 0, b"", []
        for batch in batches:
            out = []
            for conv, turn, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not started or conv != current:
                    if started:
                        out.append(_row(current, block, prior, held, True))
                    current, started, block, prior, held = conv, True, 0, b"", []
                if turn is None:
                    continue
                if len(held) == BLOCK:
                    out.append(_row(current, block, prior, held, False))
                    block, prior, held = block + 1, _node(prior, held), []
                held.append({"id": turn, "words": words})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=kind)
        if started:
            yield pa.RecordBatch.from_pylist([_row(current, block, prior, held, True)], schema=kind)

    turn_type = pa.struct([("id", pa.binary()), ("words", pa.int64())])
    kind = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("prior", pa.binary()), ("last", pa.binary()), *[(t, turn_type) for t in TURNS]])
    return ordered.mapInArrow(run, _BLOCKS)


def _node(prior: bytes, turns: list[dict]) -> bytes:
    """The key of the node that ``turns`` lead to from the node ``prior``."""
    if not turns:
        return prior
    return hashlib.sha256(prior + b"".join(t["id"] for t in turns)).digest()[:KEY_BYTES]


def _row(conv: int, block: int, prior: bytes, turns: list[dict], ends: bool) -> dict:
    row = {"conv_id": conv, "block": block, "prior": prior, "last": _node(prior, turns) if ends else None}
    return row | dict(zip(TURNS, turns, strict=False))


def _rollup(blocks: DataFrame, aggregates: str) -> DataFrame:
    """Aggregates of every opening: node, parent, depth, words (of its last turn) and ``aggregates``."""
    rolled = blocks.sparkSession.sql(
        f"""SELECT block, prior, {", ".join(TURNS)}, {BLOCK} - bit_count(grouping_id()) AS inside, {aggregates}
            FROM {{blocks}} GROUP BY block, prior, ROLLUP({", ".join(TURNS)})""",
        blocks=blocks,
    )
    # An opening ends with a turn; the node before a later block is counted in the block before it.
    own = F.when(F.col("inside") == 0, F.col("block") == 0).otherwise(F.element_at(F.array(*TURNS), F.greatest("inside", F.lit(1))).isNotNull())
    ids = [F.coalesce(F.when(F.col("inside") > i, F.col(t)["id"]), F.unhex(F.lit(""))) for i, t in enumerate(TURNS)]
    before = [F.coalesce(F.when(F.col("inside") > i + 1, F.col(t)["id"]), F.unhex(F.lit(""))) for i, t in enumerate(TURNS)]
    node = F.when(F.col("inside") == 0, F.col("prior")).otherwise(_key(F.col("prior"), *ids))
    parent = F.when(F.col("inside") == 1, F.col("prior")).when(F.col("inside") > 1, _key(F.col("prior"), *before))
    kept = [c for c in rolled.columns if c not in ("block", "prior", "inside", *TURNS)]
    return rolled.filter(own).select(
        node.alias("node"),
        parent.alias("parent"),
        (F.col("block") * BLOCK + F.col("inside")).alias("depth"),
        F.coalesce(F.element_at(F.array(*TURNS), F.greatest("inside", F.lit(1)))["words"], F.lit(0)).alias("words"),
        *kept,
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``turns`` has conv_id (a whole number, never null), turn, role and text; other columns are left
    out. Turns are taken by number (nulls first); equal numbers in a fixed order. Null roles and
    texts count as empty. ``conversations`` lists ids that may have no turns and end at the root; no
    conversation at all gives no node. A repeated turn row counts as one more turn.

    Nodes: node, parent, depth, conv_id (smallest member), parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens (words that would be stored once instead of once for each member, in
    the whole subtree). Ends: conv_id, node.

    The smallest member of a node is the smallest of all nodes below it on its own path too. So
    each node is counted for one conversation, and a subtree's total is the sum over its members,
    without those nodes of the smallest member that lie above.
    """
    spark = turns.sparkSession
    folder = new_workspace(spark, "prefix-tree")
    turn_blocks(turns, turns if conversations is None else conversations).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    _rollup(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    owned = (
        nodes.join(children, "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    )
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    owned = owned.withColumn("saved_above", F.coalesce(F.sum("saved").over(above), F.lit(0)))
    totals = owned.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _rollup(blocks.join(totals, "conv_id", "left"), "coalesce(sum(saved), 0) AS saved_members, coalesce(sum(leaves), 0) AS n_leaves")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = (
        owned.join(below.select("node", "saved_members", "n_leaves"), "node")
        .join(parents, "parent", "left")
        .select(
            "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("saved_members") - F.col("saved_above")).alias("saved_tokens"),
        )
    )
    return tree, blocks.filter("last IS NOT NULL").select("conv_id", F.col("last").alias("node"))
