"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its five-word shingles. Sixteen sorted orders of its signature, each
starting with other hashes, bring similar documents together: those that share a prefix
form a region, and a region with many documents is split by longer prefixes. Within a region each
document is paired with the neighbours whose sketches agree most, and every pair is
confirmed on the full sets. Documents with the same set count once.

In a crowded region a document may have more partners than the neighbours looked at. What such
regions hold in different groups is compared by an exact join: two sets that are similar enough
share one of their rarest shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.llm.compact import compress_texts, expand_texts
from innflow.operators.components import connected
from innflow.llm.stages import beside_other_columns
from innflow.llm.words import Texts, mix, pieces, texts_of, windows, words_of
from innflow.session import new_workspace
from innflow.sources.tables import read_table

SHINGLE = 5
PERCENT = 85
ORDERS = 16
PREFIX = 4
HASHES = ORDERS * PREFIX
# How often a pair at the wanted similarity may be missed by chance, in each of two steps.
MISSED = 1.5e-5
MOST_IN_REGION = 4096
NEIGHBOURS = 8
REACH = 128
# Documents of crowded regions from which common shingles are learned.
SAMPLE = 2000
# Rows with the same shingle that one task compares with as many others.
CELL = 2000

_random = np.random.Generator(np.random.PCG64(42))
_FLIP = _random.integers(0, 2**63, HASHES, dtype=np.uint64)
_TIMES = _random.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_agreeing(percent: int) -> int:
    """Agreeing sketch bytes, of 64, that a pair at this similarity has but for a chance of MISSED."""
    same = percent / 100 + (1 - percent / 100) / 256
    fewer = 0.0
    for k in range(HASHES + 1):
        fewer += math.comb(HASHES, k) * same**k * (1 - same) ** (HASHES - k)
        if fewer > MISSED:
            return k
    return HASHES


def region_depth(percent: int) -> int:
    """The most hashes of an order by which a pair at this similarity still meets in some region."""
    return max((k for k in range(2, PREFIX + 1) if (1 - (percent / 100) ** k) ** ORDERS <= MISSED), default=1)


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z read as a-z.

    A text with fewer than five words is one shingle; a text without words has none.
    """
    words = words_of(texts, fold_case=True)
    hashes, _, begin = windows(words.hashes, words.first, SHINGLE)
    out = []
    for k, n in enumerate(np.diff(words.first)):
        if n >= SHINGLE:
            out.append(np.unique(hashes[begin[k] : begin[k + 1]]))
        else:
            few = words.hashes[words.first[k] : words.first[k + 1]]
            out.append(windows(few, np.array([0, n]), n)[0] + np.uint64(n) if n else few)
    return out


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at : at + 4096, None] ^ _FLIP) * _TIMES
        least = np.minimum(least, part.min(axis=0))
    return least


def _name(shingles: np.ndarray) -> bytes:
    """A 128-bit name of the set."""
    return np.array([mix(shingles).sum(), mix(shingles ^ _FLIP[0]).sum()], np.uint64).tobytes()


def describe(docs: DataFrame, depth: int = PREFIX) -> DataFrame:
    """Each document's set: doc_id, n_shingles, node (the set's name), regions, sketch.

    A region number stands for an order and its first ``depth`` hashes; the sketch has a byte of each hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(texts_of(batch.column("text")))
            signatures = np.array([_signature(s) for s in sets])
            regions = mix(signatures[:, ::PREFIX] + np.arange(ORDERS, dtype=np.uint64))
            for k in range(1, depth):
                regions = mix(regions ^ signatures[:, k::PREFIX])
            sketches = (signatures >> np.uint64(40)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_name(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array(list(regions.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([s.tobytes() for s in sketches], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "node", "regions", "sketch"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, node binary, regions array<long>, sketch binary"
    )


def region_members(nodes: DataFrame, folder: str) -> DataFrame:
    """The nodes of all regions with more than one: region, place (the sketch in that order), node.

    A region above MOST_IN_REGION is divided by the next four hashes, and so on to depth 16. The
    sizes of regions are written below ``folder``.
    """
    spots = nodes.select("node", F.posexplode("regions").alias("order", "region"))
    sizes = spots.groupBy("region").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    sizes.write.parquet(f"{folder}/regions")
    shared = nodes.sparkSession.read.parquet(f"{folder}/regions")
    turned = F.expr(f"concat(substring(sketch, order * {PREFIX} + 1), substring(sketch, 1, order * {PREFIX}))")
    members = (
        spots.join(shared, "region").join(nodes.select("node", "sketch"), "node").select("region", "size", turned.alias("place"), "node")
    )
    if shared.filter(F.col("size") > MOST_IN_REGION).isEmpty():
        return members.drop("size")
    for depth in range(PREFIX, 4 * PREFIX, PREFIX):
        deeper = F.xxhash64("region", F.expr(f"substring(place, {depth + 1}, {PREFIX})"))
        members = members.withColumn("region", F.when(F.col("size") > MOST_IN_REGION, deeper).otherwise(F.col("region")))
        if depth < 3 * PREFIX:
            large = members.filter(F.col("size") > MOST_IN_REGION).groupBy("region").agg(F.count(F.lit(1)).alias("_size"))
            members = members.join(large, "region", "left").withColumn("size", F.coalesce("_size", "size")).drop("_size")
    return members.drop("size")


def _neighbours(region: np.ndarray, place: np.ndarray, fresh: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows from ``fresh`` on, the earlier rows of their region that agree most with them."""
    rows = np.arange(fresh, len(region))
    left, right, agree = [], [], []
    for step in range(1, REACH + 1):
        rows = rows[rows >= step]
        rows = rows[region[rows] == region[rows - step]]
        if not len(rows):
            break
        same = (place[rows] == place[rows - step]).sum(axis=1)
        near = same >= least
        left.append(rows[near])
        right.append(rows[near] - step)
        agree.append(same[near])
    if not left:
        return rows, rows, rows
    left, right, agree = map(np.concatenate, (left, right, agree))
    order = np.lexsort((-agree, left))
    left, right, agree = left[order], right[order], agree[order]
    rank = np.arange(len(left)) - np.searchsorted(left, left)
    return left[rank < NEIGHBOURS], right[rank < NEIGHBOURS], agree[rank < NEIGHBOURS]


def candidate_pairs(members: DataFrame, least: int) -> DataFrame:
    """Pairs of neighbours in some order, each once: a, b, agree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = kept.num_rows if kept else 0
            both = pa.Table.from_batches([*([kept] if kept else []), batch]).combine_chunks().to_batches()[0]
            region = both.column("region").to_numpy()
            place = np.frombuffer(b"".join(both.column("place").to_pylist()), np.uint8).reshape(-1, HASHES)
            left, right, agree = _neighbours(region, place, fresh, least)
            a, b = both.column("node").take(pa.array(left)), both.column("node").take(pa.array(right))
            yield pa.RecordBatch.from_arrays([a, b, pa.array(agree.astype(np.int32))], names=["a", "b", "agree"])
            kept = both.slice(max(0, both.num_rows - REACH))

    lined_up = members.repartition("region").sortWithinPartitions("region", "place", "node")
    found = lined_up.mapInArrow(run, "a binary, b binary, agree int")
    return found.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("agree").alias("agree"))


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the nodes in ``wanted`` (node, doc_id): node, shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(texts_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_name(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["node", "shingles"],
            )

    ids = wanted.select(F.col("doc_id").alias("_id")).distinct().hint("merge")
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return texts.select("text").mapInArrow(run, "node binary, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.select("a", "b").join(x.hint("merge"), "a").join(y.hint("merge"), "b").mapInArrow(run, "a binary, b binary")


def crowded_nodes(nodes: DataFrame, group: DataFrame) -> DataFrame:
    """The nodes of regions in which a neighbour may have been left out, and their components.

    Up to NEIGHBOURS + 1 nodes are all compared with each other, and those of one component
    need no further link.
    """
    labelled = nodes.join(group, "node", "left").select("node", "regions", F.coalesce("component", "node").alias("component"))
    spots = labelled.select("node", "component", F.explode("regions").alias("region"))
    crowded = (
        spots.groupBy("region")
        .agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
        .filter((F.col("size") > NEIGHBOURS + 1) & (F.col("low") != F.col("high")))
    )
    return spots.join(crowded.select("region"), "region", "left_semi").select("node", "component").distinct()


def _common_shingles(sets: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that a sample of the sets has more than twice, sorted, and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(shingles)], names=["shingle"])

    sample = sets.filter(F.pmod(F.xxhash64("node"), F.lit(count // SAMPLE + 1)) == 0).select("shingles")
    often = sample.mapInArrow(run, "shingle long").groupBy("shingle").count().filter("count > 2")
    found = often.orderBy(F.desc("count"), "shingle").limit(100_000).toArrow()
    shingles = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found.column("count").to_numpy()[order]


def rare_shingle_pairs(sets: DataFrame, count: int, percent: int) -> DataFrame:
    """All pairs of different components whose sets may be similar enough, each once: a, b.

    Shingles have one order for all sets, rare ones first. It may be any order: the counts behind it
    come from a sample and only decide how many pairs are compared in vain. With s for the wanted
    similarity, the first common shingle is among the first 1 - 2s / (1 + s) of the smaller
    set and the first 1 - s of the larger one, and enough shingles follow it in both.
    """
    common, times = _common_shingles(sets, count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, sizes = [], []
            for shingles in batch.column("shingles").to_pylist():
                shingles = np.frombuffer(shingles, np.uint64)
                n = len(shingles)
                often = np.zeros(n, np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    often = np.where(common[at] == shingles, times[at], 0)
                firsts.append(shingles[np.lexsort((shingles, often))][: n - -(-percent * n // 100) + 1])
                sizes.append(n)
            if not sizes:
                continue
            taken = [len(first) for first in firsts]
            owner = np.repeat(np.arange(len(taken)), taken)
            place = np.concatenate([np.arange(k) for k in taken])
            n = np.array(sizes)[owner]
            early = place <= n - -(-2 * percent * n // (100 + percent))
            columns = [batch.column(name).take(pa.array(owner)) for name in ("node", "component")]
            columns += map(pa.array, (np.concatenate(firsts).view(np.int64), place, n, early))
            yield pa.RecordBatch.from_arrays(columns, names=["node", "component", "shingle", "place", "n", "early"])

    rare = sets.mapInArrow(run, "node binary, component binary, shingle long, place long, n long, early boolean")
    held = (
        rare.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("early").alias("earlies"), F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("earlies > 0 AND low != high")
        .select("shingle", F.ceil(F.col("earlies") / CELL).alias("down"), F.ceil(F.col("rows") / CELL).alias("across"))
    )
    rare = rare.join(held, "shingle")
    spot = F.xxhash64("node")
    # A common shingle's pairs are dealt over a grid of cells, each row to one line of it.
    x = rare.filter("early").withColumn("row", F.pmod(spot, "down")).withColumn("column", F.explode(F.sequence(F.lit(0), F.col("across") - 1)))
    y = rare.withColumn("column", F.pmod(spot, "across")).withColumn("row", F.explode(F.sequence(F.lit(0), F.col("down") - 1)))
    needed = F.expr(f"{percent} * (x.n + y.n)")
    left = F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place"))
    return (
        x.alias("x")
        .join(
            y.alias("y").hint("merge"),
            F.expr("x.shingle = y.shingle AND x.row = y.row AND x.column = y.column AND x.component != y.component")
            & F.expr(f"(x.n < y.n OR x.n = y.n AND x.node < y.node) AND 100 * x.n >= {percent} * y.n")
            & (left * (100 + percent) >= needed),
        )
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )


def grouped_further(group: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """The components after more links, from those before: node, component.

    Only the components that a link joins are looked at again, not their members.
    """
    if links.isEmpty():
        return group
    at_a, at_b = (group.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    between = links.join(at_a, "a", "left").join(at_b, "b", "left").select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    joined = connected(between, folder).select(F.col("node").alias("component"), F.col("component").alias("larger"))
    alone = joined.select(F.col("component").alias("node"), "component").join(group, "node", "left_anti")
    return group.unionByName(alone).join(joined, "component", "left").select("node", F.coalesce("larger", "component").alias("component"))


def find_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Each document with its group: doc_id, n_shingles, component_id, kept, node.

    Documents are linked when their sets share at least ``percent`` of their union; a group is all that
    links reach, named by its smallest doc_id, whose document is kept. A text without words (or
    null) is linked with nothing. A null doc_id counts as the largest. Repeated rows are each
    returned; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "near-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = stored(describe(docs, region_depth(percent)), "rows")
    nodes = stored(
        rows.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.min("regions").alias("regions"), F.min("sketch").alias("sketch")),
        "nodes",
    )
    pairs = stored(candidate_pairs(region_members(nodes, folder), least_agreeing(percent)), "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stored(_full_sets(docs, nodes.join(paired, "node")).join(paired, "node", "left_semi").dropDuplicates(["node"]), "sets")

    # The closest pair of each node connects most groups, which leaves few pairs across groups.
    closest = pairs.groupBy("a").agg(F.max_by("b", "agree").alias("b"))
    closest = closest.unionByName(pairs.groupBy("b").agg(F.max_by("a", "agree").alias("a")).select("a", "b")).distinct()
    first = stored(_confirmed(closest, sets, percent), "first")
    group = connected(first, f"{folder}/groups-1")
    at_a, at_b = (group.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    across = (
        pairs.join(closest, ["a", "b"], "left_anti")
        .join(at_a, "a", "left")
        .join(at_b, "b", "left")
        .filter("NOT coalesce(of_a = of_b, false)")
    )
    second = stored(_confirmed(across, sets, percent), "second")
    group = stored(grouped_further(group, second, f"{folder}/groups-2"), "groups")

    crowded = stored(crowded_nodes(nodes, group), "crowded")
    if count := crowded.count():
        texts = _full_sets(docs, nodes.join(crowded, "node"))
        sets = stored(texts.join(crowded, "node").dropDuplicates(["node"]), "crowded-sets")
        third = stored(_confirmed(rare_shingle_pairs(sets, count, percent), sets, percent), "third")
        group = grouped_further(group, third, f"{folder}/groups-3")

    named = nodes.select("node", "doc_id").join(group, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(least, "component").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "node"
    )


def drop_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near copies, all columns kept.

    Where several rows have the group's smallest doc_id, one of them stays; documents without
    words all stay. An empty table stays empty.
    """
    return beside_other_columns(docs, lambda renamed: _without_near_copies(renamed, percent))


def _without_near_copies(docs: DataFrame, percent: int) -> DataFrame:
    spark = docs.sparkSession
    path = f"{new_workspace(spark, 'near-copies')}/dropped"
    found = find_near_copies(docs, percent)
    stays = found.groupBy(F.col("doc_id").alias("_id")).agg(
        F.count(F.when(F.col("kept"), 1)).alias("_kept"), F.count(F.lit(1)).alias("_rows"), F.count("node").alias("_worded")
    )
    stays.filter("_kept < _rows OR _rows > 1 AND _worded > 0").write.parquet(path)
    touched = spark.read.parquet(path)
    joined = compress_texts(docs).join(touched, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    out = joined.filter("_rows IS NULL").select(*docs.columns)
    if touched.filter("_kept > 0").isEmpty():
        return expand_texts(out)
    return expand_texts(out.unionByName(joined.filter("_kept > 0").dropDuplicates(["doc_id"]).select(*docs.columns)))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents of a table folder."""
    return find_near_copies(read_table(spark, tables_dir, "documents")).drop("node")
