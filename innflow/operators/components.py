"""Connected components of a large graph by alternating star contractions.

The method is that of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
each step links a node's neighbours to the smallest of them, which shortens all paths at
once. A node's neighbours are never gathered; only their minimum is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours in ``edges`` (node, near) to the smallest of node and neighbours."""
    least = edges.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return edges.join(least, "node")


def connected(links: DataFrame, folder: str) -> DataFrame:
    """The component of each linked node: node, component (its smallest node).

    ``links`` has the columns a and b, without nulls. Each step is written below ``folder``,
    so a lost executor costs no earlier step.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame, name: str) -> DataFrame:
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def figure(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(links, "links")
    before = figure(edges)
    for step in range(1, 100):
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("near"))
        )
        large = stored(_star(both).filter("near > node").select(F.col("near").alias("a"), F.col("least").alias("b")), f"large-{step}")
        down = _star(large.select(F.col("a").alias("node"), F.col("b").alias("near")))
        pairs = down.select(F.explode(F.array(F.struct("near", "least"), F.struct(F.col("node").alias("near"), "least"))).alias("p"))
        edges = stored(pairs.select(F.col("p.near").alias("a"), F.col("p.least").alias("b")), f"small-{step}")
        after = figure(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("the components did not settle")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
