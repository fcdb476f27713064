"""Mixing sources to target weights by weighted fair queueing.

Each source's documents form a shuffled queue that repeats up to three times. A document's
virtual finish time is the number of words its source has sent by then, divided by the
source's weight. Serving all queues in order of finish time and stopping at the word budget
gives every source its share; a source that runs out leaves the rest to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innflow.llm.running import running_total
from innflow.llm.stages import beside_other_columns
from innflow.session import new_workspace
from innflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
TIME_RANGES = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row for each source: queue, source, source_size, weight, target, level.

    Sources in code point order, null last, take the weights in turn. Together the targets
    make up the size of all documents; none is above MOST_COPIES times its source's size,
    and what that cuts off is shared among the others by weight. ``level`` is the virtual
    time at which the targets are reached.
    """
    everything = Window.partitionBy(F.lit(0))
    by_need = everything.orderBy(F.col("most") / F.col("weight"), "queue")
    turn = (F.col("queue") % len(weights) + 1).cast("int")
    level = (F.sum("source_size").over(everything) - F.col("full_before")) / F.col("weight_left")
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("queue", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("most", MOST_COPIES * F.col("source_size"))
        .withColumn("full_before", F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("reached", F.when(level <= F.col("most") / F.col("weight"), level))
        .withColumn("level", F.coalesce(F.max("reached").over(everything), F.lit(0.0)))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")))
        .select("queue", "source", "source_size", "weight", "target", "level")
    )


def _place() -> Column:
    return F.xxhash64("doc_id", "text")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, taken, copies, place.

    ``size`` is the document's number of words (null: 0), ``taken`` the words that the mix
    takes from it, repeats counted. Documents without words are taken no times. The shuffle is
    a hash of id and text, so reruns agree; repeated rows are served one after the other.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "mix")
    docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), _place().alias("place")
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    targets = source_targets(sizes, weights).withColumnRenamed("source", "_source")
    queued = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    running_total(queued, "queue", "place", "size", "sent").write.parquet(f"{folder}/queues")
    queues = spark.read.parquet(f"{folder}/queues")

    finish = (F.col("sent") + F.col("round") * F.col("source_size")) / F.col("weight")
    turns = (
        queues.filter("size > 0")
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1))))
        .select("size", F.least(F.floor(finish / F.col("level") * TIME_RANGES), F.lit(2 * TIME_RANGES)).alias("range"), finish.alias("finish"), "queue", "place")
    )
    last = F.struct(*(F.lit(x).cast(kind) for x, kind in zip(_last_served(sizes, turns), ("double", "int", "long"), strict=True)))
    served = sum(
        (F.struct(finish.alias("finish"), "queue", "place") <= last).cast("int")
        for finish in ((F.col("sent") + k * F.col("source_size")) / F.col("weight") for k in range(MOST_COPIES))
    )
    copies = F.when(F.col("size") > 0, served).otherwise(0)
    return queues.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"), "place"
    )


def _last_served(sizes: DataFrame, turns: DataFrame) -> tuple[float, int, int]:
    """Finish time, queue and place of the last turn within the word budget.

    Turns are sorted by range of finish time; only the range in which the budget ends is
    sorted row by row.
    """
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    upto = Window.partitionBy(F.lit(0)).orderBy("range")
    cut = (
        turns.groupBy("range")
        .agg(F.sum("size").alias("words"))
        .select("range", "words", F.sum("words").over(upto).alias("upto"))
        .filter(F.col("upto") >= budget)
        .orderBy("range")
        .first()
    )
    if cut is None:
        return 0.0, 0, 0
    order = ["finish", "queue", "place"]
    left = budget - cut["upto"] + cut["words"]
    inside = turns.filter(F.col("range") == cut["range"]).withColumn("sum", F.sum("size").over(Window.partitionBy("range").orderBy(*order)))
    last = inside.filter(F.col("sum") <= left).agg(F.max(F.struct(*order)).alias("last")).first()["last"]
    last = last or turns.filter(F.col("range") < cut["range"]).agg(F.max(F.struct(*order)).alias("last")).first()["last"]
    return tuple(last) if last else (0.0, 0, 0)


def take_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The documents of the mix, each as often as it is taken, all columns kept.

    Rows that repeat both id and text share their turns evenly, rounded up. An empty table stays
    empty.
    """
    return beside_other_columns(docs, lambda renamed: _taken(renamed, weights))


def _taken(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    taken = (
        mix_sources(docs, weights)
        .filter("copies > 0")
        .groupBy(F.col("place").alias("_place"))
        .agg(F.ceil(F.avg("copies")).cast("int").alias("_copies"))
    )
    return (
        docs.withColumn("_place", _place())
        .join(taken.hint("merge"), "_place")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents of a table folder, one row for each document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("copies", "place")
