"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before it left, decides on all of them and returns
what stays. Its result is written as Parquet below the folder named by spark.checkpoint.dir and
read again, so a failure costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innflow.llm import exact_copies, mixing, near_copies, packing, quality
from innflow.llm.stages import small_batches
from innflow.session import new_workspace
from innflow.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and garbled documents."""
    small_batches(spark)
    return quality.drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    small_batches(spark)
    return exact_copies.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, linked from 80 % of their wording."""
    small_batches(spark)
    return near_copies.drop_near_copies(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in as few sequences as possible."""
    small_batches(spark)
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
