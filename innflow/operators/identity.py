"""Directory entries that describe one hotel under differently written names.

Two entries are linked when their postcodes agree and their names differ by at most one character
in ten, both compared without case, accents, spaces and punctuation. Comparing all hotels of a
postcode with one another would grow with the square of a city's size. Instead each name yields
keys such that two names close enough always share one, and only names that share a key are
compared. The longer name decides how many edits are allowed, and so which keys apply:

* 10 to 19 characters, one edit: the name itself, and the name with one character left out.
* 20 to 39 characters, two or three edits: one half of the name has at most one of them, so the
  keys are those of the two halves.
* from 40 characters, a tenth of them: cut into pieces of eight, at least one piece is unchanged.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innflow.operators.components import connected

PIECE = 8


def fold_text(text: str | None) -> str | None:
    """Letters and digits only, in lower case and without accents; null if nothing is left."""
    if text is None:
        return None
    return re.sub(r"[\W_]+", "", unicodedata.normalize("NFKD", text).lower()) or None


def _one_left_out(text: str) -> Iterator[str]:
    return (text[:i] + text[i + 1 :] for i in range(len(text)))


def own_keys(name: str) -> set[str]:
    """Keys under which a name is found by names that are not longer."""
    size = len(name)
    if size < 10:
        return set()
    if size < 20:
        return {name, *_one_left_out(name)}
    if size < 40:
        head, tail = name[: size // 2], name[size // 2 :]
        return {f"{size}<{k}" for k in (head, *_one_left_out(head))} | {f"{size}>{k}" for k in (tail, *_one_left_out(tail))}
    return {name[i : i + PIECE] for i in range(0, size - PIECE + 1, PIECE)}


def search_keys(name: str) -> set[str]:
    """Keys that a name shares with every name of its length or more that is close enough."""
    size, keys = len(name), set()
    longer = size
    while longer - size <= longer // 10 and longer < 40:
        if 10 <= longer < 20:
            keys |= {name, *_one_left_out(name)}
        elif longer >= 20:
            # The half's counterpart can be one character shorter or longer.
            head = longer // 2
            tail = longer - head
            for mark, half, cut in (("<", head, lambda n: name[:n]), (">", tail, lambda n: name[max(size - n, 0) :])):
                same = cut(half)
                found = {cut(half - 1), same, *_one_left_out(same), *_one_left_out(cut(half + 1))}
                keys |= {f"{longer}{mark}{k}" for k in found}
        longer += 1
    if longer >= 40 and longer - size <= longer // 10:
        keys |= {name[i : i + PIECE] for i in range(size - PIECE + 1)}
    return keys


@F.pandas_udf(T.StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _own_keys(names: pd.Series) -> pd.Series:
    return names.map(lambda name: sorted(own_keys(name)))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _search_keys(names: pd.Series) -> pd.Series:
    return names.map(lambda name: sorted(search_keys(name)))


def close_names(names: DataFrame) -> DataFrame:
    """Pairs of linked names: a, b (their ids). ``names`` has id, postcode, name, all distinct."""

    def keyed(keys: Column, side: str) -> DataFrame:
        rows = names.select(F.col("id").alias(side), "postcode", F.col("name").alias(f"{side}_name"), F.explode(keys).alias("key"))
        return rows.select(side, "postcode", f"{side}_name", "key")

    longer, shorter = F.length("a_name"), F.length("b_name")
    allowed = F.floor(longer / 10).cast("int")
    # Both sides are many times the size of the names they come from, which Spark can't foresee:
    # without the hint it may send one of them whole to every task.
    return (
        keyed(_own_keys("name"), "a")
        .hint("merge")
        .join(keyed(_search_keys("name"), "b"), ["postcode", "key"])
        .where((F.col("a") != F.col("b")) & (longer >= shorter) & (longer - shorter <= allowed))
        .where(F.levenshtein("a_name", "b_name") <= allowed)
        .select("a", "b")
        .distinct()
    )


def same_hotels(entries: DataFrame, folder: str) -> DataFrame:
    """The hotel of each entry: entry_id, hotel_key (its smallest entry_id), entries (their number).

    ``entries`` has entry_id, hotel_name and postcode. An entry without a name or postcode is a
    hotel of its own. Equally written entries are compared once, however many there are. Steps
    are written below ``folder``, which must be new and seen by all executors.
    """
    spark = entries.sparkSession
    entries.select("entry_id", _folded("hotel_name").alias("name"), _folded("postcode").alias("postcode")).write.parquet(f"{folder}/entries")
    folded = spark.read.parquet(f"{folder}/entries")
    comparable = F.col("name").isNotNull() & F.col("postcode").isNotNull()
    folded.where(comparable).groupBy("postcode", "name").agg(
        F.min("entry_id").alias("id"), F.count(F.lit(1)).alias("entries")
    ).write.parquet(f"{folder}/names")
    names = spark.read.parquet(f"{folder}/names")
    groups = connected(close_names(names.select("id", "postcode", "name")), f"{folder}/groups")
    named = names.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("hotel_key", F.coalesce("component", "id"))
    sizes = named.groupBy("hotel_key").agg(F.sum("entries").alias("entries"))
    keyed = named.select("postcode", "name", "hotel_key").join(sizes, "hotel_key")
    alone = folded.where(~comparable).select("entry_id", F.col("entry_id").alias("hotel_key"), F.lit(1).cast("bigint").alias("entries"))
    return folded.join(keyed, ["postcode", "name"]).select("entry_id", "hotel_key", "entries").unionByName(alone)
