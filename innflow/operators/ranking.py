"""Gap-free global positions over a total order, computed in parallel.

A window function without ``PARTITION BY`` would move every row into one
task. Instead the rows are range-partitioned and sorted by the order keys
(a distributed sort), checkpointed so that partition contents are fixed, and
each row's position is its partition's offset plus its index inside the
partition. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innflow.session import shared_dir

_PART = "__part"
_MID = "__row_id"
_OFFSET = "__offset"


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order``.

    ``order`` must be a total order (ties broken by the caller) for the
    positions to be deterministic. The result is sorted by position.
    """
    spark = df.sparkSession
    shared_dir(spark)  # reliable checkpoints need the shared folder
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_MID),
    )
    sizes = sorted(
        (r[_PART], r["count"]) for r in tagged.groupBy(_PART).count().collect()
    )
    offsets, running = [], 0
    for part, size in sizes:
        offsets.append((part, running))
        running += size
    offset_df = spark.createDataFrame(
        offsets,
        T.StructType(
            [T.StructField(_PART, T.IntegerType(), False), T.StructField(_OFFSET, T.LongType(), False)]
        ),
    )
    # One row per partition of the checkpoint: bounded by the partition count.
    local_index = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offset_df), _PART)
        .withColumn(name, F.col(_OFFSET) + local_index + F.lit(1))
        .drop(_PART, _MID, _OFFSET)
        .orderBy(name)
    )
