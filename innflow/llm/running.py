"""Running totals over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_BITS = 12


def running_total(df: DataFrame, group: str, place: str, value: str, total: str, slot_bits: int = SLOT_BITS) -> DataFrame:
    """Add the sum of ``value`` over the group's earlier rows and the row itself, as ``total``.

    ``group`` has no nulls. Rows are ordered by ``place``, an evenly spread 64-bit hash. Each
    group is cut into 2**slot_bits ranges of the hash: one small aggregate gives the sum before
    each range, and only a range's own rows are sorted together.
    """
    slotted = df.withColumn("_slot", F.shiftrightunsigned(place, 64 - slot_bits))
    sums = slotted.groupBy(group, "_slot").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(group, "_slot", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    upto = Window.partitionBy(group, "_slot").orderBy(place, value).rowsBetween(Window.unboundedPreceding, 0)
    return (
        slotted.join(before, [group, "_slot"])
        .withColumn(total, F.col("_before") + F.sum(value).over(upto))
        .drop("_slot", "_before")
    )
