"""Insert-if-absent: the rows an insert-only load may append.

A batch row is admitted when its key equals no row of a guard table. The
comparison is exact on every key column and a null never matches, so a row
with a null key is always admitted. Admitted rows are never updates: a key
already present keeps its stored figures. Expressed as a left anti join, so
Spark picks the strategy at run time (adaptive execution broadcasts the
guard only when its measured size is under the broadcast threshold).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def insert_if_absent(batch: DataFrame, guard: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose ``keys`` match no guard row.

    The guard is reduced to its distinct keys first (combined map-side), so a
    key repeated many times in the guard cannot overload one task of the join.
    """
    keys = list(keys)
    guard_keys = guard.select(*keys).distinct()
    return batch.join(guard_keys, keys, "left_anti").select(*batch.columns)
