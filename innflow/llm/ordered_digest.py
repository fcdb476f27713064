"""SHA-256 of values joined in a fixed order, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOTHING = hashlib.sha256(b"").hexdigest()


def ordered_sha256(rows: DataFrame, key: str, order: list[Column], value: Column, separator: str) -> DataFrame:
    """The digest of each key's values, by rising ``order``, joined by ``separator``: key, sha256 (lowercase hex).

    ``key`` has no nulls. Sorted rows pass through the task one after another, so a group needs
    no memory of its own; its rows do meet in one task, as the digest of a sequence demands.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between = separator.encode()
        current, digest, kind = None, None, None
        for batch in batches:
            kind = batch.column(0).type
            ended = []
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                if digest is not None and k == current:
                    digest.update(between)
                    digest.update(v)
                else:
                    if digest is not None:
                        ended.append((current, digest.hexdigest()))
                    current, digest = k, hashlib.sha256(v)
            if ended:
                yield _digests(ended, kind, key)
        if digest is not None:
            yield _digests([(current, digest.hexdigest())], kind, key)

    sort_keys = [c.alias(f"_order{i}") for i, c in enumerate(order)]
    dealt = rows.select(key, value.alias("_value"), *sort_keys).repartition(key)
    ordered = dealt.sortWithinPartitions(key, *[f"_order{i}" for i in range(len(order))])
    return ordered.select(key, "_value").mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, sha256 string")


def _digests(ended: list[tuple], kind: pa.DataType, key: str) -> pa.RecordBatch:
    keys, digests = zip(*ended, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests)], names=[key, "sha256"])
