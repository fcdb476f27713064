"""Steps that take documents and return documents, with every column they were given."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source")


def beside_other_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``step`` while columns that it doesn't know have neutral names.

    So none of them can clash with a helper column of the step, whatever it is called.
    """
    neutral = {c: f"other{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
    done = step(docs.withColumnsRenamed(neutral))
    return done.withColumnsRenamed({new: old for old, new in neutral.items()}).select(*[f"`{c}`" for c in docs.columns])


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand rows to Python in batches of at most ``rows``, for the rest of the session.

    Spark's default of 10,000 suits numbers; that many documents fill memory on both sides.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
