"""The offers' cleaning for any dataset: profile, drop sparse columns and incomplete rows, keep distinct rows."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from innflow.operators.quality import col_of, deduplicate, plan_cleaning
from innflow.plans import warehouse as wh
from innflow.sources.tables import read_table

log = logging.getLogger(__name__)

# Tables of a shop next to the hotel crawls.
SHOP_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events")


@dataclass(frozen=True)
class DatasetRun:
    """What the cleaning of one table took away and left."""

    table_name: str
    rows_in: int
    dropped_columns: list[str]
    null_rows_removed: int
    duplicates_removed: int
    rows_out: int
    nulls_after: dict[str, int]


def clean_dataset(lake: wh.Lakehouse, name: str, rows: DataFrame, threshold: float = 10) -> DatasetRun:
    """Clean ``rows`` by their own null profile and write them as the silver table ``name``.

    Columns with more than ``threshold`` percent nulls go, then rows null or NaN in a column with
    fewer nulls, then repeats. Two passes: the profile, and the write, during which the other
    figures are observed. Values are never changed. A table of sparse columns only is refused.
    """
    cleaning = plan_cleaning(rows, threshold)
    if len(cleaning.above) == len(rows.columns):
        raise ValueError(f"{name}: every column has more than {threshold} percent nulls")
    token = uuid.uuid4().hex[:6]
    complete, written = Observation(f"complete_{token}"), Observation(f"written_{token}")
    final = deduplicate(cleaning.without_null_rows.observe(complete, F.count(F.lit(1)).alias("rows")))
    nulls = [F.count_if(col_of(c).isNull()).alias(f"n{i}") for i, c in enumerate(final.columns)]
    final = final.observe(written, F.count(F.lit(1)).alias("rows"), *nulls)
    lake.overwrite(wh.TableSpec("silver", name, final.schema, required=()), final)
    rows_in = cleaning.report.row_count
    # Spark plans no work for an empty table, and then observes nothing.
    figures = written.get if rows_in else {}
    left, out = complete.get["rows"] if rows_in else 0, figures.get("rows", 0)
    run = DatasetRun(
        name, rows_in, sorted(cleaning.above), rows_in - left, left - out, out,
        {c: figures.get(f"n{i}", 0) for i, c in enumerate(final.columns)},
    )
    log.info("%s: null report before: above=%s below=%s", name, cleaning.above, cleaning.below)
    log.info("%s: columns with nulls after: %s", name, [c for c, n in run.nulls_after.items() if n])
    return run


def clean_datasets(lake: wh.Lakehouse, tables_dir: str, names: Sequence[str]) -> DataFrame:
    """Clean tables of a folder, each on its own; one row per table with what was removed."""
    runs = [clean_dataset(lake, name, read_table(lake.spark, tables_dir, name)) for name in names]
    return lake.spark.createDataFrame(
        [(r.table_name, r.rows_in, r.dropped_columns, r.null_rows_removed, r.duplicates_removed, r.rows_out) for r in runs],
        "table_name string, rows_in long, dropped_columns array<string>, null_rows_removed long, "
        "duplicates_removed long, rows_out long",
    )


def clean_shop_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and write the shop's tables; what was removed from each."""
    return clean_datasets(wh.Lakehouse.fresh(spark, "datasets"), tables_dir, SHOP_TABLES)
