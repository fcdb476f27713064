"""Read-only null and duplicate audit of stored tables.

Per table, one grouping over all columns gives every figure: the sum of the
group sizes is the row count, the number of groups is the distinct row count,
and a column's null count is the summed size of the groups where it is null.
That is one shuffle per table (combined map-side) instead of separate
passes for nulls and duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innflow.functions.numeric import percent
from innflow.operators.quality import col_of, row_multiplicity, width_status, with_digest

AUDIT_COLUMNS = [
    "table_name",
    "column_name",
    "row_count",
    "null_count",
    "null_pct",
    "distinct_rows",
    "duplicate_rows",
    "duplicate_pct",
]

_N = "__innflow_copies"
# One digit per column: 1 where it is null.
_NULLS = "__innflow_nulls"


def audit_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column of ``df`` with the table's null and duplicate figures."""
    nulls = F.concat(F.lit(""), *[F.when(col_of(c).isNull(), "1").otherwise("0") for c in df.columns])
    groups = row_multiplicity(df.withColumn(_NULLS, nulls), _N, [_NULLS])
    totals = groups.agg(
        F.coalesce(F.sum(_N), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[
            F.coalesce(F.sum(F.when(F.substring(_NULLS, i + 1, 1) == "1", F.col(_N))), F.lit(0))
            .cast("bigint")
            .alias(f"n{i}")
            for i, c in enumerate(df.columns)
        ],
    )
    per_column = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return totals.select("row_count", "distinct_rows", per_column).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        percent(F.col("null_count"), F.col("row_count")).alias("null_pct"),
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
        percent(F.col("row_count") - F.col("distinct_rows"), F.col("row_count")).alias(
            "duplicate_pct"
        ),
    )


def audit_tables(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Audit several tables into one result (one plan, one job when collected)."""
    parts = [audit_table(df, name) for name, df in tables]
    if not parts:
        raise ValueError("nothing to audit")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stored_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the stored tables of a database; temporary views are skipped."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def audit_database(spark: SparkSession, database: str) -> DataFrame:
    """Audit every stored table of ``database``; no table is changed."""
    names = stored_tables(spark, database)
    return audit_tables((name, spark.table(f"`{database}`.`{name}`")) for name in names)


def check_table(df: DataFrame, database: str, table_name: str, expected_columns: int | None = None) -> DataFrame:
    """One row: size, column count against the expected number, columns with nulls, repeated rows.

    One grouping over all columns, combined map-side. Without an expected number, it and
    ``width`` are null.
    """
    names = sorted(df.columns)
    nulls = F.concat(F.lit(""), *[F.when(col_of(c).isNull(), "1").otherwise("0") for c in names])
    rows = with_digest(df.withColumn(_NULLS, nulls), [_NULLS])
    groups = rows.groupBy(*[col_of(c) for c in rows.columns]).agg(F.count(F.lit(1)).alias(_N))
    totals = groups.agg(
        F.coalesce(F.sum(_N), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.max(F.substring(_NULLS, i + 1, 1) == "1").alias(f"n{i}") for i, c in enumerate(names)],
    )
    width = None if expected_columns is None else width_status(len(names), expected_columns)
    return totals.select(
        F.lit(database).alias("database"),
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(len(names)).alias("observed_columns"),
        F.lit(expected_columns).cast("int").alias("expected_columns"),
        F.lit(width).cast("string").alias("width"),
        F.array_compact(F.array(*[F.when(F.col(f"n{i}"), F.lit(c)) for i, c in enumerate(names)])).alias("null_columns"),
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def check_database(spark: SparkSession, database: str, expected_columns: Mapping[str, int]) -> DataFrame:
    """:func:`check_table` for every stored table that the catalog lists in ``database``.

    ``expected_columns`` gives column counts by table name. No table is changed, and no finding
    stops the job. A database without tables gives no row.
    """
    checks = [
        check_table(spark.table(f"`{database}`.`{name}`"), database, name, expected_columns.get(name))
        for name in stored_tables(spark, database)
    ]
    none = check_table(spark.range(0), database, "").limit(0)
    return reduce(DataFrame.unionByName, checks) if checks else none


def approx_duplicate_share(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct rows and duplicate share of a table, without an exact distinct.

    HyperLogLog++ sketches are merged map-side, so the cost is one scan and a
    tiny exchange. ``rsd`` is the relative standard deviation of the estimate.
    """
    whole_row = F.struct(*[col_of(c) for c in df.columns])
    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(whole_row, rsd).alias("est_distinct_rows"),
    )
    share = percent(F.col("row_count") - F.col("est_distinct_rows"), F.col("row_count"))
    return stats.select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "est_distinct_rows",
        F.least(F.greatest(share, F.lit(0.0)), F.lit(100.0)).alias("est_duplicate_pct"),
    )
