"""Data-quality checks and cleaning steps for any DataFrame.

Each check returns its findings as a small DataFrame instead of a log line,
so a caller can store, join or assert on them. Counting work is done in as
few passes as possible: a whole null profile is one aggregate, and duplicate
statistics are one grouping with map-side combining (a hot duplicate group
costs at most one row per map task in the shuffle).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innflow.functions.numeric import percent

_N = "__innflow_rows"
# Name of the row count in group_null_counts.
ROWS_COLUMN = _N
_DIGEST = "__innflow_digest"


def col_of(name: str) -> Column:
    """A column reference that survives dots and back-ticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def _reject_maps(df: DataFrame) -> None:
    maps = [f.name for f in df.schema.fields if "map<" in f.dataType.simpleString()]
    if maps:
        raise TypeError(f"full-row comparison is not defined for map columns: {maps}")


def _stack(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


# ---------------------------------------------------------------- checks


def check_not_empty(df: DataFrame) -> DataFrame:
    """One row: check, observed (row count), expected (1), status valid/invalid."""
    return df.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("not_empty").alias("check"),
        "observed",
        F.lit(1).cast("bigint").alias("expected"),
        F.when(F.col("observed") >= 1, "valid").otherwise("invalid").alias("status"),
    )


def width_status(observed: int, expected: int) -> str:
    if observed == expected:
        return "equal"
    return "above" if observed > expected else "below"


def check_width(df: DataFrame, expected: int) -> tuple[int, int, str]:
    """Column count, expected count and whether it is equal, above or below; reads no rows."""
    return len(df.columns), expected, width_status(len(df.columns), expected)


# ---------------------------------------------------------------- null profile


def null_counts(df: DataFrame) -> DataFrame:
    """One-row aggregate: row count and null count of every column (NaN is not null)."""
    return df.agg(
        F.count(F.lit(1)).alias(_N),
        *[F.count_if(col_of(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)],
    )


def bucket_of(null_count: Column, row_count: Column, threshold: float) -> Column:
    """'above' when null share > threshold percent (exact), 'below' when some, else 'none'."""
    return (
        F.when(null_count * F.lit(100) > F.lit(threshold) * row_count, "above")
        .when(null_count > 0, "below")
        .otherwise("none")
    )


def null_profile(df: DataFrame, threshold: float) -> DataFrame:
    """One row per column: column_name, null_count, row_count, null_pct, bucket."""
    counts = null_counts(df)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.col(_N).alias("row_count"), _stack(rows)).select(
        "column_name",
        "null_count",
        "row_count",
        percent(F.col("null_count"), F.col("row_count")).alias("null_pct"),
        bucket_of(F.col("null_count"), F.col("row_count"), threshold).alias("bucket"),
    )


def null_status(profile: DataFrame, threshold: float) -> DataFrame:
    """One row summarising a null profile: threshold, warning, both column lists."""
    is_above = F.col("bucket") == "above"
    is_below = F.col("bucket") == "below"
    return profile.agg(
        F.lit(threshold).cast("int").alias("threshold"),
        F.coalesce(F.bool_or(is_above), F.lit(False)).alias("warning"),
        F.sort_array(F.collect_list(F.when(is_above, F.col("column_name")))).alias("above_columns"),
        F.sort_array(F.collect_list(F.when(is_below, F.col("column_name")))).alias("below_columns"),
    )


@dataclass(frozen=True)
class NullReport:
    """A collected null profile: bounded by the number of columns."""

    threshold: float
    rows: list[Row]

    @property
    def above(self) -> list[str]:
        return [r["column_name"] for r in self.rows if r["bucket"] == "above"]

    @property
    def below(self) -> list[str]:
        return [r["column_name"] for r in self.rows if r["bucket"] == "below"]

    @property
    def row_count(self) -> int:
        return self.rows[0]["row_count"] if self.rows else 0


def collect_null_report(df: DataFrame, threshold: float) -> NullReport:
    """Run the profile (one aggregate job) and bring its per-column rows back."""
    return NullReport(threshold, null_profile(df, threshold).collect())


# ---------------------------------------------------------------- removal


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named columns; every row stays."""
    return df.drop(*names) if names else df


def has_null_in(df: DataFrame, names: Sequence[str]) -> Column:
    """True when a row is null, or NaN, in at least one named column."""
    hit = F.lit(False)
    for name in names:
        c = col_of(name)
        hit = hit | c.isNull()
        if _is_floating(df, name):
            hit = hit | F.isnan(c)
    return hit


def drop_null_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove rows null or NaN in any named column; no names keeps every row."""
    return df.where(~has_null_in(df, names)) if names else df


def null_row_stats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row: rows_before, rows_after, rows_removed, pct_removed of the row drop."""
    return (
        df.agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(~has_null_in(df, names)).alias("rows_after"),
        )
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
        .withColumn("pct_removed", percent(F.col("rows_removed"), F.col("rows_before")))
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """One of each set of equal rows, as it was; nulls equal nulls, NaN equals NaN, -0.0 equals 0.0.

    Grouping rewrites -0.0 to 0.0 in its keys, so floating columns are compared by a copy.
    """
    _reject_maps(df)
    floating = [f.name for f in df.schema if re.search("float|double", f.dataType.simpleString())]
    copies = {f"__innflow_same_{i}": col_of(c) for i, c in enumerate(floating)}
    keys = [c for c in df.columns if c not in floating] + list(copies)
    return df.withColumns(copies).dropDuplicates(keys).drop(*copies) if copies else df.dropDuplicates()


def _text(field: T.StructField) -> Column | None:
    """A column as text that is equal for equal values only; None for types without such a text."""
    c, kind = col_of(field.name), field.dataType
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return (c + F.lit(0.0)).cast("string")  # -0.0 equals 0.0
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(c).cast("string")
    plain = isinstance(kind, (T.IntegralType, T.DecimalType, T.BooleanType, T.DateType)) or kind == T.StringType()
    return c.cast("string") if plain else None


def with_digest(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` with the named columns as they are and a digest in place of the others.

    Two rows are equal in the result exactly if they are in ``df``: the digest is half of a
    SHA-256, and lengths keep values apart. Comparing whole rows this way moves and holds a few
    bytes instead of long texts. Nested and binary columns stay beside the digest.
    """
    texts = {f.name: _text(f) for f in df.schema.fields if f.name not in names}
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts.values() if t is not None]
    digest = F.unhex(F.left(F.sha2(F.concat(F.lit(""), *parts), 256), F.lit(32)))
    others = [c for c, t in texts.items() if t is None]
    return df.select(*[col_of(c) for c in [*names, *others]], digest.alias(_DIGEST))


def distinct_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The named columns of each distinct row; rows that differ in other columns alone stay apart."""
    return deduplicate(with_digest(df, names)).select(*[col_of(c) for c in names])


def rows_not_in(df: DataFrame, other: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` that ``other`` lacks; nulls equal nulls. Both have the same columns.

    Of ``other`` only digests move.
    """
    copies = {f"__innflow_copy_{i}": col_of(c) for i, c in enumerate(df.columns)}
    named = with_digest(df.distinct().withColumns(copies), df.columns)
    keys = [c for c in named.columns if c not in df.columns]
    known = with_digest(other.select(*[col_of(c).alias(n) for c, n in zip(df.columns, copies, strict=True)]), [])
    same = [named[k].eqNullSafe(known[k]) for k in keys]
    return named.join(known, same, "left_anti").select(*[col_of(c) for c in df.columns])


def row_multiplicity(df: DataFrame, count_name: str = "copies", names: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows with how often each occurs (one shuffle, combined map-side).

    With ``names``, only these columns of each distinct row are returned.
    """
    _reject_maps(df)
    compared = df if names is None else with_digest(df, names)
    counted = compared.groupBy(*[col_of(c) for c in compared.columns]).agg(F.count(F.lit(1)).alias(count_name))
    return counted if names is None else counted.select(*[col_of(c) for c in names], count_name)


def duplicate_stats(df: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after (distinct), duplicates_removed, pct_removed, has_duplicates."""
    counted = row_multiplicity(df, _N, [])
    return (
        counted.agg(
            F.coalesce(F.sum(_N), F.lit(0)).cast("bigint").alias("rows_before"),
            F.count(F.lit(1)).alias("rows_after"),
        )
        .withColumn("duplicates_removed", F.col("rows_before") - F.col("rows_after"))
        .withColumn("pct_removed", percent(F.col("duplicates_removed"), F.col("rows_before")))
        .withColumn("has_duplicates", F.col("duplicates_removed") > 0)
    )


# ---------------------------------------------------------------- cleaning plan


@dataclass
class Cleaning:
    """The silver cleaning of one input, decided by one eager null profile.

    Order matters: profile once, drop the columns above the threshold, drop
    rows null in the columns below it (the profile is not recomputed), then
    remove full-row duplicates, so rows that differ only in a dropped column
    collapse.
    """

    source: DataFrame
    report: NullReport
    expected_width: int

    @property
    def above(self) -> list[str]:
        return self.report.above

    @property
    def below(self) -> list[str]:
        return self.report.below

    @property
    def without_sparse_columns(self) -> DataFrame:
        return drop_columns(self.source, self.above)

    @property
    def without_null_rows(self) -> DataFrame:
        return drop_null_rows(self.without_sparse_columns, self.below)

    @property
    def cleaned(self) -> DataFrame:
        return deduplicate(self.without_null_rows)

    def width_checks(self) -> list[tuple[str, int, int, str]]:
        """(stage, observed, expected, status) before and after the column drop."""
        typed = len(self.source.columns)
        after = len(self.without_sparse_columns.columns)
        after_expected = self.expected_width - len(self.above)
        return [
            ("typed", typed, self.expected_width, width_status(typed, self.expected_width)),
            ("after_column_drop", after, after_expected, width_status(after, after_expected)),
        ]


def plan_cleaning(df: DataFrame, threshold: float = 10, expected_width: int | None = None) -> Cleaning:
    """Profile ``df`` once at ``threshold`` percent and plan the cleaning."""
    width = len(df.columns) if expected_width is None else expected_width
    return Cleaning(df, collect_null_report(df, threshold), width)


# ---------------------------------------------------------------- cleaning per group


def group_null_counts(df: DataFrame, group: str) -> DataFrame:
    """Per value of ``group``: row count and null count of every other column."""
    cols = [c for c in df.columns if c != group]
    return df.groupBy(col_of(group)).agg(
        F.count(F.lit(1)).alias(_N),
        *[F.count_if(col_of(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)],
    )


def clean_within_groups(
    df: DataFrame, group: str, profiles: DataFrame, threshold: float
) -> DataFrame:
    """The silver cleaning applied to each group separately, in one pass.

    ``profiles`` is :func:`group_null_counts` of ``df`` (one small row per
    group); adaptive execution chooses the join and splits a group holding many
    rows. In each group, a column above the
    threshold is blanked, which makes rows differing only there equal, as
    dropping it would; rows null or NaN in a column with some nulls at or
    below the threshold are removed; then distinct rows are kept per group.
    Every column stays in the output; blanked ones are null.
    """
    cols = [c for c in df.columns if c != group]
    joined = df.join(profiles, group)
    rows = F.col(_N)
    kept, hit = [], F.lit(False)
    for i, c in enumerate(cols):
        nulls = F.col(f"c{i}")
        above = nulls * F.lit(100) > F.lit(threshold) * rows
        below = (nulls > 0) & ~above
        missing = col_of(c).isNull()
        if _is_floating(df, c):
            missing = missing | F.isnan(col_of(c))
        hit = hit | (below & missing)
        kept.append(F.when(above, F.lit(None)).otherwise(col_of(c)).alias(c))
    return joined.where(~hit).select(col_of(group), *kept).dropDuplicates()
