"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read one table of the folder; filters and projections reach the scan.

    ``partitions`` deals the rows out anew, for a table stored as a few large row groups.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.repartition(partitions) if partitions else df
