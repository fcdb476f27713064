"""Jobs over the booking sites' hotel directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innflow.operators.identity import same_hotels
from innflow.session import new_workspace
from innflow.sources.tables import read_table


def hotel_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directory entry: the hotel it describes, so that reports can count each hotel once."""
    return same_hotels(read_table(spark, tables_dir, "site_hotels"), new_workspace(spark, "identity"))
