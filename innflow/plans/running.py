"""The room and demand reports kept up to date by adding one crawl file at a time.

Two ops tables hold sums and counts instead of finished figures, each crawl file's in a partition
of its own. Loading a file adds up that file's offers alone and adds the partition, so neither an
older crawl nor its figures are read or written again, and every mean is still one over single
offers. A partition is there as a whole or not at all: no stop can count a file twice. Files that
wait together are cleaned and added up in one pass, still apart, and loaded one after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innflow.operators import reports as rep
from innflow.operators.offers import complete_offers
from innflow.plans import warehouse as wh
from innflow.plans.cleaning import typed_offers_sql
from innflow.plans.reports import demand_sql, rooms_sql
from innflow.plans.snapshots import ELIGIBLE_FILES_SQL
from innflow.schemas import SILVER_COLUMNS
from innflow.sources.landing import snapshots_oldest_first
from innflow.sources.tables import read_table

# The partition column of both tables: the path of the crawl file that the figures come from.
FILE = "loaded_file"


@dataclass(frozen=True)
class RunningReport:
    """Sums of offers that add up over files, and the report made of them."""

    table: wh.TableSpec
    keys: tuple[str, ...]
    sums: Callable[[DataFrame, Sequence[str]], DataFrame]
    report: Callable[[DataFrame], DataFrame]

    @property
    def figures(self) -> T.StructType:
        return T.StructType([f for f in self.table.schema if f.name != FILE])


def _figures(name: str, columns: list[tuple[str, T.DataType]]) -> wh.TableSpec:
    front = [("hotel_id", T.IntegerType()), ("hotel_name", T.StringType())]
    fields = [T.StructField(c, t) for c, t in [*front, *columns, (FILE, T.StringType())]]
    return wh.TableSpec("ops", name, T.StructType(fields), required=(), partitioned_by=FILE)


_SUM_TYPES = {"price_units": T.DecimalType(38, 0), "price_rest": T.DoubleType()}

ROOMS = RunningReport(
    _figures(
        "room_sums_by_file",
        [(c, T.StringType()) for c in rep.ROOM_KEYS[2:]] + [(c, _SUM_TYPES.get(c, T.LongType())) for c in rep.ROOM_SUMS],
    ),
    tuple(rep.ROOM_KEYS),
    rep.room_sums,
    rep.rooms_of,
)
DEMAND = RunningReport(
    _figures("month_counts_by_file", [("month", T.IntegerType()), ("n", T.LongType())]),
    (*rep.HOTEL_KEYS, "month"),
    rep.month_counts,
    rep.demand_of,
)


def add_file(lake: wh.Lakehouse, running: RunningReport, path: str, pages: DataFrame) -> bool:
    """Add one crawl file's pages to a running report; False when it already holds the file."""
    if path in lake.partitions(running.table):
        return False
    folder = lake.new_version_location(running.table)
    wh.align(running.sums(complete_offers(pages), ()), running.figures).write.parquet(folder)
    lake.add_partition(running.table, path, folder)
    return True


def current_report(lake: wh.Lakehouse, running: RunningReport) -> DataFrame:
    """The report over the offers of all files loaded so far."""
    values = [f for f in running.figures if f.name not in running.keys]
    totals = lake.read(running.table).groupBy(*running.keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values])
    return running.report(totals)


def add_new_files(lake: wh.Lakehouse, listing: DataFrame, crawl_pages: DataFrame) -> int:
    """Load every eligible crawl file that a running report lacks, oldest first; the number loaded."""
    lake.create_if_absent([ROOMS.table, DEMAND.table])
    have = {running.table: lake.partitions(running.table) for running in (ROOMS, DEMAND)}
    waiting = [path for path in snapshots_oldest_first(listing) if not all(path in files for files in have.values())]
    if not waiting:
        return 0
    offers = wh.stored(complete_offers(wh.pages_by_turn(crawl_pages, waiting), carry=["turn"]), "running-offers")
    folders = {}
    for running in (ROOMS, DEMAND):
        folders[running.table] = lake.new_version_location(running.table)
        sums = running.sums(offers, ["turn"])
        figures = sums.select("turn", *[F.col(f.name).cast(f.dataType) for f in running.figures])
        wh.write_by_turn(figures, folders[running.table])
    for turn, path in enumerate(waiting):
        for table, folder in folders.items():
            if path not in have[table]:
                lake.add_partition(table, path, f"{folder}/turn={turn}")
    return len(waiting)


def gold_reports_by_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every eligible crawl file into the running reports, one by one; the room report they give."""
    lake = wh.Lakehouse.fresh(spark, "running")
    add_new_files(lake, read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "crawl_pages"))
    return current_report(lake, ROOMS)


# ---------------------------------------------------------------- SQL statements
#
# The reports over all files at once, in plain SQL (DuckDB dialect).

_COLUMNS = ", ".join(SILVER_COLUMNS)
_OFFERS_OF_FILES = f"""
(SELECT DISTINCT file_path, {_COLUMNS} FROM ({typed_offers_sql(("file_path",))})
 WHERE {" AND ".join(f"{c} IS NOT NULL" for c in SILVER_COLUMNS)} AND NOT isnan(room_type_price)
   AND file_path IN (SELECT path FROM ({ELIGIBLE_FILES_SQL})))
"""

RUNNING_ROOMS_SQL = rooms_sql(_OFFERS_OF_FILES)
RUNNING_DEMAND_SQL = demand_sql(_OFFERS_OF_FILES)
