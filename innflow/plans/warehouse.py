"""Stored tables and the jobs that write them.

A :class:`Lakehouse` is a root folder with three catalog databases: silver
(the cleaned offers), gold (three insert-only reports) and ops (load
progress). Tables are Parquet. Parquet has no transaction log, so the rules a
table format would enforce are enforced here, before data moves:

* required columns (``hotel_id``, ``hotel_name``) are never null: an
  overwrite is refused before any file is touched, and an append fails inside
  its own job, whose output is only committed when every task succeeds;
* an overwrite writes a complete new version in a folder of its own and then
  switches the table to it in the catalog, so readers never see a half-written
  table and a failed write changes nothing; no file is ever deleted;
* an overwrite keeps the table's existing columns, adds new ones at the end,
  fills columns the new rows lack with null, and refuses a type change;
* gold tables only grow: a load appends rows whose key is absent and never
  updates or deletes, so rerunning a load on the same input adds nothing.

One writer per table at a time is assumed.
"""

from __future__ import annotations

import datetime
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innflow.operators import quality as q
from innflow.operators import reports as rep
from innflow.functions.numeric import checked_int, price_sum, round_half_away
from innflow.operators.audit import audit_database
from innflow.operators.listings import latest_per_listing
from innflow.operators.loads import insert_if_absent
from innflow.operators.offers import typed_offers
from innflow.schemas import (
    DEMAND_SCHEMA,
    OFFER_COLUMNS,
    RECORD_FIELDS,
    REQUIRED_COLUMNS,
    REVENUE_SCHEMA,
    ROOMS_SCHEMA,
    SILVER_TABLE_SCHEMA,
)
from innflow.session import new_workspace
from innflow.sources.feed import read_crawl_documents
from innflow.sources.landing import latest_snapshot_path, list_landing_files, snapshots_oldest_first


log = logging.getLogger(__name__)


class SchemaConflict(ValueError):
    """A column exists on both sides of a write with different types."""


class NotNullViolation(ValueError):
    """Rows with a null in a required column were about to be written."""


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    schema: T.StructType
    required: tuple[str, ...] = REQUIRED_COLUMNS
    partitioned_by: str | None = None  # the last column of ``schema``


SILVER = TableSpec("silver", "bookings_silver", SILVER_TABLE_SCHEMA)
REVENUE = TableSpec("gold", "revenue", REVENUE_SCHEMA)
DEMAND = TableSpec("gold", "month_quarter_demand", DEMAND_SCHEMA)
ROOMS = TableSpec("gold", "rooms_overview", ROOMS_SCHEMA)
DECLARED_TABLES = (SILVER, REVENUE, DEMAND, ROOMS)
SNAPSHOT_LOG = TableSpec(
    "ops",
    "snapshot_loads",
    T.StructType(
        [
            T.StructField("target", T.StringType()),
            T.StructField("path", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    required=(),
)

# Gold report of each gold table, computed from silver offers.
GOLD_REPORTS: dict[TableSpec, Callable[[DataFrame], DataFrame]] = {
    REVENUE: rep.hotel_revenue,
    DEMAND: rep.monthly_demand,
    ROOMS: rep.rooms_overview,
}


def merge_schemas(current: T.StructType, incoming: T.StructType) -> T.StructType:
    """Current columns in order, then incoming columns the table lacks; all nullable."""
    have = {f.name: f.dataType for f in current.fields}
    conflicts = [
        f"{f.name}: {have[f.name].simpleString()} vs {f.dataType.simpleString()}"
        for f in incoming.fields
        if f.name in have and have[f.name].simpleString() != f.dataType.simpleString()
    ]
    if conflicts:
        raise SchemaConflict("column type conflict: " + "; ".join(conflicts))
    fields = [T.StructField(f.name, f.dataType, True) for f in current.fields]
    fields += [T.StructField(f.name, f.dataType, True) for f in incoming.fields if f.name not in have]
    return T.StructType(fields)


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order; columns ``df`` lacks are null."""
    present = set(df.columns)
    return df.select(
        *[
            q.col_of(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


@dataclass(frozen=True)
class RequiredCounts:
    """Row count and null counts of required columns, known before a write."""

    rows: int
    nulls: dict[str, int]


def count_required(df: DataFrame, required: Sequence[str]) -> RequiredCounts:
    """One aggregate over ``df``: rows and nulls per required column it has."""
    present = [c for c in required if c in df.columns]
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(q.col_of(c).isNull()).alias(c) for c in present],
    ).first()
    return RequiredCounts(row["__rows"], {c: row[c] for c in present})


def _check_required(counts: RequiredCounts, required: Sequence[str], table: str) -> None:
    bad = {}
    for c in required:
        if c not in counts.nulls:
            if counts.rows > 0:
                bad[c] = counts.rows
        elif counts.nulls[c] > 0:
            bad[c] = counts.nulls[c]
    if bad:
        raise NotNullViolation(f"refusing to write {table}: nulls in required columns {bad}")


def _required_guard(df: DataFrame, required: Sequence[str], table: str) -> DataFrame:
    """Fail the writing job on the first null in a required column."""
    out = df
    for c in required:
        msg = f"refusing to write {table}: null in required column {c}"
        out = out.withColumn(c, F.when(q.col_of(c).isNull(), F.raise_error(F.lit(msg))).otherwise(q.col_of(c)))
    return out


class Lakehouse:
    """A root folder with silver, gold and ops databases of Parquet tables."""

    def __init__(self, spark: SparkSession, root: str, databases: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.databases = {"silver": "silver", "gold": "gold", "ops": "ops"}
        self.databases.update(databases or {})

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Lakehouse:
        """A new lakehouse in the shared folder, with database names unique to it."""
        token = uuid.uuid4().hex[:10]
        root = new_workspace(spark, purpose)
        return cls(spark, root, {layer: f"{layer}_{token}" for layer in ("silver", "gold", "ops")})

    # ------------------------------------------------------------ names

    def table(self, spec: TableSpec) -> str:
        return f"`{self.databases[spec.layer]}`.`{spec.name}`"

    def location(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    def exists(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(f"{self.databases[spec.layer]}.{spec.name}")

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self.table(spec))

    # ------------------------------------------------------------ creation

    def create_if_absent(self, specs: Sequence[TableSpec] = DECLARED_TABLES + (SNAPSHOT_LOG,)) -> None:
        """Create the databases and the declared tables that do not exist yet."""
        for layer in sorted({s.layer for s in specs}):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.databases[layer]}` "
                f"LOCATION '{self.root}/{layer}'"
            )
        for spec in specs:
            if not self.exists(spec):
                cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
                partitions = f"PARTITIONED BY (`{spec.partitioned_by}`) " if spec.partitioned_by else ""
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {self.table(spec)} ({cols}) USING parquet {partitions}"
                    f"LOCATION '{self.location(spec)}'"
                )

    def layout(self, specs: Sequence[TableSpec] = DECLARED_TABLES) -> DataFrame:
        """One row per column as the catalog has it: database, table, position, type, required."""
        rows = [
            (spec.layer, spec.name, f.name, i + 1, f.dataType.simpleString(), f.name in spec.required)
            for spec in specs
            for i, f in enumerate(self.read(spec).schema.fields)
        ]
        schema = T.StructType(
            [
                T.StructField("database", T.StringType()),
                T.StructField("table_name", T.StringType()),
                T.StructField("column_name", T.StringType()),
                T.StructField("position", T.IntegerType()),
                T.StructField("data_type", T.StringType()),
                T.StructField("required", T.BooleanType()),
            ]
        )
        return self.spark.createDataFrame(rows, schema)

    def attach(self, spec: TableSpec, path: str) -> None:
        """Register Parquet data as the table, where it lies and with its own columns."""
        db = self.databases[spec.layer]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{spec.layer}'")
        self.spark.catalog.createTable(f"{db}.{spec.name}", path=path, source="parquet")

    def seed(self, spec: TableSpec, rows: DataFrame) -> None:
        """Create the table holding exactly ``rows``, e.g. to restore a saved table state."""
        db = self.databases[spec.layer]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{spec.layer}'")
        rows.write.format("parquet").option("path", self.location(spec)).saveAsTable(self.table(spec))

    # ------------------------------------------------------------ partitions

    def partitions(self, spec: TableSpec) -> set[str]:
        """Values of the partition column, partitions without rows included."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table(spec)}").collect()
        return {unquote(r["partition"].split("=", 1)[1]) for r in rows}

    def add_partition(self, spec: TableSpec, value: str, path: str) -> None:
        """Add the Parquet files of a folder as a new partition, in one step and where they lie."""
        quoted = value.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {self.table(spec)} ADD PARTITION (`{spec.partitioned_by}` = '{quoted}') LOCATION '{path}'")

    # ------------------------------------------------------------ writes

    def current_location(self, spec: TableSpec) -> str:
        """The folder the table reads from now."""
        for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(spec)}").collect():
            if row["col_name"] == "Location":
                return row["data_type"].rstrip("/")
        raise RuntimeError(f"{self.table(spec)} has no location")

    def new_version_location(self, spec: TableSpec) -> str:
        """A folder no table version has used, next to the table's other versions."""
        stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.location(spec)}__v{stamp}_{uuid.uuid4().hex[:8]}"

    def overwrite(self, spec: TableSpec, rows: DataFrame, counts: RequiredCounts | None = None) -> None:
        """Replace the table's rows, merging schemas; all checks run before any change.

        The new rows are written as a complete new version in a folder of its
        own while readers keep the current one; only after that write has
        committed does the catalog switch the table to it. A failed or
        interrupted write leaves the table as it was. Earlier versions stay in
        their folders (nothing is deleted). ``counts`` may carry
        required-column null counts already known from an earlier pass;
        otherwise one aggregate computes them.
        """
        name = self.table(spec)
        current = self.read(spec).schema if self.exists(spec) else spec.schema
        merged = merge_schemas(current, rows.schema)
        if spec.required:
            _check_required(counts or count_required(rows, spec.required), spec.required, name)
        if not self.exists(spec):
            self.create_if_absent([spec])
        version = self.new_version_location(spec)
        align(rows, merged).write.mode("errorifexists").format("parquet").save(version)
        added = [f for f in merged.fields if f.name not in current.fieldNames()]
        if added:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        self.spark.catalog.refreshTable(name)

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Append rows; a null in a required column fails the job before commit."""
        name = self.table(spec)
        target = self.read(spec).schema
        merge_schemas(target, rows.schema)
        extra = [c for c in rows.columns if c not in target.fieldNames()]
        if extra:
            raise SchemaConflict(f"{name} has no columns {extra}")
        guarded = _required_guard(align(rows, target), [c for c in spec.required if c in target.fieldNames()], name)
        guarded.write.insertInto(name)

    def load_if_absent(
        self,
        spec: TableSpec,
        batch: DataFrame,
        keys: Sequence[str] = rep.HOTEL_KEYS,
        guard: TableSpec | None = None,
    ) -> int:
        """Append batch rows whose keys the guard table (default: the target) lacks.

        Returns the number of rows appended.
        """
        observed = Observation(f"load_{spec.name}_{uuid.uuid4().hex[:6]}")
        admitted = insert_if_absent(batch, self.read(guard or spec), keys).observe(
            observed, F.count(F.lit(1)).alias("rows")
        )
        self.append(spec, admitted)
        return int(observed.get.get("rows", 0))


# ---------------------------------------------------------------- silver build


# Columns that all offers of a page share, without those that can be NaN or -0.0.
PAGE_COLUMNS = ("pageurl", *[c for c in RECORD_FIELDS if c not in ("review_count", "rating_count")])
# So many offers are compared in one task, whatever the size of the crawl.
OFFERS_PER_TASK = 200_000


@dataclass
class SilverRun:
    """What one silver build found and wrote; every figure is already computed."""

    checks: list[tuple]
    profile_before: list
    above: list[str]
    below: list[str]
    rows_in: int
    rows_after_null_drop: int
    rows_written: int
    nulls_after: dict[str, int]
    audit: list = field(default_factory=list)

    @property
    def rows_removed_for_nulls(self) -> int:
        return self.rows_in - self.rows_after_null_drop

    @property
    def duplicates_removed(self) -> int:
        return self.rows_after_null_drop - self.rows_written

    def null_report_after(self) -> list[tuple[str, int, int, float | None, str]]:
        """(column, nulls, rows, percent, bucket) of the written rows at threshold 0."""
        out = []
        for column, nulls in self.nulls_after.items():
            pct = 100.0 * nulls / self.rows_written if self.rows_written else None
            out.append((column, nulls, self.rows_written, pct, "above" if nulls > 0 else "none"))
        return out

    def row_drop_stats(self) -> dict:
        pct = 100.0 * self.rows_removed_for_nulls / self.rows_in if self.rows_in else None
        return {"rows_before": self.rows_in, "rows_after": self.rows_after_null_drop,
                "rows_removed": self.rows_removed_for_nulls, "pct_removed": pct}

    def duplicate_stats(self) -> dict:
        before = self.rows_after_null_drop
        pct = 100.0 * self.duplicates_removed / before if before else None
        return {"rows_before": before, "rows_after": self.rows_written,
                "duplicates_removed": self.duplicates_removed, "pct_removed": pct,
                "has_duplicates": self.duplicates_removed > 0}


def build_silver(
    lake: Lakehouse,
    typed: DataFrame,
    threshold: float = 10,
    expected_width: int = len(OFFER_COLUMNS),
    audit: bool = True,
    merge: bool = False,
) -> SilverRun:
    """Clean typed offers and overwrite the silver table with the distinct offers.

    With ``merge``, stored offers stay unless the new crawl has their listing at a later time
    (see :func:`merge_listings`).

    Two passes over the input: one aggregate profiles every column (row count,
    nulls, the not-empty and width checks come from it) and decides which
    columns and rows go; the write then runs the cleaning, with observed
    metrics giving the row-drop and duplicate figures and the post-cleaning
    null report. A required column can only hold nulls after cleaning if the
    profile dropped it as sparse, so the not-null rule is decided before the
    write from the profile alone. Both passes type the crawl anew, which costs
    less than writing and reading all typed offers. The offers of a page stay
    together when copies are looked for, so what they share packs well on its
    way and in the table.
    """
    cleaning = q.plan_cleaning(typed, threshold, expected_width)
    report = cleaning.report
    rows_in = report.row_count
    kept = cleaning.without_sparse_columns
    required_nulls = {c: 0 for c in SILVER.required if c in kept.columns}
    counts = RequiredCounts(rows_in, required_nulls)
    _check_required(counts, SILVER.required, lake.table(SILVER))

    after_nulls = Observation(f"silver_rows_{uuid.uuid4().hex[:6]}")
    written = Observation(f"silver_written_{uuid.uuid4().hex[:6]}")
    without_nulls = cleaning.without_null_rows.observe(after_nulls, F.count(F.lit(1)).alias("rows"))
    shared = [c for c in PAGE_COLUMNS if c in without_nulls.columns]
    tasks = rows_in // OFFERS_PER_TASK + 1
    final = q.deduplicate(without_nulls.repartition(tasks, *shared) if shared else without_nulls)
    final = final.observe(
        written,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(q.col_of(c).isNull()).alias(c) for c in final.columns],
    )
    if merge:
        merge_listings(lake, stored(final, "cleaned-offers"))
    else:
        lake.overwrite(SILVER, final, counts)
    metrics = written.get
    run = SilverRun(
        checks=[("not_empty", rows_in, 1, "valid" if rows_in >= 1 else "invalid")]
        + cleaning.width_checks(),
        profile_before=report.rows,
        above=report.above,
        below=report.below,
        rows_in=rows_in,
        rows_after_null_drop=int(after_nulls.get.get("rows", 0)),
        rows_written=int(metrics.get("rows", 0)),
        nulls_after={c: int(metrics.get(c, 0)) for c in final.columns},
    )
    log.info("silver checks: %s", run.checks)
    log.info("null report before cleaning: above=%s below=%s", run.above, run.below)
    log.info("row drop: %s; duplicates: %s", run.row_drop_stats(), run.duplicate_stats())
    log.info("columns with nulls after cleaning: %s", [r[0] for r in run.null_report_after() if r[4] == "above"])
    if audit:
        run.audit = audit_database(lake.spark, lake.databases["silver"]).collect()
    return run


def merge_listings(lake: Lakehouse, offers: DataFrame) -> None:
    """Merge cleaned offers into the silver table: each listing keeps its latest crawl's offers.

    It makes no difference whether those were stored or are new, so merging the same offers
    again changes nothing. Columns that one side lacks are null in its rows.
    """
    stored = lake.read(SILVER)
    merged = merge_schemas(stored.schema, offers.schema)
    candidates = align(stored, merged).unionByName(align(offers, merged))
    lake.overwrite(SILVER, latest_per_listing(candidates), count_required(candidates, SILVER.required))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a new shared folder and read them back."""
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pages_by_turn(crawl_pages: DataFrame, paths: Sequence[str]) -> DataFrame:
    """The pages of the named crawl files, with ``turn``, their file's position in ``paths``."""
    turns = crawl_pages.sparkSession.createDataFrame(list(enumerate(paths)), "turn int, file_path string")
    # One short row per crawl file goes to every task, so that no page moves.
    return crawl_pages.join(F.broadcast(turns), "file_path")


def write_by_turn(df: DataFrame, path: str) -> None:
    """Write rows to one subfolder for each ``turn``, in few files but no turn in one task if it is large."""
    df.hint("rebalance", F.col("turn")).write.partitionBy("turn").parquet(path)


def refresh_revenue(lake: Lakehouse, silver: DataFrame | None = None) -> None:
    """Bring stored revenue figures up to date with silver; no row is added or removed.

    Stored pairs that silver lacks keep their figure. A revenue beyond the INT range fails the
    job and leaves the table as it was.
    """
    offers = lake.read(SILVER) if silver is None else silver
    current = rep.hotel_revenue(offers).select(*rep.HOTEL_KEYS, F.struct("revenue").alias("current"))
    joined = lake.read(REVENUE).join(current, list(rep.HOTEL_KEYS), "left")
    revenue = F.when(F.col("current").isNull(), F.col("revenue")).otherwise(F.col("current.revenue"))
    lake.overwrite(REVENUE, joined.select(*rep.HOTEL_KEYS, revenue.alias("revenue")))


def load_report(lake: Lakehouse, spec: TableSpec, silver: DataFrame | None = None) -> int:
    """Insert-if-absent load of one gold report from silver, guarded by its own table.

    The report is computed on the whole batch before the guard filters it.
    Returns the number of rows appended.
    """
    offers = lake.read(SILVER) if silver is None else silver
    return lake.load_if_absent(spec, GOLD_REPORTS[spec](offers))


def load_gold(lake: Lakehouse, silver: DataFrame | None = None) -> dict[str, int]:
    """Insert-if-absent loads of the three gold reports, in table order."""
    return {spec.name: load_report(lake, spec, silver) for spec in GOLD_REPORTS}


@dataclass
class FullRun:
    snapshot: str
    silver: SilverRun
    appended: dict[str, int]
    gold_audit: list


def run_full_load(
    lake: Lakehouse,
    listing: DataFrame,
    crawl_pages: DataFrame | Callable[[str], DataFrame],
    merge: bool = False,
) -> FullRun:
    """The full run: newest snapshot -> silver (audited) -> three gold loads -> gold audit.

    ``crawl_pages`` is either a table of pages tagged with ``file_path`` or a
    function returning the pages of one file path. ``merge`` keeps the stored
    offers of listings that the snapshot lacks.
    """
    lake.create_if_absent()
    path = latest_snapshot_path(listing)
    if callable(crawl_pages):
        pages = crawl_pages(path)
    else:
        pages = crawl_pages.where(F.col("file_path") == F.lit(path))
    silver_run = build_silver(lake, typed_offers(pages), merge=merge)
    appended = load_gold(lake)
    gold_audit = audit_database(lake.spark, lake.databases["gold"]).collect()
    return FullRun(path, silver_run, appended, gold_audit)


def run_landing(lake: Lakehouse, landing_dir: str, merge: bool = False) -> FullRun:
    """The full run over a landing folder of crawl documents; only the newest file is read."""
    spark = lake.spark
    return run_full_load(
        lake, list_landing_files(spark, landing_dir), lambda path: read_crawl_documents(spark, path), merge
    )


def run_summary(lake: Lakehouse, run: FullRun) -> DataFrame:
    """One row per declared table: rows after the run and rows this run wrote."""
    written = {SILVER.name: run.silver.rows_written, **run.appended}
    rows = [
        (run.snapshot, spec.layer, spec.name, lake.read(spec).count(), written.get(spec.name, 0))
        for spec in DECLARED_TABLES
    ]
    return lake.spark.createDataFrame(
        rows, "snapshot string, layer string, table_name string, rows_after long, rows_written long"
    )


# ---------------------------------------------------------------- snapshot replay


def loaded_snapshots(lake: Lakehouse, target: TableSpec) -> set[str]:
    """Snapshot paths already loaded into ``target`` (one short row per file)."""
    log = lake.read(SNAPSHOT_LOG).where(F.col("target") == F.lit(target.name)).select("path")
    return {r["path"] for r in log.collect()}


def replay_revenue(
    lake: Lakehouse, listing: DataFrame, crawl_pages: DataFrame, threshold: float = 10
) -> DataFrame:
    """Load every eligible snapshot, oldest first, into the revenue table.

    Each file is cleaned on its own (with its own null profile) and its revenue
    pairs are appended when absent, as successive scheduled runs would. The
    crawl is read once: the typed offers of all pending files are written to the
    shared folder, profiled per file and cleaned together. The stored table is
    compared once too: a pair that it lacks belongs to the first file that has
    it. Each file's new pairs are written to a subfolder of its own, and the
    loads run one file at a time, each appending only its own. A file is
    recorded in the ops log after its load; a restart skips recorded files, and
    a file whose load finished but was not yet recorded appends nothing when
    replayed, because its pairs are then stored.
    """
    lake.create_if_absent()
    done = loaded_snapshots(lake, REVENUE)
    pending = [p for p in snapshots_oldest_first(listing) if p not in done]
    if pending:
        offers = stored(typed_offers(pages_by_turn(crawl_pages, pending), carry=["turn"]), "replay-offers")
        profiles = stored(q.group_null_counts(offers, "turn"), "replay-profiles")
        profile_of = {r["turn"]: r for r in profiles.collect()}  # one row per pending file
        cleaned = q.clean_within_groups(offers, "turn", profiles, threshold)
        revenue = (
            _keys_present_in(cleaned)
            .groupBy("turn", *rep.HOTEL_KEYS)
            .agg(checked_int(round_half_away(price_sum("room_type_price")), "revenue").alias("revenue"))
        )
        first = revenue.groupBy(*rep.HOTEL_KEYS).agg(F.min(F.struct("turn", "revenue")).alias("first"))
        new = insert_if_absent(first, lake.read(REVENUE), rep.HOTEL_KEYS).select("first.turn", *rep.HOTEL_KEYS, "first.revenue")
        folder = new_workspace(lake.spark, "replay-batches")
        write_by_turn(new, folder)
        batches = lake.spark.read.schema(new.schema).parquet(folder)
        with_rows = {r["turn"] for r in batches.select("turn").distinct().collect()}
        columns = [c for c in offers.columns if c != "turn"]
        for turn, path in enumerate(pending):
            row = profile_of.get(turn)
            if row is not None:
                rows_in = row[q.ROWS_COLUMN]
                sparse = {
                    c for i, c in enumerate(columns) if row[f"c{i}"] * 100 > threshold * rows_in
                }
                required = {c: 0 for c in REVENUE.required if c not in sparse}
                _check_required(RequiredCounts(rows_in, required), REVENUE.required, lake.table(REVENUE))
            if turn in with_rows:
                lake.append(REVENUE, batches.where(F.col("turn") == turn).drop("turn"))
            entry = lake.spark.range(0, 1, 1, 1).select(
                F.lit(REVENUE.name).alias("target"), F.lit(path).alias("path"), F.current_timestamp().alias("loaded_at")
            )
            lake.append(SNAPSHOT_LOG, entry)
    return lake.read(REVENUE)


def _keys_present_in(df: DataFrame) -> DataFrame:
    return df.where(F.col("hotel_id").isNotNull() & F.col("hotel_name").isNotNull())
