r"""Command line: run the full load, a snapshot replay, or any table-folder job.

    spark-submit --py-files innflow.zip innflow/__main__.py full-load \
        --landing s3a://b/landing --warehouse s3a://b/warehouse
    python -m innflow replay --tables /data/tables --warehouse /data/warehouse
    python -m innflow audit --database gold
    python -m innflow check --database gold --expect revenue=3 --expect rooms_overview=9
    python -m innflow clean --tables /data/tables --warehouse /data/warehouse orders customer
    python -m innflow job hotel_revenue --tables /data/tables --out /data/out/hotel_revenue

Writing needs ``spark.checkpoint.dir`` to name a folder the whole cluster shares.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from innflow.operators.audit import audit_database, check_database
from innflow.plans import audits, cleaning, datasets, directories, drift, quarantine, reports, running, runs, snapshots, trends
from innflow.plans import warehouse as wh
from innflow.session import apply_recommended_conf
from innflow.sources.tables import read_table
from innflow.streaming import current
from innflow.streaming import offers as streams

JOB_MODULES = (cleaning, reports, snapshots, audits, drift, runs, running, quarantine, datasets, directories, trends, streams, current)


def table_jobs() -> dict:
    """Every public job of the form job(spark, tables_dir) -> DataFrame."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and code is not None
                and code.co_varnames[: code.co_argcount] == ("spark", "tables_dir")
            ):
                found[name] = fn
    return found


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="innflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-load", help="newest crawl file -> silver -> gold, with audits")
    full.add_argument("--landing", required=True)
    full.add_argument("--warehouse", required=True)
    full.add_argument("--merge", action="store_true", help="keep stored offers of listings that the crawl lacks")
    replay = sub.add_parser("replay", help="load every snapshot of a table folder, oldest first")
    replay.add_argument("--tables", required=True)
    replay.add_argument("--warehouse", required=True)
    audit = sub.add_parser("audit", help="nulls and repeated rows of every table of a catalog database")
    audit.add_argument("--database", required=True)
    check = sub.add_parser("check", help="size, column count, nulls and repeated rows of every table of a catalog database")
    check.add_argument("--database", required=True)
    check.add_argument("--expect", action="append", default=[], metavar="TABLE=COLUMNS", help="expected number of columns")
    clean = sub.add_parser("clean", help="clean any tables of a folder and write them as silver tables")
    clean.add_argument("names", nargs="+")
    clean.add_argument("--tables", required=True)
    clean.add_argument("--warehouse", required=True)
    job = sub.add_parser("job", help="run one table-folder job and write its result to a new Parquet folder")
    job.add_argument("name", choices=sorted(table_jobs()))
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName(f"innflow {args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "full-load":
        lake = wh.Lakehouse(spark, args.warehouse)
        run = wh.run_landing(lake, args.landing, args.merge)
        summary = {"snapshot": run.snapshot, "silver_rows": run.silver.rows_written, "appended": run.appended}
    elif args.command == "replay":
        lake = wh.Lakehouse(spark, args.warehouse)
        revenue = wh.replay_revenue(
            lake, read_table(spark, args.tables, "landing_files"), read_table(spark, args.tables, "crawl_pages")
        )
        summary = {"revenue_rows": revenue.count()}
    elif args.command == "audit":
        summary = {"database": args.database, "findings": [r.asDict() for r in audit_database(spark, args.database).collect()]}
    elif args.command == "check":
        declared = {spec.name: len(spec.schema) for spec in wh.DECLARED_TABLES}
        expected = declared | {name: int(n) for name, n in (e.rsplit("=", 1) for e in args.expect)}
        findings = check_database(spark, args.database, expected).collect()
        summary = {"database": args.database, "findings": [r.asDict() for r in findings]}
    elif args.command == "clean":
        report = datasets.clean_datasets(wh.Lakehouse(spark, args.warehouse), args.tables, args.names)
        summary = {"tables": [r.asDict() for r in report.collect()]}
    else:
        # The output folder must not exist yet: nothing already there is replaced.
        table_jobs()[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
        summary = {"job": args.name, "out": args.out}
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main()
