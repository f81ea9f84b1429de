"""Command line: run a date, a backfill, or one job over a folder of tables."""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from haulmart import jobs
from haulmart.plans import pipeline
from haulmart.sources import workbook


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("haulmart").getOrCreate()
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="haulmart")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run-date", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--exports", required=True, help="folder (or glob) holding the .xlsx exports")
        p.add_argument("--root", required=True, help="lake root for bronze, silver and gold")
        p.add_argument("--warehouse", help="warehouse root (default <root>/warehouse)")
        p.add_argument("--ds", required=True, nargs="+" if name == "backfill" else None, help="run date(s)")
    p = sub.add_parser("job")
    p.add_argument("name", help="a function of haulmart.jobs, such as shift_production_job")
    p.add_argument("--tables", required=True, help="folder of Parquet tables")
    p.add_argument("--out", required=True, help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = _session()
    if args.command == "job":
        fn = getattr(jobs, args.name, None)
        if fn is None or not callable(fn):
            parser.error(f"unknown job {args.name}")
        fn(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    warehouse = args.warehouse or f"{args.root.rstrip('/')}/warehouse"
    books = workbook.read_workbook_files(spark, args.exports)

    def rows():
        return workbook.workbook_rows(books)

    if args.command == "run-date":
        pipeline.run_date(spark, rows, args.root, args.ds, warehouse).to_frame(spark).show(50, truncate=False)
    else:
        pipeline.backfill(spark, rows, args.root, args.ds, warehouse).show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
