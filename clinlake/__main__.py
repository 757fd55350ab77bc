"""Command line: run one clinlake job or query and write or show its result.

    spark-submit --py-files clinlake.zip clinlake/__main__.py full-refresh \
        --bundles /landing/bundles --out /warehouse/run1
    python -m clinlake query top_conditions --data /warehouse/tables --show 20

`full-refresh` reads a folder of delivered bundle files (only top-level
`.json` files are read) and writes bronze, gold, endpoint and dashboard
tables under `--out`. `load-csv` replaces the bronze tables under `--out` with
the rows of a folder's `patients.csv`, `encounters.csv`, `conditions.csv` and
`medications.csv` (plain or `.gz`). `query` runs any named query over a folder holding one
Parquet dataset per table and prints or writes its rows.
"""

from __future__ import annotations

import argparse

from clinlake import queries
from clinlake.plans import jobs, loads
from clinlake.session import build_session
from clinlake.sources.bundles import read_bundle_folder
from clinlake.sources.staged_csv import csv_folder_files
from clinlake.storage import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clinlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    fr = sub.add_parser("full-refresh", help="bundles to bronze, marts and exports")
    fr.add_argument("--bundles", required=True, help="folder of delivered bundle files")
    fr.add_argument("--out", required=True, help="shared folder for the written tables")
    lc = sub.add_parser("load-csv", help="a folder of CSV files to bronze")
    lc.add_argument("--folder", required=True, help="folder with one CSV file per bronze table")
    lc.add_argument("--out", required=True, help="shared folder for the bronze tables")
    q = sub.add_parser("query", help="run one named query over a folder of tables")
    q.add_argument("name", help="query name, for example top_conditions")
    q.add_argument("--data", required=True, help="folder with one Parquet dataset per table")
    q.add_argument("--show", type=int, default=0, help="print this many rows")
    q.add_argument("--write", help="write the rows as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "full-refresh":
        report = jobs.full_refresh_job(spark, read_bundle_folder(spark, args.bundles), args.out)
        report.show(100, truncate=False)
        return
    if args.command == "load-csv":
        files = csv_folder_files(spark, args.folder)
        loads.csv_folder_load(spark, files, TableStore(spark, args.out)).show(100, truncate=False)
        return
    fn = getattr(queries, args.name, None)
    if fn is None or args.name.startswith("_"):
        parser.error(f"unknown query {args.name!r}")
    df = fn(spark, args.data)
    if args.write:
        df.write.mode("errorifexists").parquet(args.write)
    if args.show or not args.write:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
