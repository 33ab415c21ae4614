"""Command line: list the jobs, or run one over a folder of landed inputs.

    python -m strata list
    python -m strata run star_schema_publish --source /data/landed --show 20
    python -m strata run continent_year_consumption --source /data/landed --output /data/out/cyc
    python -m strata ingest-excel --path /data/raw/deaths --output /data/landed/specific_deaths.parquet
"""

from __future__ import annotations

import argparse
import sys

from strata.plans import available_jobs
from strata.session import build_session
from strata.sources.csv import read_csv
from strata.sources.excel import read_excel


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the available jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding the landed Parquet inputs")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None, help="Spark master; default: the environment's")
    for name, what in (("ingest-csv", "a folder of CSV files with a header row"),
                       ("ingest-excel", "a folder of workbooks (first sheet, header in row 1)")):
        ingest = commands.add_parser(name, help=f"read {what} with inferred types")
        ingest.add_argument("--path", required=True)
        ingest.add_argument("--output", help="write the rows as Parquet to this new folder")
        ingest.add_argument("--show", type=int, default=0)
        ingest.add_argument("--master", default=None)
        if name == "ingest-csv":
            ingest.add_argument("--multi-line", action="store_true",
                                help="allow line breaks in quoted fields; each file is then one task")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0
    if args.command == "run" and args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m strata list'")
    spark = build_session(args.master) if args.master else build_session()
    if args.command == "run":
        label, result = args.job, jobs[args.job](spark, args.source)
    elif args.command == "ingest-csv":
        label, result = args.path, read_csv(spark, args.path, multi_line=args.multi_line)
    else:
        label, result = args.path, read_excel(spark, args.path)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{label}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
