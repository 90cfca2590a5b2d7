"""Command line: ingest, normalise, check, refresh and build the star over posting tables.

    python -m normspark.cli refresh --data DIR --out OUT
    python -m normspark.cli checks --data DIR --suite schema|staging|basic|foreign_keys|all
    python -m normspark.cli checks --out OUT --stored   (check tables an earlier refresh wrote)
    python -m normspark.cli normalize --data DIR --out OUT --profile marts|strict
    python -m normspark.cli ingest --data DIR --out OUT   (or --csv PATH for delivered CSV files)
    python -m normspark.cli ingest --data DIR --out OUT --whole-files   (load each file whole or not at all)
    python -m normspark.cli star --data DIR --out OUT

``checks`` and ``refresh`` print the report and exit with status 2 when a check fails or
cannot run; the tables written before that stay written. ``ingest --whole-files`` exits with 2
when it rejects a file. Writes go below ``--out``, which should be on storage every executor
can reach.
"""

from __future__ import annotations

import argparse
import os
import sys

from normspark import jobs
from normspark.operators import checks as C
from normspark.plans import model as M
from normspark.plans import quality as Q
from normspark.plans.staging import ingest
from normspark.schemas import RAW_COLUMNS
from normspark.session import get_session
from normspark.sources.csv import read_postings_csv
from normspark.sources.tables import write_table

SUITES = {
    "schema": Q.schema_tests,
    "staging": Q.staging_checks,
    "basic": Q.basic_checks,
    "foreign_keys": Q.foreign_key_checks,
    "all": Q.all_checks,
}
FAILED_EXIT = 2


def _print_report(rows) -> None:
    for name, table, observed, status, message in rows:
        print(f"{status:5s} {table:14s} {name:28s} {'' if observed is None else observed:>10} {message}")


def _raw(spark, args):
    if args.csv:
        df = read_postings_csv(spark, args.csv, ["src_row", "src_file", "loaded_at", *RAW_COLUMNS])
        return df.withColumn("src_row", df["src_row"].cast("bigint"))
    return jobs.raw_rows(spark, args.data)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="normspark")
    parser.add_argument("command", choices=["ingest", "normalize", "checks", "refresh", "star"])
    parser.add_argument("--data", help="folder holding posting_rows.parquet")
    parser.add_argument("--csv", help="delivered CSV files (path or glob) instead of --data")
    parser.add_argument("--out", help="folder for written tables")
    parser.add_argument("--profile", choices=M.PROFILES, default=M.MARTS)
    parser.add_argument("--suite", choices=sorted(SUITES), default="all")
    parser.add_argument("--stored", action="store_true", help="check the tables already written under --out")
    parser.add_argument("--whole-files", action="store_true", help="ingest: leave out files with unreadable times or salaries")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.out is None and (args.command != "checks" or args.stored):
        parser.error("--out is required")
    spark = get_session(args.master)
    out = args.out
    if args.command == "checks" and args.stored:
        rows = C.evaluate(jobs.stored_check_tables(spark, out), SUITES[args.suite]())
        _print_report(rows)
        return FAILED_EXIT if C.failed(rows) else 0
    raw = _raw(spark, args)
    if args.command == "ingest" and args.whole_files:
        verdicts = jobs.load_whole_files(spark, raw, out)
        rejected = verdicts.where("status = 'rejected'")
        rejected.orderBy("src_file").show(truncate=False)
        return 0 if rejected.isEmpty() else FAILED_EXIT
    if args.command == "ingest":
        print(write_table(ingest(raw), os.path.join(out, "staging_jobs")))
        return 0
    if args.command == "normalize":
        jobs.normalize(spark, raw, out, args.profile).show()
        return 0
    if args.command == "star":
        for name, path in jobs.build_star(spark, raw, out).items():
            print(name, path)
        return 0
    if args.command == "refresh":
        rows = jobs.refresh(spark, raw, out)
    else:
        rows = C.evaluate(jobs.built_check_tables(spark, args.data), SUITES[args.suite]())
    _print_report(rows)
    return FAILED_EXIT if C.failed(rows) else 0


if __name__ == "__main__":
    sys.exit(main())
