"""Command line: list the jobs, or run one over a folder of tables.

    python -m tallyframe list
    python -m tallyframe run loans.overdue_counts_by_status /data/tables --show 20
    spark-submit -m tallyframe run sales.clean_deals /data/tables --out /shared/deals

Every job reads the tables it needs from the folder; ``--out`` writes the result as
parquet to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallyframe.plans import loans, overdue_risk, sales, song_links, tracks

MODULES = {"loans": loans, "overdue_risk": overdue_risk, "sales": sales, "tracks": tracks, "song_links": song_links}


def jobs() -> dict:
    found = {}
    for prefix, module in MODULES.items():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[f"{prefix}.{name[: -len('_job')]}"] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result as parquet to this new path")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", default=None, help="Spark master; default: the one spark-submit sets, else local[*]")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            print(f"{name:45s} {_summary(name, table[name])}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job}; see `python -m tallyframe list`", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from tallyframe.session import build_session

    active = SparkSession.getActiveSession()
    spark = active or build_session(master=args.master or ("local[*]" if "spark.master" not in _submit_conf() else None))
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def _summary(name: str, job) -> str:
    """First sentence of the job's docstring, or of the analysis function it runs."""
    prefix, base = name.split(".", 1)
    for fn in (job, getattr(MODULES[prefix], base, None)):
        doc = inspect.getdoc(fn) if fn is not None else None
        if doc:
            paragraph = " ".join(doc.split("\n\n", 1)[0].split())
            return paragraph.split(". ", 1)[0].rstrip(".") + "."
    return ""


def _submit_conf() -> dict:
    from pyspark import SparkConf

    return dict(SparkConf().getAll())


if __name__ == "__main__":
    sys.exit(main())
