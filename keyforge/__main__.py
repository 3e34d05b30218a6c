"""Run a ready-made job and write its result as Parquet.

    spark-submit --py-files keyforge.zip keyforge/__main__.py JOB TABLES_DIR OUT_DIR
    python -m keyforge JOB TABLES_DIR OUT_DIR [--master local[8]]

JOB is a job of ``keyforge.plans.records`` or ``keyforge.plans.streams`` (for
example ``latest_by_key``, ``stream_to_kv``, ``offset_gaps``); TABLES_DIR holds
the input tables as ``<name>.parquet``. ``python -m keyforge --list`` prints
the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs() -> dict:
    from keyforge.plans import records, streams

    jobs = {}
    for mod in (records, streams):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyforge", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("JOB, TABLES_DIR and OUT_DIR are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"keyforge-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    jobs[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
