"""Run one named job from the command line.

    python -m sentinela positives_by_age /data/clinic --show 20
    spark-submit -m sentinela exam_trend_weekly /data/clinic --out /data/reports/trend_weekly

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and
``spark.checkpoint.dir`` are whatever spark-submit or the environment configure.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from sentinela import jobs


def available_jobs() -> dict[str, object]:
    """Public ``(spark, tables_dir)`` functions of ``sentinela.jobs``, by name."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m sentinela", description="Run one named job.")
    parser.add_argument("job", nargs="?", help="job name; omit with --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--list", action="store_true", help="list the jobs and what they return")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name}: {(fn.__doc__ or '').strip()}")
        return 0
    if args.job not in found or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    spark = SparkSession.builder.appName(f"sentinela {args.job}").getOrCreate()
    result = found[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
