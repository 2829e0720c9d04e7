"""Run one batch job over a folder of tables: ``python -m nutriseg JOB TABLES_DIR``.

Submit it with ``spark-submit`` (the session takes its master and settings from
there).  The job's result is written to ``--out`` as Parquet, or a few rows are
shown.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from nutriseg.plans import clustering, features, gaps, ingest, labels, lifecycle, quality, runs, scored

MODULES = (features, gaps, scored, clustering, lifecycle, labels, quality, ingest, runs)


def jobs() -> dict:
    """Every public job function ``f(spark, tables_dir, ...)`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nutriseg", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet (the folder must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; use --list")
    spark = SparkSession.builder.appName(f"nutriseg-{args.job}").getOrCreate()
    df = table[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
