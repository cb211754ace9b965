"""Command line: run one job over a tables folder.

    python -m tripwise <job> <tables_folder> [--out PATH] [--show N]
    python -m tripwise --list

Without ``--out`` the first rows are shown; with it the result is written as
Parquet to a new folder (an existing folder makes the write fail). The
session comes from ``spark-submit`` or the local defaults; jobs that keep
files use its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tripwise.jobs import cleaning, csv, features, models, splits, streams

MODULES = (features, cleaning, splits, csv, models, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def job_names() -> list[str]:
    """Every job: public functions of the job modules taking (spark, folder)."""
    names = []
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = inspect.signature(fn).parameters
                required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
                if required[:1] == ["spark"] and len(required) == 2:
                    names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tripwise", description="Run one tripwise job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. linear_duration_model")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if not args.job or not args.tables:
        parser.error("a job and a tables folder are required")
    spark = SparkSession.builder.appName(f"tripwise {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
