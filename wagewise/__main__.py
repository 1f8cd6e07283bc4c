"""Run one job over a folder of payroll tables and write its result as Parquet.

    python -m wagewise --list
    python -m wagewise salary_by_borough s3://bucket/payroll s3://bucket/reports/salary_by_borough

Jobs are the public functions of ``wagewise.plans`` that take a session and
the tables folder. The output path must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wagewise.plans import analysis, boosted, cleaning_job, reports, streams, training

_MODULES = (reports, cleaning_job, training, boosted, analysis, streams)


def jobs() -> dict:
    """Public (spark, folder) functions of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "folder"] and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wagewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="new path for the result table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder or not args.out:
        parser.error("give a job from --list, the tables folder and a new output path")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"wagewise-{args.job}").getOrCreate()
    available[args.job](spark, args.folder).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
