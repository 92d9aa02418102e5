"""Run one job from the command line and write its result as Parquet.

    python -m scriptorium JOB TABLES OUTPUT
    spark-submit --py-files scriptorium.zip scriptorium/__main__.py JOB TABLES OUTPUT
    python -m scriptorium --list

JOB is a function of ``scriptorium.jobs`` or ``scriptorium.streaming.jobs``,
TABLES the folder holding the input tables, OUTPUT a location that must not
exist yet.  ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def available_jobs() -> dict:
    from scriptorium import jobs
    from scriptorium.streaming import jobs as stream_jobs

    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scriptorium", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {' '.join((fn.__doc__ or '').split())}")
        return 0
    if not (args.job and args.tables and args.output) or args.job not in registry:
        parser.print_usage(sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"scriptorium-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
