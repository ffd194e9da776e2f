"""Run one job from the command line and write its result as Parquet.

    python -m weatherlake hourly_means /data/weather /data/out/hourly_means
    python -m weatherlake --list

With ``spark-submit``, submit this file (``weatherlake/__main__.py``) with
the package on the Python path (``--py-files``).

The job reads the input tables from the folder given and writes its result
to the output folder (replacing it).  Jobs that keep lake layers, topics or
checkpoints place them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from weatherlake.plans import jobs, pipelines


def available_jobs() -> dict:
    found = {}
    for module in (jobs, pipelines):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                if name not in {"default_town", "work_folder"}:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="weatherlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. hourly_means")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--work", help="folder of a stream job's tables and checkpoint; reuse it to resume")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not (args.tables and args.output):
        parser.error("give a known job, the input folder and the output folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"weatherlake-{args.job}").getOrCreate()
    options = {"work": args.work} if args.work else {}
    found[args.job](spark, args.tables, **options).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
