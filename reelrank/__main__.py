"""Runs one job and writes its result as a new Parquet table.

    python -m reelrank <job> <data_dir> <out_path> [--run-dir <folder>]

Cluster settings come from ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``.

``<job>`` is a function name of :mod:`reelrank.jobs`; ``<data_dir>`` holds
the service's tables as ``<table>.parquet``; ``<out_path>`` must not exist.
The session must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from reelrank import jobs


def job_names() -> list[str]:
    """Every public job of :mod:`reelrank.jobs`."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("out_path")
    parser.add_argument("--run-dir", help="folder that keeps a resumable job's progress; name it again to resume")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.run_dir and "run_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no progress")
    options = {"run_dir": args.run_dir} if args.run_dir else {}
    spark = spark or SparkSession.builder.appName(f"reelrank-{args.job}").getOrCreate()
    job(spark, args.data_dir, **options).write.mode("errorifexists").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
