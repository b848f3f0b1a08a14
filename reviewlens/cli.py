"""Run one job from the command line, e.g. under ``spark-submit``.

    spark-submit reviewlens/cli.py top_businesses /data/tables --output /shared/out/top
    python -m reviewlens.cli --list

The job name is any public function of the ``reviewlens.plans`` job modules;
its result is written as Parquet to ``--output`` (or shown when omitted).
The session comes from the cluster configuration; ``--master`` is only for
runs outside ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from reviewlens.plans import (
    catalog_jobs,
    graph_jobs,
    landing_jobs,
    listing_jobs,
    model_jobs,
    reports,
    review_jobs,
    stream_jobs,
)

JOB_MODULES = (review_jobs, listing_jobs, graph_jobs, landing_jobs, catalog_jobs, reports, stream_jobs, model_jobs)


def available_jobs() -> dict:
    """Job name -> function, for every public job taking (spark, data_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master when not run by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    builder = SparkSession.builder.appName(f"reviewlens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
