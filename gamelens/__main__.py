"""Run one job from the command line.

    python -m gamelens --list
    spark-submit --py-files gamelens.zip gamelens/__main__.py report_suite /data/catalog
    spark-submit --py-files gamelens.zip gamelens/__main__.py clean_catalog /data/catalog --out /data/clean

The job's result is written to ``--out`` (Parquet by default, or CSV) or, without it,
its first rows are shown.  Session settings come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gamelens.plans import cleaning, csv, features, model, profiling, reports, sketches, snapshots, streams

MODULES = (reports, cleaning, profiling, features, model, csv, snapshots, sketches, streams)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="gamelens", description="Run a gamelens job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, e.g. report_suite")
    parser.add_argument("data_dir", nargs="?", help="folder holding listings.parquet and the other tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"gamelens-{args.job}").getOrCreate()
    job = jobs[args.job]
    if args.out and "out_dir" in inspect.signature(job).parameters:  # the job writes a folder of its own
        job(spark, args.data_dir, args.out).show(truncate=False)
        return 0
    result = job(spark, args.data_dir)
    if args.out:
        if args.format == "csv":
            from gamelens.sources.csv import stringify, write_csv

            write_csv(stringify(result), args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
