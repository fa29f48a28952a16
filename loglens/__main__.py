"""Run one job from the command line, e.g. with spark-submit:

    spark-submit --py-files loglens.zip loglens/__main__.py daily_report /data/downloads /out/daily

The job's result is written as Parquet to the output path (which must not
exist yet), or shown when no output path is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from loglens import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in ("records", "staged")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens", description="Run a download-log job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base", help="folder holding log_lines.parquet, staging_lines.parquet, country_names.parquet")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result; shown when omitted")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"loglens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.base)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
