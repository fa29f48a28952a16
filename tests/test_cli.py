"""The command-line runner."""

from __future__ import annotations

from loglens.__main__ import job_names, main


def test_lists_jobs():
    names = job_names()
    assert "daily_report" in names and "heavy_clients" in names and "records" not in names


def test_runs_a_job(spark, small, scratch):
    main(["count_by_date", small, f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0
