"""Report pipelines: what they write, save modes and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from loglens import jobs
from loglens.plans import staging_reports as S
from loglens.schema import LOG_LINES_SCHEMA
from loglens.sources import tables

# Made-up log lines for the tests below.
LINES = [
    '"date","time","size","r_version","r_arch","r_os","package","version","country","ip_id"',
    '"2024-03-01","09:00:00",500,"4.3.1","x86_64","linux-gnu","alpha","1.0","SE",7',
    '"2024-03-01","09:05:00",100000,"4.3.1","x86_64","linux-gnu","alpha","1.0","SE",9',
    '"2024-03-02","10:00:00",1000000,NA,NA,NA,"beta","2.0","NA",4',
    '"2024-03-02","11:00:00",NA,"4.3.1","x86_64","linux-gnu","beta","2.0",NA,2',
    '"2024-03-01","12:00:00",200000,"4.3.1","x86_64","linux-gnu","alpha","1.0","SE",4',
    '"2024-03-02","11:00:00",7,"4.3.1"',
]


def _lines(spark):
    rows = [(i + 1, "m/2024-03-02/a.csv", i + 1, dt.datetime(2024, 3, 3), v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, LOG_LINES_SCHEMA)


def test_sorted_copy_is_in_date_then_line_order(spark, small):
    rows = jobs.daily_sorted_copy(spark, small).select("date", "line_id").collect()
    keys = [(r.date, r.line_id) for r in rows]
    assert keys == sorted(keys)


def test_staging_dedup_leaves_source_and_writes_new_folder(spark, small, scratch):
    staged = jobs.staged(spark, small)
    out = S.compact_staging(staged, f"{scratch}/compact")
    assert out.agg(F.sum("copies")).first()[0] == staged.count()
    assert spark.read.json(f"{scratch}/compact/staging").count() == out.count()
    assert tables.staging_lines(spark, small).count() >= staged.count()


def _record_files(folder):
    return [f for _, _, files in os.walk(folder) for f in files if f.startswith("part-")]


@pytest.mark.parametrize("job", ["log_validation", "log_table_load", "log_staging", "daily_report_raw", "streaming_log_staging"])
def test_lines_are_written_by_kind_without_sorting(spark, small, monkeypatch, job):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    partition_by, before, open_files = DataFrameWriter.partitionBy, spark.conf.get(name), []

    def watched(writer, *columns):
        open_files.append(int(writer._spark.conf.get(name)))
        return partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", watched)
    getattr(jobs, job)(spark, small)
    assert open_files and min(open_files) >= 4
    assert spark.conf.get(name) == before
