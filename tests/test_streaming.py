"""Streaming jobs: micro-batches, stops and restarts give the batch answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglens import jobs
from loglens.operators.parsing import parsed_records, quarantined_lines
from loglens.plans import reports as R
from loglens.schema import LOG_LINES_SCHEMA, RECORD_COLUMNS
from loglens.sources import tables
from loglens.streaming import streams as ST

from .helpers import same_rows


def _land(spark, lines, landing, files, start=0):
    """Write the lines of the given log files as one Parquet file each."""
    for i, f in enumerate(files, start):
        lines.filter(F.col("log_file") == f).coalesce(1).write.mode("overwrite").parquet(f"{landing}/f{i:03d}")


def _files(lines):
    return [r.log_file for r in lines.groupBy("log_file").agg(F.min("line_id").alias("m")).orderBy("m").collect()]


def _stream(spark, landing):
    return ST.line_stream(spark, landing + "/*", max_files_per_trigger=2)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_aggregates_survive_a_restart(spark, small, scratch):
    lines = tables.log_lines(spark, small)
    files = _files(lines)
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    _land(spark, lines, landing, files[:7])
    first = ST.country_counts(_stream(spark, landing), out, cp)
    part = R.count_by(parsed_records(lines.filter(F.col("log_file").isin(files[:7]))), "country")
    assert same_rows(_rows(first), _rows(part))
    again = ST.country_counts(_stream(spark, landing), out, cp)
    assert same_rows(_rows(again), _rows(part))
    _land(spark, lines, landing, files[7:], start=7)
    final = ST.country_counts(_stream(spark, landing), out, cp)
    whole = R.count_by(jobs.records(spark, small), "country")
    assert same_rows(_rows(final), _rows(whole))
    aside = spark.read.parquet(out).filter("kind = 'malformed'").select("line_id", "log_file", "value", "reason")
    assert same_rows(_rows(aside), _rows(quarantined_lines(lines)))


def test_daily_report_and_classes_match_batch(spark, small, scratch):
    lines = tables.log_lines(spark, small)
    _land(spark, lines, f"{scratch}/l", _files(lines))
    daily = ST.daily_report(_stream(spark, f"{scratch}/l"), f"{scratch}/o1", f"{scratch}/c1")
    assert same_rows(_rows(daily), _rows(R.daily_report(jobs.records(spark, small))))
    classes = ST.size_class_counts(_stream(spark, f"{scratch}/l"), f"{scratch}/o2", f"{scratch}/c2")
    assert same_rows(_rows(classes), _rows(R.size_class_summary(jobs.records(spark, small))))


def test_staging_and_distinct_exactly_once(spark, small, scratch):
    lines = tables.log_lines(spark, small)
    files = _files(lines)
    _land(spark, lines, f"{scratch}/l", files[:10])
    ST.stage_stream(_stream(spark, f"{scratch}/l"), f"{scratch}/s", f"{scratch}/cs")
    ST.distinct_downloads(_stream(spark, f"{scratch}/l"), f"{scratch}/d", f"{scratch}/cd")
    _land(spark, lines, f"{scratch}/l", files[10:], start=10)
    staged = ST.stage_stream(_stream(spark, f"{scratch}/l"), f"{scratch}/s", f"{scratch}/cs")
    recs = jobs.records(spark, small)
    assert same_rows(_rows(staged.select(*RECORD_COLUMNS)), _rows(recs))
    distinct = ST.distinct_downloads(_stream(spark, f"{scratch}/l"), f"{scratch}/d", f"{scratch}/cd")
    expected = recs.groupBy(*RECORD_COLUMNS[1:]).agg(F.min("line_id").alias("line_id")).select(*RECORD_COLUMNS)
    assert same_rows(_rows(distinct), _rows(expected))


def test_distinct_records_are_written_once(spark, scratch):
    # The same made-up line lands in three files, read in two runs.
    line = '"2024-03-01","09:00:00",500,"4.3.1","x86_64","linux-gnu","alpha","1.0","SE",7'
    for i in range(3):
        rows = [(i + 1, f"m/{i}.csv", 1, dt.datetime(2024, 3, 3), line)]
        spark.createDataFrame(rows, LOG_LINES_SCHEMA).write.mode("append").parquet(f"{scratch}/l")
        if i:
            ST.distinct_downloads(_stream(spark, f"{scratch}/l"), f"{scratch}/d", f"{scratch}/c")
    assert spark.read.parquet(f"{scratch}/d").count() == 1


def test_distinct_records_are_grouped_in_small_tasks(spark, small, scratch, monkeypatch):
    lines = tables.log_lines(spark, small)
    _land(spark, lines, f"{scratch}/l", _files(lines)[:2])
    plans, run = [], ST.run_to_end

    def noted(stream, *how):
        plans.append(stream._jdf.queryExecution().analyzed().toString())
        run(stream, *how)

    monkeypatch.setattr(ST, "run_to_end", noted)
    distinct = ST.distinct_downloads(_stream(spark, f"{scratch}/l"), f"{scratch}/d", f"{scratch}/c")
    # Lines are dealt before they are grouped, and written rows before they are sorted.
    assert "RepartitionByExpression [line_id" in plans[0]
    assert "REPARTITION_BY_COL" in distinct._jdf.queryExecution().executedPlan().toString()


# Made-up lines with event times chosen to move the watermark.
def _timed(day_time_size):
    return [
        f'"2024-03-01","{t}",{s},"4.3.1","x86_64","linux-gnu","alpha","1.0","SE",{i}'
        for i, (t, s) in enumerate(day_time_size)
    ]


def test_hourly_windows_close_after_lateness(spark, scratch):
    batches = [
        _timed([("10:10:00", 1), ("10:50:00", 2)]),
        _timed([("13:20:00", 4)]),
        _timed([("15:00:00", 16)]),
        _timed([("10:30:00", 8), ("17:00:00", 32)]),
    ]
    landing = f"{scratch}/l"
    line_id = 0
    for b, values in enumerate(batches):
        rows = []
        for v in values:
            line_id += 1
            rows.append((line_id, "m/2024-03-01/a.csv", line_id, dt.datetime(2024, 3, 2), v))
        spark.createDataFrame(rows, LOG_LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/b{b}")
    stream = ST.line_stream(spark, landing + "/*", max_files_per_trigger=1)
    out = ST.hourly_windows(stream, f"{scratch}/o", f"{scratch}/c", lateness="1 hour")
    got = sorted((r.h, r.total_downloads, r.total_bytes) for r in out.select(F.hour("window_start").alias("h"), "*").collect())
    # Each hour is written once, when the watermark (latest event time minus
    # one hour) passes its end: 10:00 and 13:00 by the 15:00 row, 15:00 by the
    # 17:00 row. The 10:30 row arrives after its hour was closed and is
    # dropped; 17:00 is still open when the input ends.
    assert got == [(10, 2, 3), (13, 1, 4), (15, 1, 16)]


def test_table_stored_as_a_folder(spark, small, scratch):
    base = f"{scratch}/tables"
    tables.log_lines(spark, small).repartition(3).write.parquet(f"{base}/log_lines.parquet")
    got = jobs.streaming_country_counts(spark, base)
    assert same_rows(_rows(got), _rows(R.count_by(jobs.records(spark, small), "country")))


def test_quarantine_stream_matches_batch(spark, small, scratch):
    lines = tables.log_lines(spark, small)
    _land(spark, lines, f"{scratch}/l", _files(lines))
    got = ST.quarantine_stream(_stream(spark, f"{scratch}/l"), f"{scratch}/q", f"{scratch}/cq")
    assert same_rows(_rows(got), _rows(quarantined_lines(lines)))
