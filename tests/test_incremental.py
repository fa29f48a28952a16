"""Incremental merges and loads: stops, restarts and re-merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens import jobs
from loglens.operators.parsing import parsed_records, quarantined_lines
from loglens.plans import incremental as I
from loglens.plans import reports as R
from loglens.schema import RECORD_COLUMNS
from loglens.session import new_database
from loglens.sources import tables

from .helpers import same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_size_class_merge_stop_restart_equals_batch(spark, small, scratch):
    lines = tables.log_lines(spark, small)
    merged = I.size_class_merge(spark, new_database(spark, "m"), scratch)
    assert merged.run(lines, max_batches=5, commit_every=1) == 5
    assert merged.ledger.committed_version() == 5
    partial = merged.current()
    five = lines.select("landed_at").distinct().orderBy("landed_at").limit(5).agg(F.max("landed_at")).first()[0]
    expected_partial = R.size_class_summary(parsed_records(lines.filter(F.col("landed_at") <= five)))
    assert same_rows(_rows(partial), _rows(expected_partial))
    merged.run(lines, commit_every=7)
    expected = R.size_class_summary(jobs.records(spark, small))
    assert same_rows(_rows(merged.current()), _rows(expected))
    version = merged.ledger.committed_version()
    assert merged.run(lines) == 0
    assert merged.ledger.committed_version() == version
    assert same_rows(_rows(merged.current()), _rows(expected))


def test_daily_merge_updates_earlier_dates(spark, small, scratch):
    lines = tables.log_lines(spark, small)
    merged = I.daily_merge(spark, new_database(spark, "d"), scratch)
    merged.run(lines, max_batches=10, commit_every=3)
    merged.run(lines, commit_every=4)
    expected = R.daily_report(jobs.records(spark, small))
    assert same_rows(_rows(merged.current()), _rows(expected))


def test_remerging_a_batch_changes_nothing(spark, small, scratch):
    lines = tables.log_lines(spark, small)
    merged = I.size_class_merge(spark, new_database(spark, "r"), scratch)
    merged.run(lines, max_batches=2, commit_every=1)
    before = _rows(merged.current())
    first_batch = lines.filter(F.col("landed_at") == lines.agg(F.min("landed_at")).first()[0])
    assert merged.run(first_batch) == 0
    assert same_rows(_rows(merged.current()), before)


def test_incremental_load_every_record_once(spark, small, scratch):
    lines = tables.log_lines(spark, small)
    load = I.IncrementalLoad(spark, new_database(spark, "l"), "downloads", scratch)
    load.run(lines, max_batches=3, commit_every=2)
    loaded_files = {r.log_file for r in load.current().select("log_file").distinct().collect()}
    ledger_files = {r.log_file for r in load.ledger.files().collect()}
    assert loaded_files <= ledger_files and len(ledger_files) >= 3
    load.run(lines)
    expected = parsed_records(lines, extra=("log_file",)).select("log_file", *RECORD_COLUMNS)
    got = load.current()
    assert got.count() == expected.count()
    assert got.select("line_id").distinct().count() == got.count()
    assert same_rows(_rows(got), _rows(expected))
    bad = spark.table(load.quarantine_table)
    assert bad.count() == quarantined_lines(lines).count()


def test_rows_of_a_stopped_load_stay_hidden(spark, small, scratch, monkeypatch):
    lines = tables.log_lines(spark, small)
    load = I.IncrementalLoad(spark, new_database(spark, "h"), "downloads", scratch)
    merged = I.size_class_merge(spark, new_database(spark, "h"), scratch)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(I.Ledger, "record", stop)
        for job in (load, merged):
            with pytest.raises(InterruptedError):
                job.run(lines)
    assert spark.table(f"{load.table}_batches").count() > 0
    assert spark.sql(f"SELECT * FROM {load.table}").count() == 0
    assert spark.sql(f"SELECT * FROM {load.quarantine_table}").count() == 0
    assert merged.current().count() == 0
    load.run(lines, max_batches=1)
    load.run(lines)
    merged.run(lines)
    assert sorted(r.line_id for r in load.current().collect()) == sorted(r.line_id for r in parsed_records(lines).collect())
    assert same_rows(_rows(merged.current()), _rows(R.size_class_summary(parsed_records(lines))))
