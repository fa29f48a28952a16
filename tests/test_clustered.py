"""The clustered export: whole records, files that can be skipped, reading by value."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from loglens import jobs
from loglens.plans.clustered import FILTERED, export_clustered, read_clustered
from loglens.schema import RECORD_SCHEMA


def files_read(rows, column):
    """The share of files whose range covers a value, on average over all values."""
    held = defaultdict(set)
    for r in rows:
        held[r["file_name"]].add(r[column])
    held = [v - {None} for v in held.values()]
    bounds = [(min(v), max(v)) if v else None for v in held]
    values = set().union(*held)
    return sum(b is not None and b[0] <= v <= b[1] for v in values for b in bounds) / len(values) / len(bounds)


def test_filters_skip_most_files(spark, medium, scratch):
    records = jobs.records(spark, medium)
    rows = export_clustered(records, f"{scratch}/out", f"{scratch}/work").collect()
    assert {tuple(r)[:-1] for r in rows} == {tuple(r) for r in records.collect()} and len({r["line_id"] for r in rows}) == len(rows)
    assert len({r["file_name"] for r in rows}) == 64
    for column in FILTERED:
        assert files_read(rows, column) < 0.4, column


def test_written_records_and_reading_by_value(spark, scratch):
    day = dt.date(2024, 3, 1)
    rows = [
        (i, None if i % 7 == 0 else day + dt.timedelta(i % 5), "00:00:00", i, None, None, None, None if i % 11 == 0 else f"p{i % 13}", "1", "é" if i % 3 else None, "1")
        for i in range(300)
    ]
    path = f"{scratch}/out"
    export = export_clustered(spark.createDataFrame(rows + rows[:20], RECORD_SCHEMA), path, f"{scratch}/work")
    assert sorted((tuple(r)[:-1] for r in export.collect()), key=lambda r: r[0]) == sorted(rows + rows[:20], key=lambda r: r[0])
    found = read_clustered(spark, path, package="p3", date=day)
    assert {r["line_id"] for r in found.collect()} == {r[0] for r in rows if r[7] == "p3" and r[1] == day}
    assert len(found.inputFiles()) < 20
    assert read_clustered(spark, path, country="none").count() == 0


def test_few_records_and_existing_targets(spark, scratch):
    rows = [(i, dt.date(2024, 3, 1), None, 1, None, None, None, "p", None, "SE", None) for i in range(10)]
    table, path = spark.createDataFrame(rows, RECORD_SCHEMA), f"{scratch}/out"
    assert len({r["file_name"] for r in export_clustered(table, path, f"{scratch}/a").collect()}) == 10
    with pytest.raises(FileExistsError):
        export_clustered(table, path, f"{scratch}/b")
    assert export_clustered(table.limit(0), path, f"{scratch}/c", overwrite=True).count() == 0
    assert read_clustered(spark, path, country="SE").count() == 0
