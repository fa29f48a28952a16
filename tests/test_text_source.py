"""Reading raw text log files: lines, order and line numbers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loglens.operators.parsing import parsed_records
from loglens.sources import tables
from loglens.sources.text import read_log_text


def _write_files(lines, scratch, per_file=400):
    values = [r.value for r in lines.orderBy("line_id").select("value").collect()]
    paths = []
    for i in range(0, len(values), per_file):
        p = os.path.join(scratch, f"mirror-x/2024-03-01/access-{i // per_file:03d}.csv")
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w", newline="") as fh:
            fh.write("\n".join(values[i : i + per_file]) + "\n")
        paths.append(p)
    return values, paths


@pytest.mark.parametrize("split", ["4k", "16k", "128m"])
def test_lines_come_back_in_order_with_ids(spark, small, scratch, split):
    lines = tables.log_lines(spark, small)
    values, paths = _write_files(lines, scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        back = read_log_text(spark, scratch, "*.csv")
        rows = back.orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.value for r in rows] == [v.removesuffix("\r").removeprefix("\ufeff") if i % 400 == 0 else v.removesuffix("\r") for i, v in enumerate(values)]
    assert [(r.log_file, r.line_no) for r in rows] == [
        (f"mirror-x/2024-03-01/access-{i // 400:03d}.csv", i % 400 + 1) for i in range(len(values))
    ]


def test_all_kinds_of_line_ends(spark, scratch):
    os.makedirs(f"{scratch}/m")
    with open(f"{scratch}/m/a.csv", "w", newline="") as file:
        file.write("\ufeffone\r\ntwo\rthree\n\nfive")
    rows = read_log_text(spark, scratch).orderBy("line_id").collect()
    assert [(r.log_file, r.line_no, r.value) for r in rows] == [("m/a.csv", i + 1, v) for i, v in enumerate(["one", "two", "three", "", "five"])]


def test_text_scan_parses_like_the_table(spark, small, scratch):
    lines = tables.log_lines(spark, small)
    _write_files(lines, scratch)
    back = read_log_text(spark, scratch, "*.csv")
    a = parsed_records(back).drop("line_id").groupBy("country").count().collect()
    b = parsed_records(lines).drop("line_id").groupBy("country").count().collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert back.filter(F.col("landed_at").isNull()).count() == 0
