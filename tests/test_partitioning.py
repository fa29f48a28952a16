"""Sizing of shuffles that move whole records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens import jobs
from loglens.operators import aggregates
from loglens.operators.aggregates import SORTED_ROWS, output_partitions, sort_for_output

from .helpers import same_rows


def test_output_partitions_follow_the_input(spark):
    many = spark.range(0, 1000, numPartitions=40)
    assert output_partitions(many) == 40
    few = spark.range(0, 10, numPartitions=2)
    assert output_partitions(few) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_sorted_partitions_hold_consecutive_ranges(spark):
    # A skewed key: half of the rows share one value.
    df = spark.range(0, 2000, numPartitions=10).withColumn("k", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")))
    out = sort_for_output(df, "k", "id")
    parts = out.rdd.glom().map(lambda rows: [(r.k, r.id) for r in rows]).collect()
    flat = [x for p in parts for x in p]
    assert flat == sorted(flat)
    # The hot key is spread over several partitions instead of one.
    assert sum(1 for p in parts if any(k == 0 for k, _ in p)) > 1


def test_sorts_of_compressed_input_follow_its_rows(spark):
    out = sort_for_output(spark.range(0, 100, numPartitions=2), "id", rows=20 * SORTED_ROWS)
    assert out.rdd.getNumPartitions() == 20


def test_rows_are_dealt_out_before_whole_records_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "GROUPED_ROWS", 500)
    # All rows have the same text, and are spread by their number.
    dealt = aggregates.deal_out(spark.range(0, 10_000, numPartitions=2).withColumn("value", F.lit("x")))
    sizes = dealt.rdd.glom().map(len).collect()
    assert len(sizes) == 20 and sum(sizes) == 10_000 and max(sizes) < 1000
    assert aggregates.deal_out(spark.range(0, 900, numPartitions=2)).rdd.getNumPartitions() == 2


@pytest.mark.parametrize("name", ["duplicate_records", "staging_reconciliation", "staged_daily_report_distinct"])
def test_whole_records_are_grouped_in_small_tasks(spark, small, monkeypatch, name):
    job = getattr(jobs, name)
    expected = [tuple(r) for r in job(spark, small).collect()]
    monkeypatch.setattr(aggregates, "GROUPED_ROWS", 100)
    dealt = job(spark, small)
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    assert same_rows([tuple(r) for r in dealt.collect()], expected)
