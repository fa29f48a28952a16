"""Physical plans: pruning, partial aggregation, top-k, broadcast, no Python."""

from __future__ import annotations

import pytest

from loglens import jobs
from loglens.operators.joins import lookup_join, unique_lookup
from loglens.plans import reports as R
from loglens.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize(
    "name",
    ["daily_report", "size_class_contiguous", "heavy_clients", "top_packages", "duplicate_records", "staged_daily_report"],
)
def test_no_python_in_plans(spark, small, name):
    _no_python(_plan(getattr(jobs, name)(spark, small) if name != "daily_report" else R.daily_report(jobs.records(spark, small))))


def test_scan_reads_only_needed_columns(spark, small):
    df = R.count_by(tables.log_lines(spark, small).select("log_file"), "log_file")
    plan = _plan(df)
    assert "ReadSchema: struct<log_file:string>" in plan


def test_aggregates_combine_before_shuffle(spark, small):
    plan = _plan(R.country_daily_report(jobs.records(spark, small)))
    assert "partial_count" in plan and "partial_min" in plan


def test_per_group_top_k_limits_before_shuffle(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(R.heavy_clients(jobs.records(spark, small)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_is_take_ordered(spark, small):
    # Several input partitions: each keeps its own first k before one merge.
    plan = _plan(R.earliest_n(jobs.records(spark, small).repartition(4)))
    assert "TakeOrderedAndProject" in plan


def test_lookup_join_broadcasts_small_lookup(spark, small):
    counts = R.count_by(jobs.records(spark, small), "country")
    names = unique_lookup(tables.country_names(spark, small), "country_code", "country_name")
    plan = _plan(lookup_join(counts, names, "country", "country_code"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    # A lookup over the limit in bytes isn't broadcast: both sides are shuffled.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(lookup_join(counts, names, "country", "country_code"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_lookup_join_keeps_rows(spark, small):
    counts = R.count_by(jobs.records(spark, small), "country")
    names = unique_lookup(tables.country_names(spark, small), "country_code", "country_name")
    assert lookup_join(counts, names, "country", "country_code").count() == counts.count()


def test_sorted_copy_range_partitions_on_date_and_line(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(R.sorted_by_date(jobs.records(spark, small)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "rangepartitioning(date" in plan and "line_id" in plan


def test_filters_on_input_columns_reach_the_scan(spark, small):
    records = jobs.records(spark, small).filter("line_id < 10")
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(line_id,10)" in plan


@pytest.mark.parametrize("report", [R.last_value_lookup, R.country_totals_with_last_client, R.package_first_seen])
def test_text_results_do_not_sort_all_rows(spark, small, report):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(report(jobs.records(spark, small)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    first = [line for line in plan.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate(" in first
