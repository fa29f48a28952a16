"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglens import jobs
from loglens.plans import approx as A


@pytest.fixture(scope="module")
def base(medium):
    return medium


def test_daily_unique_clients_within_five_percent(spark, base):
    est = {r.date: r for r in jobs.approx_daily_unique_clients(spark, base).collect()}
    exact = {r.date: r for r in jobs.daily_unique_clients(spark, base).collect()}
    assert est.keys() == exact.keys()
    for d, e in exact.items():
        assert abs(est[d].unique_clients_est - e.unique_clients) <= 0.05 * e.unique_clients
        assert est[d].total_downloads == e.total_downloads


def test_package_reach_within_five_percent(spark, base):
    est = {r.package: r for r in jobs.approx_package_reach(spark, base).collect()}
    exact = {r.package: r for r in jobs.package_country_reach(spark, base).collect()}
    assert est.keys() == exact.keys()
    for p, e in exact.items():
        assert abs(est[p].client_days_est - e.client_days) <= 0.05 * e.client_days
        assert est[p].total_downloads == e.total_downloads


def test_quantiles_within_rank_error(spark, base):
    sizes = defaultdict(list)
    for r in jobs.records(spark, base).filter("size IS NOT NULL").select("date", "size").collect():
        sizes[r.date].append(r.size)
    got = {r.date: r for r in jobs.approx_size_quantiles(spark, base).collect()}
    for d, values in sizes.items():
        values.sort()
        n = len(values)
        assert got[d].n_sizes == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want = math.ceil(q * n)
            v = getattr(got[d], name)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= want <= hi + 0.01 * n


def test_top_packages_report_heavy_hitters(spark, base):
    top = {r.package: r.est_downloads for r in jobs.approx_top_packages(spark, base).collect()}
    counts = {r.package: r.total_downloads for r in jobs.count_by_package(spark, base).collect() if r.package is not None}
    n = sum(counts.values())
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert not {p for p, c in counts.items() if c < 0.005 * n} & set(top)
    assert all(abs(top[p] - counts[p]) <= 0.001 * n for p in top)


def test_top_packages_among_many_more_than_are_tracked(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 50 == 0, "often").otherwise(F.col("id").cast("string")).alias("package"))
    assert [tuple(r) for r in A.approx_top_packages(rows).collect()] == [("often", pytest.approx(4000, abs=200))]


def test_sketch_parameters():
    assert A.HLL_LG_K >= 12 and A.QUANTILE_ACCURACY >= 100
