"""Approximate reports: bounded-memory sketches for cheap dashboards.

* Distinct counts use Spark's DataSketches HLL aggregate (``hll_sketch_agg``)
  with 2^14 buckets: about 0.8% relative standard error on large sets, so a
  5% bound is six standard errors away, and small sets are kept as exact
  lists of hashed coupons until they grow, so tiny groups are counted
  without bucket collisions.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``) with
  accuracy 10,000: every returned value is a real size whose rank is within
  n / 10,000 of the requested rank.
* Heavy hitters come from Spark's frequent-items sketch (``approx_top_k``),
  which tracks a fixed number of packages however many there are. Counts are
  never too low, and too high by less than 0.1% of all downloads.

All are single aggregates with map-side combine; sketches merge across tasks,
so no group is ever collected in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize

# log2 of the number of HLL buckets of the distinct-count sketches.
HLL_LG_K = 14
# Accuracy parameter of the quantile summaries (rank error <= n / accuracy).
QUANTILE_ACCURACY = 10_000
# Packages that the frequent-items sketch tracks.
TRACKED_PACKAGES = 10_000


def _distinct_estimate(c, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_daily_unique_clients(records: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null clients per date, with exact downloads."""
    return records.groupBy("date").agg(
        _distinct_estimate(F.col("ip_id"), lg_k).alias("unique_clients_est"),
        F.count(F.lit(1)).alias("total_downloads"),
    )


def approx_size_quantiles(
    records: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate median, 90th and 99th percentile size per date."""
    names = [f"p{round(q * 100)}" for q in quantiles]
    agg = records.groupBy("date").agg(
        F.count("size").alias("n_sizes"),
        F.percentile_approx("size", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select("date", "n_sizes", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_packages(records: DataFrame, support: float = 0.01, tracked: int = TRACKED_PACKAGES) -> DataFrame:
    """Packages holding at least ``support`` of the records with a package,
    with their estimated download counts, from one pass in bounded memory."""
    most = math.ceil(2 / support)
    found = records.filter(F.col("package").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(package, {most}, {tracked})").alias("top")
    )
    each = found.select("n", F.inline("top").alias("package", "est_downloads"))
    return each.filter(F.col("est_downloads") >= F.lit(support) * F.col("n")).drop("n")


def _client_day() -> Column:
    """A value for each date and client; null without a client."""
    return F.when(F.col("ip_id").isNotNull(), F.concat_ws("|", F.col("date").cast("string"), F.col("ip_id")))


def approx_package_reach(records: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct client-days per package, with exact downloads."""
    return (
        records.filter(F.col("package").isNotNull())
        .groupBy("package")
        .agg(
            _distinct_estimate(_client_day(), lg_k).alias("client_days_est"),
            F.count(F.lit(1)).alias("total_downloads"),
        )
    )


def store_reach(records: DataFrame, path: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Save a sketch of the clients, and the downloads, of every date, country
    and package. Sketches of few clients take a few bytes each. All questions
    about reach are answered from these rows, which merge in any selection."""
    clients = F.hll_sketch_agg(_client_day(), lg_k).alias("clients")
    return materialize(records.groupBy("date", "country", "package").agg(clients, F.count(F.lit(1)).alias("downloads")), path)


def reach_columns() -> list[Column]:
    """Aggregates over stored rows: estimated distinct client-days and exact downloads."""
    days = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("clients")), F.lit(0)).cast("double")
    return [days.alias("client_days_est"), F.coalesce(F.sum("downloads"), F.lit(0)).alias("total_downloads")]


def reach(stored: DataFrame, chosen: Column) -> DataFrame:
    """One row for all stored dates, countries and packages that ``chosen`` picks."""
    return stored.filter(chosen).agg(*reach_columns())


def reach_cube(stored: DataFrame) -> DataFrame:
    """Reach per week (from Monday), country and package, and with country,
    package or both left open, which shows as null. Downloads without a country
    or package only count where that is open."""
    weekly = stored.withColumn("week_start", F.trunc("date", "week"))
    week, country, package = "week_start", "country", "package"
    sets = [[week, country, package], [week, country], [week, package], [week]]
    unnamed = [F.grouping(c).alias(f"{c}_open") for c in (country, package)]
    cube = weekly.groupingSets(sets, week, country, package).agg(*reach_columns(), *unnamed)
    named = [(F.col(f"{c}_open") == 1) | F.col(c).isNotNull() for c in (country, package)]
    return cube.filter(named[0] & named[1]).select(week, country, package, "client_days_est", "total_downloads")
