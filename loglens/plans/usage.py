"""Reports that look at several downloads together: what one client fetched in
a row, what packages gain or lose, and whether staging holds what the log does.

The functions take parsed records. Where a result needs the log twice, the
records are first grouped and saved under ``scratch``, so the log is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.aggregates import top_k_per_group
from loglens.operators.parsing import PARSED_LOG_SQL_PREFIX as _P
from loglens.operators.staging import STAGED_SQL_PREFIX as _S
from loglens.plans.pipelines import LOG_STAGING_SQL
from loglens.plans.reports import VALID_CLOCK
from loglens.schema import RAW_FIELDS
from loglens.session import materialize


def client_sessions(records: DataFrame, scratch: str, gap_seconds: int = 1800) -> DataFrame:
    """Bursts of downloads of one client (an ip_id within a date). A record more
    than ``gap_seconds`` after the one before starts a new session.

    Sessions are numbered over the distinct times of a client, at most one a
    second, so a client with very many downloads stays a small group.
    """
    timed = records.filter(F.col("ip_id").isNotNull() & F.col("time").rlike(VALID_CLOCK))
    fetched = timed.groupBy("date", "ip_id", "time", "package").agg(F.count(F.lit(1)).alias("n"))
    fetched = materialize(fetched, f"{scratch}/fetched")
    hour, minute, second = (F.substring("time", at, 2).cast("int") for at in (1, 4, 7))
    times = fetched.select("date", "ip_id", "time", (hour * 3600 + minute * 60 + second).alias("at")).distinct()
    in_order = Window.partitionBy("date", "ip_id").orderBy("at")
    starts = times.withColumn("starts", F.when(F.col("at") - F.lag("at").over(in_order) > gap_seconds, 1).otherwise(0))
    numbered = starts.select("date", "ip_id", "time", (F.sum("starts").over(in_order) + 1).cast("int").alias("session_no"))
    return fetched.join(numbered, ["date", "ip_id", "time"]).groupBy("date", "ip_id", "session_no").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum("n").alias("total_downloads"),
        F.count_distinct("package").alias("distinct_packages"),
    )


CLIENT_SESSIONS_SQL = _P + (
    ", t AS (SELECT *, try_cast(substr(time, 1, 2) AS INTEGER) * 3600 + try_cast(substr(time, 4, 2) AS INTEGER) * 60 "
    "+ try_cast(substr(time, 7, 2) AS INTEGER) AS sec FROM parsed_log WHERE ip_id IS NOT NULL "
    "AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')), "
    "s AS (SELECT *, lag(sec) OVER (PARTITION BY date, ip_id ORDER BY sec) AS earlier FROM t), "
    "n AS (SELECT *, CAST(1 + sum(CASE WHEN sec - earlier > 1800 THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY date, ip_id ORDER BY sec) AS INTEGER) AS session_no FROM s) "
    "SELECT date, ip_id, session_no, min(time) AS first_time, max(time) AS last_time, count(*) AS total_downloads, "
    "count(DISTINCT package) AS distinct_packages FROM n GROUP BY date, ip_id, session_no"
)


def version_upgrade_lag(records: DataFrame) -> DataFrame:
    """Per package version: its first date, and the first date on which it had
    more than half of the package's downloads."""
    daily = records.filter(F.col("package").isNotNull()).groupBy("package", "version", "date").agg(F.count(F.lit(1)).alias("n"))
    all_versions = F.sum("n").over(Window.partitionBy("package", "date"))
    versions = daily.withColumn("leads", F.col("n") * 2 > all_versions).filter(F.col("version").isNotNull())
    found = versions.groupBy("package", "version").agg(
        F.min("date").alias("first_date"),
        F.min(F.when(F.col("leads"), F.col("date"))).alias("moved_date"),
        F.sum("n").alias("total_downloads"),
    )
    lag = F.datediff("moved_date", "first_date").alias("lag_days")
    return found.select("package", "version", "first_date", "moved_date", lag, "total_downloads")


VERSION_UPGRADE_LAG_SQL = _P + (
    ", c AS (SELECT package, version, date, count(*) AS n FROM parsed_log WHERE package IS NOT NULL GROUP BY 1, 2, 3), "
    "s AS (SELECT *, sum(n) OVER (PARTITION BY package, date) AS whole FROM c), "
    "v AS (SELECT package, version, min(date) AS first_date, min(date) FILTER (WHERE 2 * n > whole) AS moved_date, "
    "CAST(sum(n) AS BIGINT) AS total_downloads FROM s WHERE version IS NOT NULL GROUP BY 1, 2) "
    "SELECT package, version, first_date, moved_date, CAST(moved_date - first_date AS INTEGER) AS lag_days, "
    "total_downloads FROM v"
)


def trending_packages(records: DataFrame, scratch: str, k: int = 10) -> DataFrame:
    """For each date with records, from the log's 14th day on, the ``k`` packages
    that gained most downloads in the week up to it over the week before.

    Each day's count of a package is added to the 14 dates it matters for, so no
    date needs to look back over the log.
    """
    daily = materialize(records.groupBy("date", "package").agg(F.count(F.lit(1)).alias("n")), f"{scratch}/daily")
    first = daily.agg(F.min("date")).scalar()
    dates = daily.select("date").distinct().filter(F.datediff("date", first) >= 13)
    spread = daily.filter(F.col("package").isNotNull()).withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(13))))
    recent = F.col("later") < 7
    weeks = spread.groupBy(F.date_add("date", F.col("later")).alias("date"), "package").agg(
        F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("recent_downloads"),
        F.sum(F.when(recent, 0).otherwise(F.col("n"))).alias("previous_downloads"),
    )
    gains = weeks.join(dates, "date").withColumn("gain", F.col("recent_downloads") - F.col("previous_downloads")).filter("gain > 0")
    ranked = top_k_per_group(gains, ["date"], [F.desc("gain"), F.asc("package")], k)
    return ranked.select("date", "rank", "package", "recent_downloads", "previous_downloads", "gain")


TRENDING_PACKAGES_SQL = _P + (
    ", c AS (SELECT date, package, count(*) AS n FROM parsed_log GROUP BY 1, 2), "
    "d AS (SELECT DISTINCT date FROM c WHERE date - (SELECT min(date) FROM c) >= 13), "
    "g AS (SELECT d.date, c.package, CAST(sum(CASE WHEN d.date - c.date < 7 THEN n ELSE 0 END) AS BIGINT) AS recent_downloads, "
    "CAST(sum(CASE WHEN d.date - c.date >= 7 THEN n ELSE 0 END) AS BIGINT) AS previous_downloads "
    "FROM d JOIN c ON d.date - c.date BETWEEN 0 AND 13 WHERE c.package IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, recent_downloads - previous_downloads AS gain FROM g WHERE recent_downloads > previous_downloads) "
    "SELECT date, CAST(rank AS INTEGER) AS rank, package, recent_downloads, previous_downloads, gain FROM ("
    "SELECT *, row_number() OVER (PARTITION BY date ORDER BY gain DESC, package) AS rank FROM r) WHERE rank <= 10"
)


def package_associations(records: DataFrame, scratch: str, support: float = 0.01) -> DataFrame:
    """Pairs of packages that at least ``support`` of all baskets hold, and how
    much more often than chance. A basket is what one client fetched on a date.

    Both packages of such a pair are in that many baskets themselves. Only these
    few packages are paired, so a basket with very many packages stays small.
    """
    there = F.col("ip_id").isNotNull() & F.col("package").isNotNull()
    held = materialize(records.filter(there).select("date", "ip_id", "package").distinct(), f"{scratch}/baskets")
    n = held.select("date", "ip_id").distinct().count()
    often = held.groupBy("package").agg(F.count(F.lit(1)).alias("holding")).filter(F.col("holding") / F.lit(n) >= support)
    kept = materialize(held.join(often, "package"), f"{scratch}/often")
    a, b = (kept.select("date", "ip_id", F.col("package").alias(f"package_{s}"), F.col("holding").alias(s)) for s in "ab")
    pairs = a.join(b, ["date", "ip_id"]).filter("package_a < package_b")
    counted = pairs.groupBy("package_a", "package_b", "a", "b").agg(F.count(F.lit(1)).alias("baskets"))
    lift = F.col("baskets").cast("double") * n / (F.col("a").cast("double") * F.col("b"))
    return counted.filter(F.col("baskets") / F.lit(n) >= support).select("package_a", "package_b", "baskets", lift.alias("lift"))


PACKAGE_ASSOCIATIONS_SQL = _P + (
    ", h AS (SELECT DISTINCT date, ip_id, package FROM parsed_log WHERE ip_id IS NOT NULL AND package IS NOT NULL), "
    "n AS (SELECT count(*) AS n FROM (SELECT DISTINCT date, ip_id FROM h)), "
    "c AS (SELECT package, count(*) AS holding FROM h GROUP BY 1), "
    "p AS (SELECT a.package AS package_a, b.package AS package_b, count(*) AS baskets FROM h a JOIN h b "
    "ON a.date = b.date AND a.ip_id = b.ip_id AND a.package < b.package GROUP BY 1, 2) "
    "SELECT package_a, package_b, baskets, CAST(baskets AS DOUBLE) * n / (CAST(x.holding AS DOUBLE) * y.holding) AS lift "
    "FROM p, n JOIN c x ON x.package = package_a JOIN c y ON y.package = package_b WHERE 100 * baskets >= n"
)


def staging_reconciliation(logged: DataFrame, staged: DataFrame) -> DataFrame:
    """Per date text, how many of the log's raw records staging lacks and how
    many it holds too often. Records are the same if all ten fields are."""
    sides = logged.select(*RAW_FIELDS, F.lit(1).alias("l"), F.lit(0).alias("s")).unionByName(
        staged.select(*RAW_FIELDS, F.lit(0).alias("l"), F.lit(1).alias("s"))
    )
    copies = sides.groupBy(*RAW_FIELDS).agg(F.sum("l").alias("l"), F.sum("s").alias("s"))
    none = F.lit(0).cast("long")
    return copies.groupBy("date").agg(
        F.sum("l").alias("log_records"),
        F.sum("s").alias("staged_records"),
        F.sum(F.greatest(F.col("l") - F.col("s"), none)).alias("missing_records"),
        F.sum(F.greatest(F.col("s") - F.col("l"), none)).alias("surplus_records"),
    )


STAGING_RECONCILIATION_SQL = _S + (
    f", b AS (SELECT 1 AS l, 0 AS s, * FROM ({LOG_STAGING_SQL}) UNION ALL SELECT 0, 1, {', '.join(RAW_FIELDS)} FROM staged), "
    f"r AS (SELECT date, sum(l) AS l, sum(s) AS s FROM b GROUP BY {', '.join(RAW_FIELDS)}) "
    "SELECT date, CAST(sum(l) AS BIGINT) AS log_records, CAST(sum(s) AS BIGINT) AS staged_records, "
    "CAST(sum(greatest(l - s, 0)) AS BIGINT) AS missing_records, CAST(sum(greatest(s - l, 0)) AS BIGINT) AS surplus_records "
    "FROM r GROUP BY date"
)
