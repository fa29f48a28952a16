"""Reports about packages: outdated versions, look-alike names, lasting shifts
in demand, and which packages lead to which.

The functions take parsed records. What is read more than once is saved under
``scratch`` first, so the log is parsed once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.parsing import PARSED_LOG_SQL_PREFIX as _P
from loglens.plans.reports import VALID_CLOCK
from loglens.session import materialize

DAY = 86_400


def moment() -> Column:
    """Seconds from 1970 to a record's date and time."""
    hour, minute, second = (F.substring("time", at, 2).cast("int") for at in (1, 4, 7))
    return F.unix_date("date").cast("long") * DAY + hour * 3600 + minute * 60 + second


def version_key(version: str) -> Column:
    """Sorts versions number by number, whatever their length: of numbers without
    leading zeros, the one with more digits is larger."""
    digits = lambda number: F.ltrim(number, F.lit("0"))
    return F.transform(F.split(version, "[.-]"), lambda n: F.struct(F.length(digits(n)).alias("length"), digits(n).alias("digits")))


def outdated_downloads(records: DataFrame, scratch: str) -> DataFrame:
    """Downloads of a version when a newer one of the package had been out before.

    A version is out from its first download. From these first downloads follows,
    for each package, which version was the newest from when to when. These
    stretches are cut at midnight and joined to the records by package and date,
    so a package with much of the log is spread over its dates, and a record
    meets only the few versions that came out on its day.
    """
    usable = F.col("package").isNotNull() & F.col("time").rlike(VALID_CLOCK) & F.col("version").rlike(r"^[0-9]+([.-][0-9]+)*\z")
    fetched = records.filter(usable).select("line_id", "date", "package", "version", moment().alias("at"))
    fetched = materialize(fetched, f"{scratch}/fetched")

    first = fetched.groupBy("package", "version").agg(F.min("at").alias("at"), F.max("date").alias("last_date"))
    first = first.withColumn("key", version_key("version"))
    same = Window.partitionBy("package", "key").orderBy("at")
    earlier = Window.partitionBy("package").orderBy("at")
    # Of spellings of one version, the smallest so far; it first came out with the earliest of them.
    spelled = first.select(
        "package", "at", "last_date", "key", F.min("version").over(same).alias("spelling"), F.min("at").over(same).alias("out_at")
    )
    newest = spelled.withColumn("newest", F.max(F.struct("key", "at", "spelling", "out_at")).over(earlier))
    newest = newest.groupBy("package", "at").agg(F.max("newest").alias("newest"), F.max("last_date").alias("last_date"))
    last_date = F.max("last_date").over(Window.partitionBy("package"))
    stretches = newest.select("package", "at", "newest", F.lead("at").over(earlier).alias("until"), last_date.alias("last_date"))
    from_date, to_date = (F.date_from_unix_date(F.floor(F.col(c) / DAY).cast("int")) for c in ("at", "until"))
    daily = stretches.select(
        F.col("package").alias("of_package"),
        F.explode(F.sequence(from_date, F.greatest(from_date, F.coalesce(to_date, "last_date")))).alias("on_date"),
        F.col("at").alias("since"),
        "until",
        "newest",
    )
    own = (F.col("package") == F.col("of_package")) & (F.col("date") == F.col("on_date"))
    during = (F.col("at") > F.col("since")) & (F.col("until").isNull() | (F.col("at") <= F.col("until")))
    return fetched.join(daily, own & during & (version_key("version") < F.col("newest.key"))).select(
        "line_id",
        "date",
        "package",
        "version",
        F.col("newest.spelling").alias("newest_version"),
        F.date_from_unix_date(F.floor(F.col("newest.out_at") / DAY).cast("int")).alias("out_since"),
    )


OUTDATED_DOWNLOADS_SQL = _P + (
    ", t AS (SELECT line_id, date, package, version, date + CAST(time AS TIME) AS ts, "
    "[{'l': length(ltrim(n, '0')), 'd': ltrim(n, '0')} for n in string_split(replace(version, '-', '.'), '.')] AS key "
    "FROM parsed_log WHERE package IS NOT NULL AND regexp_full_match(version, '[0-9]+([.-][0-9]+)*') "
    "AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')), "
    "f AS (SELECT package, version, key, min(ts) AS out_ts FROM t GROUP BY 1, 2, 3), "
    "g AS (SELECT package, key, min(out_ts) AS since FROM f GROUP BY 1, 2), "
    "j AS (SELECT t.*, f.version AS newest_version, f.key AS newest_key, "
    "row_number() OVER (PARTITION BY line_id ORDER BY f.key DESC, f.version) AS place "
    "FROM t JOIN f ON t.package = f.package AND f.out_ts < t.ts AND f.key > t.key) "
    "SELECT line_id, date, j.package, version, newest_version, CAST(since AS DATE) AS out_since "
    "FROM j JOIN g ON j.package = g.package AND newest_key = g.key WHERE place = 1"
)


def lookalike_packages(records: DataFrame, scratch: str, popular_share: float = 0.001, most: float = 0.1) -> DataFrame:
    """Names one edit away from a popular one that have few downloads beside it:
    typing errors, and fakes that wait for them.

    A name is popular with ``popular_share`` of all downloads, so there are few.
    An edit inserts, removes or replaces a character or swaps two neighbours.
    Two names that are one edit apart become equal when each loses one character
    at most. So names meet by a hash of what is left, which spares comparing all
    with all, and are then compared in full.
    """
    named = records.filter(F.col("package").isNotNull()).groupBy("package").agg(F.count(F.lit(1)).alias("n"))
    named = materialize(named, f"{scratch}/names")
    total = named.agg(F.sum("n")).scalar()
    popular = named.filter(F.col("n") >= F.lit(popular_share) * total)

    def shortened(names: DataFrame, side: str) -> DataFrame:
        """Each name whole (place 0) and without the character at each place."""
        places = F.explode(F.sequence(F.lit(0), F.length("package"))).alias("place")
        placed = names.select("package", "n", places)
        left = F.xxhash64(_without(F.col("package"), F.col("place")))
        return placed.select(*[F.col(c).alias(f"{side}_{c}") for c in placed.columns], left.alias(f"{side}_left"))

    # A name much longer than all popular ones would give very many places for nothing.
    near = popular.select(F.explode(F.array(*[F.length("package") + d for d in (-1, 0, 1)])).alias("near_length")).distinct()
    rare = shortened(named.join(near, F.length("package") == F.col("near_length"), "left_semi"), "rare")
    pairs = rare.join(shortened(popular, "popular"), F.col("rare_left") == F.col("popular_left"))
    a, b, i, j = (F.col(c) for c in ("rare_package", "popular_package", "rare_place", "popular_place"))
    swapped = (i > 0) & (j == i + 1) & (F.substring(a, i, F.lit(1)) == F.substring(b, j, F.lit(1)))
    one_edit = ((i == 0) != (j == 0)) | ((i == j) & (i > 0)) | swapped
    found = pairs.filter(one_edit & (a != b) & (_without(a, i) == _without(b, j)) & (F.col("rare_n") <= F.lit(most) * F.col("popular_n")))
    return found.select(
        a.alias("package"), b, F.col("rare_n").alias("downloads"), F.col("popular_n").alias("popular_downloads")
    ).distinct()


def _without(name: Column, place: Column) -> Column:
    """``name`` without its character at ``place``, counted from 1; whole at 0."""
    return F.when(place == 0, name).otherwise(F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.length(name))))


LOOKALIKE_PACKAGES_SQL = _P + (
    ", n AS (SELECT package, count(*) AS n FROM parsed_log WHERE package IS NOT NULL GROUP BY 1) "
    "SELECT a.package, b.package AS popular_package, a.n AS downloads, b.n AS popular_downloads FROM n a JOIN n b "
    "ON 1000 * b.n >= (SELECT sum(n) FROM n) AND 10 * a.n <= b.n AND damerau_levenshtein(a.package, b.package) = 1"
)


def best_division(counts: np.ndarray, totals: np.ndarray, least: int, penalty: float) -> list[int]:
    """First places of all runs but the first in the cheapest division of a
    series into runs of at least ``least`` places.

    A run with x of n downloads costs -2 x ln(x / n), each run after the first
    ``penalty`` more. Ties go to fewer, then to earlier runs. Solved for every
    end in turn, from the best divisions up to each possible last start.

    Dividing a run never costs more but for the penalty. So once a start is
    behind the best division of an end by more than that, it can't win at any
    later end that leaves room for another run, and is given up there.
    """
    x, n = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(totals))
    cost = np.full(len(x), np.inf)
    cost[0] = -penalty
    divisions: list[tuple[int, ...]] = [()] * len(x)
    starts = given_up = np.zeros(0, int)
    for end in range(least, len(x)):
        if np.isfinite(cost[end - least]):
            starts, given_up = np.append(starts, end - least), np.append(given_up, len(x))
        starts, given_up = starts[given_up > end], given_up[given_up > end]
        own = (x[end] - x[starts]).astype(float)
        share = np.where(own > 0, own / (n[end] - n[starts]), 1.0)
        run = cost[starts] - 2 * own * np.log(share)
        best = run.min()
        cost[end] = best + penalty
        close = np.flatnonzero(run <= best + 1e-9 * max(1.0, abs(best)))
        divisions[end] = min((divisions[s] + ((int(s),) if s else ()) for s in starts[close]), key=lambda d: (len(d), d))
        behind = run > best + penalty + 1e-6 * max(1.0, abs(best))
        given_up[behind] = np.minimum(given_up[behind], end + least)
    return list(divisions[-1])


def download_shifts(records: DataFrame, scratch: str, least_days: int = 7, penalty: float = 10.0) -> DataFrame:
    """Dates on which a package's share of all downloads moved to a new level and
    stayed there for ``least_days`` or more.

    The log is reduced to downloads per package and date, one row for each
    package with an entry for each of its dates. Each is then divided into runs
    by itself: see ``best_division``. Dates without the package count as zero.
    """
    daily = records.filter(F.col("package").isNotNull()).groupBy("package", "date").agg(F.count(F.lit(1)).alias("n"))
    daily = materialize(daily, f"{scratch}/daily")
    # One row for each date of the log.
    whole = daily.groupBy("date").agg(F.sum("n").alias("n")).orderBy("date").toPandas()
    place = {date: i for i, date in enumerate(whole["date"])}
    dates, totals = [*place], whole["n"].to_numpy(np.int64)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for package, days in zip(batch["package"].to_pylist(), batch["days"].to_pylist(), strict=True):
                counts = np.zeros(len(dates), np.int64)
                counts[[place[d["date"]] for d in days]] = [d["n"] for d in days]
                starts = best_division(counts, totals, least_days, penalty) if len(dates) >= 2 * least_days else []
                bounds = [0, *starts, len(dates)]
                shares = [float(counts[a:b].sum() / totals[a:b].sum()) for a, b in zip(bounds, bounds[1:], strict=False)]
                found += [(package, dates[s], *pair) for s, pair in zip(starts, zip(shares, shares[1:], strict=False), strict=True)]
            columns = [*zip(*found, strict=True)] or [()] * 4
            types = [pa.string(), pa.date32(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["package", "date", "share_before", "share_after"])

    packages = daily.groupBy("package").agg(F.collect_list(F.struct("date", "n")).alias("days"))
    return packages.mapInArrow(divide, "package string, date date, share_before double, share_after double")


def moves(records: DataFrame, scratch: str) -> DataFrame:
    """How often clients (an ip_id within a date) went on from one package
    straight to another, in order of time and then of the log.

    A client's records are ordered minute by minute. The last package of each
    minute is carried to the client's next one, so that even a client with much
    of the log is never ordered in one piece.
    """
    there = F.col("ip_id").isNotNull() & F.col("package").isNotNull() & F.col("time").rlike(VALID_CLOCK)
    fetched = records.filter(there).select("date", "ip_id", F.substring("time", 1, 5).alias("minute"), "time", "line_id", "package")
    fetched = materialize(fetched, f"{scratch}/fetched")
    chunk = ["date", "ip_id", "minute"]
    inside = Window.partitionBy(*chunk).orderBy("time", "line_id")
    pairs = fetched.select(F.lag("package").over(inside).alias("source"), F.col("package").alias("target"))
    order = F.struct("time", "line_id")
    ends = fetched.groupBy(*chunk).agg(F.min_by("package", order).alias("target"), F.max_by("package", order).alias("last"))
    between = ends.select(F.lag("last").over(Window.partitionBy("date", "ip_id").orderBy("minute")).alias("source"), "target")
    # Pairs without a source name the packages; staying with a package is no move.
    return pairs.union(between).groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def package_rank(records: DataFrame, scratch: str, follow: float = 0.85, precision: float = 1e-3) -> DataFrame:
    """How central each package is to what clients fetch next: the share of time
    that someone spends on it who follows the clients' moves with probability
    ``follow`` and else, or where no move leads on, picks any package.

    The log is reduced to counts of moves. Ranks are passed along these until
    they change so little that each is within ``precision`` of the solution.
    Every step is written to the work folder, so a lost executor costs one step.
    """
    counted = materialize(moves(records, scratch), f"{scratch}/moves")
    links = counted.filter(F.col("source").isNotNull() & (F.col("source") != F.col("target")))
    leading = materialize(links.groupBy("source").agg(F.sum("n").alias("all")), f"{scratch}/leading")
    links = links.join(leading, "source").select("source", "target", (F.col("n") / F.col("all")).alias("share"))
    links = materialize(links, f"{scratch}/links")
    packages = counted.select(F.col("target").alias("package")).distinct()
    packages = packages.join(leading, F.col("package") == F.col("source"), "left").select("package", F.col("source").isNull().alias("ends"))
    packages = materialize(packages, f"{scratch}/packages")
    n = packages.count()
    if not n:
        return packages.select("package", F.lit(0.0).alias("rank"))
    base = (1 - follow) / n
    ranks, step = packages.select("package", "ends", F.lit(1.0 / n).alias("rank"), F.lit(1.0).alias("change")), 0
    while True:
        change, lost = ranks.agg(F.sum("change"), F.coalesce(F.sum(F.when(F.col("ends"), F.col("rank"))), F.lit(0.0))).first()
        # All later changes add up to follow / (1 - follow) of the last, and no rank is below base.
        if change * follow / (1 - follow) <= precision * base:
            return ranks.select("package", "rank")
        passed = links.join(ranks.select("package", "rank"), F.col("source") == F.col("package")).groupBy("target")
        got = passed.agg(F.sum(F.col("rank") * F.col("share")).alias("got"))
        following = F.lit(base + follow * lost / n) + follow * F.coalesce("got", F.lit(0.0))
        joined = ranks.join(got, F.col("package") == F.col("target"), "left")
        step += 1
        ranks = materialize(
            joined.select("package", "ends", following.alias("rank"), F.abs(following - F.col("rank")).alias("change")), f"{scratch}/ranks-{step}"
        )


def install_sequences(records: DataFrame, scratch: str, support: float = 0.05) -> DataFrame:
    """Packages that at least ``support`` of all clients (an ip_id within a date)
    fetched in the same order, each later than the one before.

    Patterns grow by one package at a time. For each client that follows a
    pattern, only the earliest second at which it can be complete is kept: what
    can follow later can follow then. Patterns too rare are dropped before they
    grow, as no longer one can be more frequent. A client has one row for each
    frequent package, with the distinct seconds at which it was fetched, at most
    those of a day.
    """
    there = F.col("ip_id").isNotNull() & F.col("package").isNotNull() & F.col("time").rlike(VALID_CLOCK)
    seconds = F.sort_array(F.collect_set((moment() % DAY).cast("int"))).alias("seconds")
    client = ["date", "ip_id"]
    fetched = materialize(records.filter(there).groupBy(*client, "package").agg(seconds), f"{scratch}/fetched")
    least = F.lit(support * fetched.select(*client).distinct().count())
    often = fetched.groupBy("package").agg(F.count(F.lit(1)).alias("clients")).filter(F.col("clients") >= least)
    # Written first: only a join of two shuffled inputs can split a package that very many clients have.
    often = materialize(often.select("package"), f"{scratch}/often")
    fetched = materialize(fetched.join(often, "package"), f"{scratch}/frequent")
    following = fetched.select("date", "ip_id", F.col("package").alias("following"), "seconds")
    grown = fetched.select(*client, F.array("package").alias("packages"), F.array_min("seconds").alias("at"))
    found, length = [], 1
    while True:
        length += 1
        later = F.array_min(F.filter("seconds", lambda s: s > F.col("at")))
        longer = grown.join(following, client).filter(~F.array_contains("packages", F.col("following")))
        longer = longer.select(*client, F.concat("packages", F.array("following")).alias("packages"), later.alias("at")).filter("at IS NOT NULL")
        longer = materialize(longer, f"{scratch}/followed-{length}")
        counted = longer.groupBy("packages").agg(F.count(F.lit(1)).alias("clients")).filter(F.col("clients") >= least)
        found.append(materialize(counted, f"{scratch}/patterns-{length}"))
        if found[-1].isEmpty():
            return functools.reduce(DataFrame.union, found)
        grown = longer.join(found[-1].select("packages"), "packages")
