"""Package reports against slow versions, on made-up downloads."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens import jobs
from loglens.plans import approx, deliveries, packages
from loglens.schema import LOG_LINES_SCHEMA, RECORD_SCHEMA

DAYS = [dt.date(2024, 3, 1) + dt.timedelta(i) for i in range(40)]


def records(spark, rows):
    """Records from (date, time, package, version, ip_id), numbered in order."""
    full = [(i, d, t, 1, None, None, None, p, v, "SE", c) for i, (d, t, p, v, c) in enumerate(rows)]
    return spark.createDataFrame(full, RECORD_SCHEMA)


def test_outdated_versions_of_any_spelling(spark, scratch):
    choose = random.Random(1)
    versions = ["1.0", "1-0", "01.0", "1", "1.0.0", "1.10", "1.9", "2", "002", "99999999999999999999.1", "1.0a", "1..0", "", None, "1.0\n"]
    times = ["00:00:00", "00:00:01", "12:00:00", "23:59:59", "24:00:00", None]
    rows = [(choose.choice(DAYS[:9]), choose.choice(times), choose.choice("pq"), choose.choice(versions), None) for _ in range(300)]
    valid = lambda r: r[1] in times[:4] and r[3] in versions[:10]
    key = lambda v: [int(n) for n in v.replace("-", ".").split(".")]
    first = {}
    for d, t, p, v, _ in filter(valid, rows):
        first[p, v] = min(first.get((p, v), (d, t)), (d, t))
    wanted = set()
    for i, (d, t, p, v, _) in enumerate(rows):
        newer = [w for (q, w), out in first.items() if valid(rows[i]) and q == p and out < (d, t) and key(w) > key(v)]
        if newer:
            best = min((w for w in newer if key(w) == max(map(key, newer))))
            wanted.add((i, d, p, v, best, min(out for (q, w), out in first.items() if q == p and key(w) == key(best))[0]))
    found = packages.outdated_downloads(records(spark, rows), scratch).collect()
    assert len(found) == len(wanted) > 50 and {tuple(r) for r in found} == wanted


def one_edit(a, b):
    same = len(a) == len(b)
    swap = same and any(a[:i] + a[i + 1] + a[i] + a[i + 2 :] == b for i in range(len(a) - 1))
    change = same and sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return a != b and (swap or change or len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long))))


def test_lookalikes_are_all_found(spark, scratch):
    choose = random.Random(2)
    names = {"".join(choose.choices("abé😀", k=choose.randint(0, 5))): choose.choice([1, 2, 40]) for _ in range(250)}
    names |= {"x" * 3000: 30, "x" * 1500 + "y" + "x" * 1500: 2, "x" * 2999: 3, "y" * 9000: 1}
    rows = [(DAYS[0], None, name, None, None) for name, n in names.items() for _ in range(n)]
    total = len(rows)
    wanted = {(a, b, n, m) for b, m in names.items() if m >= total * 0.005 for a, n in names.items() if 10 * n <= m and one_edit(a, b)}
    found = packages.lookalike_packages(records(spark, [*rows, (DAYS[0], None, None, None, None)]), scratch, popular_share=0.005).collect()
    assert len(found) == len(wanted) > 20 and {tuple(r) for r in found} == wanted


def slow_division(counts, totals, least, penalty):
    """Tries every division."""

    def cost(a, b):
        x, n = sum(counts[a:b]), sum(totals[a:b])
        return -2 * x * math.log(x / n) if x else 0.0

    def divisions(start):
        yield []
        for s in range(start + least, len(counts) - least + 1):
            yield from ([s, *rest] for rest in divisions(s))

    def whole(division):
        bounds = [0, *division, len(counts)]
        return sum(cost(a, b) for a, b in zip(bounds, bounds[1:])) + penalty * len(division)

    return min((round(whole(d), 7), len(d), d) for d in divisions(0))[2]


@pytest.mark.parametrize("penalty", [0.5, 4.0, 10.0])
def test_divisions_equal_trying_all(penalty):
    choose = random.Random(3)
    divided = 0
    for _ in range(150):
        levels = [choose.choice([0, 2, 5, 20]) for _ in range(4)]
        counts = [choose.randint(0, levels[i * 4 // 17] + 1) for i in range(17)]
        totals = [c + choose.randint(20, 60) for c in counts]
        own = packages.best_division(np.array(counts), np.array(totals), 3, penalty)
        assert own == slow_division(counts, totals, 3, penalty)
        divided += bool(own)
    assert divided > 10


def test_shifts_of_packages(spark, scratch):
    rows = [(d, None, "steady", None, None) for d in DAYS for _ in range(20)] + [(d, None, "late", None, None) for d in DAYS[25:] for _ in range(20)]
    found = {r.package: r for r in packages.download_shifts(records(spark, [*rows, (DAYS[0], None, None, None, None)]), scratch).collect()}
    assert {(r.date, r.share_before, r.share_after) for r in found.values()} == {(DAYS[25], 0.0, 0.5), (DAYS[25], 1.0, 0.5)}
    assert packages.download_shifts(records(spark, rows).filter(F.col("date") < DAYS[13]), f"{scratch}/few").count() == 0


def fetches(seed, n=600):
    choose = random.Random(seed)
    times = [f"{h:02}:{m:02}:0{s}" for h in (0, 9, 23) for m in (0, 1) for s in range(3)] + ["9:00", None]
    return [(choose.choice(DAYS[:3]), choose.choice(times), choose.choice(["a", "b", "c", "d", "e", None]), None, choose.choice([*"123456789", None])) for _ in range(n)]


def by_client(rows):
    clients = defaultdict(list)
    for i, (d, t, p, _, c) in enumerate(rows):
        if t and len(t) == 8 and p and c:
            clients[d, c].append((t, i, p))
    return clients


def test_package_rank_equals_the_exact_solution(spark, scratch):
    # "end" is only ever fetched last.
    rows = [*fetches(4, 150), (DAYS[5], "10:00:00", "a", None, "1"), (DAYS[5], "11:00:00", "end", None, "1"), (DAYS[6], "11:00:00", "alone", None, "1")]
    names = sorted({p for own in by_client(rows).values() for _, _, p in own})
    counts = np.zeros((len(names), len(names)))
    for own in by_client(rows).values():
        own = [names.index(p) for _, _, p in sorted(own)]
        for q, p in zip(own, own[1:]):
            counts[p, q] += p != q
    n, sums = len(names), counts.sum(0)
    moves = np.where(sums > 0, counts / np.maximum(sums, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    found = {r.package: r["rank"] for r in packages.package_rank(records(spark, rows), scratch).collect()}
    assert sorted(found) == names and sum(found.values()) == pytest.approx(1)
    assert [found[p] for p in names] == pytest.approx(exact, rel=1e-3)
    assert packages.package_rank(records(spark, rows).filter("line_id < 0"), f"{scratch}/none").count() == 0


def test_install_sequences_equal_a_slow_count(spark, scratch):
    rows = fetches(5, 300)
    clients, wanted = by_client(rows), {}

    def follows(own, pattern):
        at = ""
        for package in pattern:
            at = min((t for t, _, p in own if p == package and t > at), default=None)
            if at is None:
                return False
        return True

    for k in range(2, 6):
        for pattern in permutations("abcde", k):
            n = sum(follows(own, pattern) for own in clients.values())
            if n >= 0.2 * len(clients):
                wanted[pattern] = n
    found = packages.install_sequences(records(spark, rows), scratch, support=0.2).collect()
    assert len(found) == len(wanted) and {tuple(r.packages): r.clients for r in found} == wanted
    assert max(map(len, wanted)) >= 3


def test_redelivered_lines(spark, scratch):
    line = '"2024-03-0{}","09:00:00",{},"4.3.1","x86_64","linux-gnu","alpha",NA,"SE",7'
    landed = lambda day, hour: dt.datetime(2024, 3, day, hour)
    rows = [
        (1, "a", landed(4, 1), line.format(1, 5)), (2, "a", landed(4, 1), line.format(1, 5)), (3, "a", landed(4, 1), line.format(2, "NA")),
        (4, "b", landed(5, 1), line.format(1, 5)), (5, "b", landed(5, 1), line.format(3, 5)), (6, "c", landed(5, 9), line.format(3, 5)),
        (7, "c", landed(5, 9), line.format(2, "NA")), (8, "c", landed(5, 9), line.format(1, 5) + "\r"), (9, "c", landed(5, 9), line.format(1, 6)),
    ]
    lines = spark.createDataFrame([(i, f, i, t, v) for i, f, t, v in rows], LOG_LINES_SCHEMA)
    found = deliveries.redelivered_records(lines, scratch).collect()
    assert {tuple(r) for r in found} == {(4, "b", 1, "a"), (7, "c", 3, "a"), (8, "c", 1, "a")} and len(found) == 3


def test_reach_of_any_selection(spark, small, scratch):
    log = jobs.records(spark, small).cache()
    stored = approx.store_reach(log, f"{scratch}/reach")
    exact = lambda rows: (rows.filter("ip_id IS NOT NULL").select("date", "ip_id").distinct().count(), rows.count())
    for chosen in (F.lit(True), F.col("date").between("2024-03-05", "2024-03-14") & F.col("country").isin("US", "DE"), F.col("package") == "none"):
        days, downloads = approx.reach(stored, chosen).first()
        wanted = exact(log.filter(chosen))
        assert downloads == wanted[1] and days == pytest.approx(wanted[0], rel=0.05)
    cube = {(r.week_start, r.country, r.package): (r.client_days_est, r.total_downloads) for r in approx.reach_cube(stored).collect()}
    weeks = log.withColumn("week", F.expr("date_sub(date, weekday(date))"))
    truth = {}
    for keys in (["country", "package"], ["country"], ["package"], []):
        named = weeks.dropna(subset=keys) if keys else weeks
        client = F.when(F.col("ip_id").isNotNull(), F.struct("date", "ip_id"))
        for r in named.groupBy("week", *keys).agg(F.count_distinct(client).alias("days"), F.count("*").alias("n")).collect():
            row = r.asDict()
            truth[r.week, row.get("country"), row.get("package")] = (pytest.approx(r.days, rel=0.05), r.n)
    log.unpersist()
    assert cube == truth
