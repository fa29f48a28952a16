"""Reading JSON staging values, on small invented values."""

from __future__ import annotations

import datetime as dt

from loglens.operators.staging import read_staged, staged_records, staging_quarantine, to_typed
from loglens.plans import staging_reports as S


def _rec(**over):
    base = {
        "date": '"\\"2024-03-05\\""', "time": '"\\"13:02:11\\""', "size": "500", "rVersion": '"\\"4.3.1\\""',
        "rArch": '"\\"x86_64\\""', "rOS": '"\\"linux-gnu\\""', "package": '"\\"alpha\\""',
        "version": '"\\"1.0\\""', "country": '"\\"SE\\""', "ipId": '"7"',
    }
    base.update(over)
    return "{" + ",".join(f'"{k}":{v}' for k, v in base.items() if v is not None) + "}"


# Made-up staging values: good, odd and broken ones.
VALUES = [
    _rec(),
    _rec(size='"500"'),
    _rec(size="3000000000"),
    _rec(size="null"),
    _rec(size=None),
    _rec(country="null", note='"x"'),
    _rec(country='"NA"', ipId='"NA"'),
    _rec(country='"\\"NA\\""'),
    _rec(date='"\\"2024-02-30\\""'),
    _rec()[:40],
    "[1, 2]",
    "",
    _rec() + " junk",
    _rec() + _rec(),
    _rec() + "," + _rec(),
    _rec() + ",7302",
    _rec() + " \n",
]


def _values(spark):
    rows = [(i + 1, "staging/run-1/part-0.json", v) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, "rec_id bigint, stage_path string, value string")


def test_reasons(spark):
    got = {r.rec_id: r.reason for r in read_staged(_values(spark)).collect()}
    assert got[1] is None and got[4] is None and got[5] is None and got[6] is None
    assert got[2] == "bad_size" and got[3] == "bad_size"
    assert got[10] == "not_json" and got[11] == "not_json" and got[12] == "not_json"
    assert [got[i] for i in range(13, 18)] == ["not_json"] * 4 + [None]
    bad = sorted((r.rec_id, r.reason) for r in staging_quarantine(_values(spark)).collect())
    assert bad == [(2, "bad_size"), (3, "bad_size"), (10, "not_json"), (11, "not_json"), (12, "not_json")] + [(i, "not_json") for i in range(13, 17)]


def test_fields_kept_as_stored(spark):
    rows = {r.rec_id: r for r in staged_records(_values(spark)).collect()}
    assert len(rows) == 10
    assert rows[1].date == '"2024-03-05"' and rows[1].size == 500 and rows[1].ipId == "7"
    assert rows[2].size is None and rows[6].country is None
    assert rows[7].country == "NA" and rows[8].country == '"NA"'


def test_typed_conversion(spark):
    typed = {r.rec_id: r for r in to_typed(staged_records(_values(spark))).collect()}
    assert 9 not in typed
    assert typed[1].date == dt.date(2024, 3, 5) and typed[1].country == "SE" and typed[1].size == 500
    # A bare NA is missing; a quoted "NA" is the country code NA.
    assert typed[7].country is None and typed[7].ip_id is None
    assert typed[8].country == "NA"


def test_daily_report_counts_copies_and_distinct(spark):
    staged = staged_records(_values(spark))
    with_copies = {r.date: r.total_downloads for r in S.staged_daily_report(staged).collect()}
    distinct = {r.date: r.total_downloads for r in S.staged_daily_report_distinct(staged).collect()}
    assert with_copies['"2024-03-05"'] == 9
    assert distinct['"2024-03-05"'] < 9
