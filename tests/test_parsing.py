"""Line parsing in both dialects, on small invented lines."""

from __future__ import annotations

import datetime as dt

import pytest

from loglens.operators.parsing import (
    classify_lines,
    parsed_records,
    classify_raw,
    quarantined_lines,
    raw_malformed,
    raw_split,
    raw_typed,
)
from loglens.schema import HEADER_LINE, LOG_LINES_SCHEMA

# A made-up download line; each case below changes one thing in it.
BASE = '"2024-03-01","09:00:00",500,"4.3.1","x86_64","linux-gnu","alpha","1.0","SE",7'


def _lines(spark, values):
    rows = [(i + 1, "mirror-a/2024-03-01/access-0.csv", i + 1, dt.datetime(2024, 3, 2), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_LINES_SCHEMA)


def _one(spark, value):
    return classify_lines(_lines(spark, [value])).collect()[0]


def test_plain_line(spark):
    r = _one(spark, BASE)
    assert r.kind == "valid" and r.reason is None
    assert r.date == dt.date(2024, 3, 1) and r.time == "09:00:00" and r.size == 500
    assert (r.r_version, r.r_arch, r.r_os, r.package, r.version, r.country, r.ip_id) == (
        "4.3.1", "x86_64", "linux-gnu", "alpha", "1.0", "SE", "7",
    )


def test_quoted_comma_stays_in_field(spark):
    r = _one(spark, BASE.replace('"alpha"', '"a,NA,b"'))
    assert r.kind == "valid" and r.package == "a,NA,b" and r.version == "1.0"


def test_bare_na_is_null_quoted_na_is_text(spark):
    r = _one(spark, '"2024-03-01","09:00:00",NA,NA,NA,NA,NA,NA,"NA",7')
    assert r.kind == "valid"
    assert r.size is None and r.r_version is None and r.package is None and r.version is None
    assert r.country == "NA"


def test_empty_bare_field_is_null_quoted_empty_is_text(spark):
    r = _one(spark, '"2024-03-01","09:00:00",500,"4.3.1","x86_64","linux-gnu",,"","SE",')
    assert r.kind == "valid" and r.package is None and r.version == "" and r.ip_id is None


@pytest.mark.parametrize(
    "value,kind,reason",
    [
        (HEADER_LINE, "header", None),
        ("﻿" + HEADER_LINE + "\r", "header", None),
        ("", "blank", None),
        ("\r", "blank", None),
        (BASE.rsplit(",", 1)[0], "malformed", "bad_fields"),
        (BASE + ',"extra"', "malformed", "bad_fields"),
        (BASE[:30], "malformed", "bad_fields"),
        (BASE.replace('"alpha"', '"alp"ha'), "malformed", "bad_fields"),
        (BASE.replace(",500,", ",12e3,"), "malformed", "bad_size"),
        (BASE.replace(",500,", ",-,"), "malformed", "bad_size"),
        (BASE.replace(",500,", ',"",'), "malformed", "bad_size"),
        (BASE.replace("2024-03-01", "2024-02-30"), "malformed", "bad_date"),
        (BASE.replace("2024-03-01", "2024-3-1"), "malformed", "bad_date"),
        (BASE.replace('"2024-03-01"', "NA"), "malformed", "bad_date"),
        (BASE.replace(",500,", ",99999999999999999999,"), "malformed", "bad_size"),
        ("   ", "malformed", "bad_fields"),
    ],
)
def test_line_kinds(spark, value, kind, reason):
    r = _one(spark, value)
    assert (r.kind, r.reason) == (kind, reason)


def test_size_beyond_32_bits_and_missing(spark):
    assert _one(spark, BASE.replace(",500,", ",3000000000,")).size == 3_000_000_000
    assert _one(spark, BASE.replace(",500,", ",NA,")).size is None
    assert _one(spark, BASE.replace(",500,", ",,")).size is None


def test_crlf_and_ip_padding(spark):
    r = _one(spark, BASE.replace(",7", ",7 \t") + "\r")
    assert r.kind == "valid" and r.ip_id == "7"
    # Only one carriage return is removed; the other stays in the last field.
    r = _one(spark, BASE + "\r\r")
    assert r.kind == "valid" and r.ip_id == "7\r"


def test_case_and_inner_spaces_kept(spark):
    r = _one(spark, BASE.replace('"SE"', '"us"').replace('"alpha"', '"al pha "'))
    assert r.country == "us" and r.package == "al pha "


def test_records_and_quarantine_add_up(spark):
    values = [HEADER_LINE, BASE, BASE, "", BASE.rsplit(",", 1)[0], BASE.replace(",500,", ",x,")]
    lines = _lines(spark, values)
    recs = parsed_records(lines).collect()
    bad = quarantined_lines(lines).orderBy("line_id").collect()
    assert [r.line_id for r in recs] == [2, 3]
    assert [(r.line_id, r.reason) for r in bad] == [(5, "bad_fields"), (6, "bad_size")]
    assert bad[0].value == values[4] and bad[0].log_file.startswith("mirror-a/")
    kinds = classify_lines(lines).groupBy("kind").count().collect()
    assert sum(r["count"] for r in kinds) == len(values)


def test_raw_split_keeps_quotes_and_shifts_on_quoted_comma(spark):
    lines = _lines(spark, [BASE, BASE.replace('"alpha"', '"a,b"'), BASE + ",,,", BASE.rsplit(",", 1)[0], BASE + ",x"])
    rows = raw_split(lines).orderBy("line_id").collect()
    assert [r.line_id for r in rows] == [1, 2, 3, 5]
    assert rows[0].country == '"SE"' and rows[0].size == "500" and rows[0].ipId == "7"
    assert rows[1].package == '"a' and rows[1].version == 'b"' and rows[1].country == '"1.0"'
    assert rows[2].ipId == "7"
    bad = raw_malformed(lines).collect()
    assert [r.line_id for r in bad] == [4]


def test_raw_ip_trim_only_when_asked(spark):
    lines = _lines(spark, [BASE.replace(",7", ",7  ")])
    assert raw_split(lines).first().ipId == "7"
    assert raw_split(lines, trim_last=False).first().ipId == "7  "


def test_raw_typed_size(spark):
    lines = _lines(spark, [BASE.replace(",500,", ", 42 ,"), BASE.replace(",500,", ",NA,"), BASE.replace(",500,", ",3000000000,")])
    rows = raw_typed(raw_split(lines)).orderBy("line_id").collect()
    assert [(r.size, r.size_ok) for r in rows] == [(42, True), (None, False), (None, False)]
    reasons = classify_raw(lines).filter("kind = 'malformed'").orderBy("line_id").select("line_id", "reason").collect()
    assert [tuple(r) for r in reasons] == [(2, "bad_size"), (3, "bad_size")]


def test_header_must_not_be_empty(spark):
    with pytest.raises(ValueError):
        classify_lines(_lines(spark, [BASE]), header="")


def test_parse_stays_in_the_jvm(spark):
    plan = parsed_records(_lines(spark, [BASE]))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_drop_header_and_pairs(spark):
    from loglens.operators.parsing import drop_header, project_pairs

    lines = _lines(spark, [HEADER_LINE, BASE, "x" + HEADER_LINE + "\r"])
    assert [r.line_id for r in drop_header(lines).collect()] == [2]
    assert [tuple(r) for r in project_pairs(parsed_records(lines)).collect()] == [("SE", "7")]


def test_line_holding_the_internal_separator(spark):
    # Made-up line with a control character inside a quoted field.
    r = _one(spark, BASE.replace('"alpha"', '"al\u0001pha"'))
    assert r.kind == "valid" and r.package == "al\u0001pha" and r.ip_id == "7"
    assert _one(spark, BASE.replace('"alpha"', 'al\u0001"pha')).kind == "malformed"


def test_sniff_header(spark):
    from loglens.operators.parsing import sniff_header

    assert sniff_header(_lines(spark, ["﻿" + HEADER_LINE + "\r", BASE])) == HEADER_LINE
    with pytest.raises(ValueError):
        sniff_header(_lines(spark, ["", BASE]))
