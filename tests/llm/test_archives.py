"""WARC archives, whole and damaged."""

import gzip
import random

from loglens.llm import warc
from loglens.llm.files import write_file
from loglens.session import new_path


def test_round_trip_with_revisits(spark):
    pages = [(1, "http://a/ä b", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 100_000), (None, "u", "<p>same</p>")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, holder string")
    rows = {r["record_id"]: r for r in warc.read_archives(warc.write_archives(table, new_path(spark, "warc"))).collect()}
    assert len(rows) == 6
    for page, _, html in pages:
        row = rows[f"urn:page:{page or ''}"]
        payload = (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"], row["problem"]) == (len(payload), warc.digest(payload), None)
        holder = {"<p>same</p>": 2, None: 4, "": 4}.get(html, page)
        assert row["refers_to"] == (None if holder == page else f"urn:page:{holder}")
        assert row["payload"] == (payload if holder == page else None)


def test_very_long_url(spark):
    table = spark.createDataFrame([(1, "http://a/" + "ä" * 50_000, "text")], "page_id long, url string, html string")
    row = warc.read_archives(warc.write_archives(table, new_path(spark, "warc"))).first()
    assert (row["problem"], row["payload"], row["target_uri"]) == (None, b"text", "http://a/" + "%C3%A4" * 50_000)


def test_short_payloads_are_written_again(spark):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(table, new_path(spark, "warc"), least_bytes=3)).collect()
    assert {r["record_type"] for r in rows} == {"response"}


def damaged(spark, pack):
    """An archive of six records, made up, with damage in three of them."""
    records = [pack(warc.record(f"urn:page:{i}", "u", "2024-01-01T00:00:00Z", b"text %d " % i * 50)) for i in range(6)]
    records[1] = records[1][:-40] + b"\x00\xff\x00" + records[1][-37:]
    records[3] = records[3][: len(records[3]) // 2]
    data = b"".join([*records[:5], b"no record", records[5], b"\x00" * 20])
    path = write_file(new_path(spark, "damaged"), "a", ".warc", data)
    return data, list(warc.salvage(path))


def test_reader_goes_on_after_damage(spark):
    for pack in (lambda r: r, lambda r: gzip.compress(r, mtime=0)):
        data, rows = damaged(spark, pack)
        assert [r["record_id"] for r in rows if "record_id" in r] == ["urn:page:0", "urn:page:2", "urn:page:4", "urn:page:5"]
        gaps = [r for r in rows if "problem" in r]
        assert len(gaps) == 4 and all(g["problem"] for g in gaps)
        # Records and gaps together cover the archive.
        assert sum(r["length"] for r in rows) == len(data)
        assert [r["offset"] for r in rows] == sorted(r["offset"] for r in rows)


def test_older_version_lines_are_found(spark):
    for version in (b"WARC/0.17", b"WARC/0.18", b"WARC/1.0"):
        whole = warc.record("urn:page:1", "u", "2024-01-01T00:00:00Z", b"text").replace(b"WARC/1.1", version)
        # Made up: the version line lies across the end of the first chunk that is searched.
        for before in range(warc.CHUNK - 12, warc.CHUNK + 3):
            path = write_file(new_path(spark, "older"), "a", ".warc", b"x" * before + whole)
            assert [(r["offset"], r.get("record_id")) for r in warc.salvage(path)] == [(0, None), (before, "urn:page:1")]


def salvaged(spark, data):
    rows = list(warc.salvage(write_file(new_path(spark, "salvaged"), "a", ".warc.gz", data)))
    return [r["record_id"][9:] for r in rows if "record_id" in r], [r for r in rows if "record_id" not in r]


def test_damage_inside_a_member_of_many_records(spark):
    # Made up: noise is hardly compressed, so version lines stand in the compressed bytes too.
    noise = random.Random(1).randbytes
    records = [warc.record(f"urn:page:{i}", "u", "2024-01-01T00:00:00Z", noise(30_000)) for i in range(9)]
    after = gzip.compress(warc.record("urn:page:after", "u", "2024-01-01T00:00:00Z", b"text"))
    everything = [*"012345678", "after"]
    for level in (0, 6):
        whole = gzip.compress(b"".join(records), level)
        assert salvaged(spark, whole + after) == (everything, [])

        bad = [*records]
        bad[2] = bad[2][:-40] + b"\x00\xff\x00" + bad[2][-37:]
        bad[5] = bad[5].replace(b"Content-Length", b"Content-Longth")
        found, gaps = salvaged(spark, gzip.compress(b"".join(bad), level) + after)
        assert found == [*"0134678", "after"]
        assert [g["problem"].partition(" (")[0] for g in gaps] == ["block fails its digest", "header is damaged"]

        cut = whole[: len(whole) * 3 // 4]
        assert salvaged(spark, cut)[0] == [*"012345"]
        found, gaps = salvaged(spark, cut + after)
        assert found == [*"012345", "after"] and len(gaps) == 1

        found, gaps = salvaged(spark, whole[:-8] + b"\x00" * 8 + after)
        assert found == everything and [g["problem"] for g in gaps] == ["member fails its check"]


def test_unconfirmed_records_are_marked(spark):
    text = warc.record("urn:page:1", "u", "2024-01-01T00:00:00Z", b"text").replace(b"WARC-Block-Digest", b"X-Other")
    for data, problem in ((gzip.compress(text), None), (gzip.compress(text)[:-8], "member is cut off")):
        row = next(warc.salvage(write_file(new_path(spark, "unconfirmed"), "a", ".warc.gz", data)))
        assert (row["payload"], row.get("problem")) == (b"text", problem)


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(none, new_path(spark, "warc"))).count() == 0
