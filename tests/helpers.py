"""Helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables of ``base`` registered as views."""
    con = duckdb.connect()
    for t in ("log_lines", "staging_lines", "country_names"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets of rows; floats compared with a relative tolerance."""
    if len(a) != len(b):
        return False
    for x, y in zip(sorted(a, key=_sort_key), sorted(b, key=_sort_key)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False
    return True
