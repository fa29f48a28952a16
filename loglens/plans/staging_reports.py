"""Reports and maintenance over a JSON staging folder.

A staging folder accumulates raw-dialect records from several runs of the
staging step; reruns append the same records again. These jobs read it with
a fixed schema (``loglens.operators.staging``) and report per date with or
without the rerun copies, compact it, convert it to typed records, or list
the values that cannot be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.aggregates import size_stats
from loglens.operators.staging import STAGED_SQL_PREFIX as _S
from loglens.operators.staging import REASON_NOT_JSON, read_staged, staged_records, to_typed
from loglens.schema import RAW_FIELDS, RECORD_COLUMNS
from loglens.session import materialize
from loglens.sources import sinks


def split_staging(values: DataFrame, path: str) -> DataFrame:
    """Parse staging values once and save them as Parquet in a folder for each
    ``outcome``: ``read``, or why a value is set aside (``not_json``, ``bad_size``).
    Only the latter keep their text. Returns the readable records; one with a bad
    size is among them, with a null size, and set aside as well."""
    outcome = F.coalesce("reason", F.lit("read"))
    text = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    keep = [c for c in ("rec_id", "stage_path") if c in values.columns]
    parsed = read_staged(values).select(*keep, *RAW_FIELDS, text, outcome.alias("outcome"))
    parsed.write.partitionBy("outcome").parquet(path)
    saved = values.sparkSession.read.schema(parsed.schema).parquet(path)
    return saved.filter(F.col("outcome") != REASON_NOT_JSON).select(*keep, *RAW_FIELDS)


def staged_daily_report(staged: DataFrame) -> DataFrame:
    """Per staged date text (quotes kept): records, copies from reruns
    included, and min / max / mean of the non-null sizes."""
    return size_stats(staged, "date")


STAGED_DAILY_REPORT_SQL = _S + (
    "SELECT date, count(*) AS total_downloads, min(size) AS min_size, max(size) AS max_size, "
    "avg(size) AS avg_size FROM staged GROUP BY date"
)


def distinct_staged(staged: DataFrame) -> DataFrame:
    """One row per distinct record (all ten fields equal, nulls equal), with
    ``first_rec_id`` and the number of ``copies``.

    A hash aggregate with a map-side partial step: copies collapse in each
    task before the shuffle, so a record copied many times costs one row
    per task on the network.
    """
    return staged.groupBy(*RAW_FIELDS).agg(
        F.min("rec_id").alias("first_rec_id"),
        F.count(F.lit(1)).alias("copies"),
    )


def staged_daily_report_distinct(staged: DataFrame) -> DataFrame:
    """``staged_daily_report`` with rerun copies removed."""
    return size_stats(staged.select(*RAW_FIELDS).dropDuplicates(list(RAW_FIELDS)), "date")


STAGED_DAILY_REPORT_DISTINCT_SQL = _S + (
    f", d AS (SELECT DISTINCT {', '.join(RAW_FIELDS)} FROM staged) "
    "SELECT date, count(*) AS total_downloads, min(size) AS min_size, max(size) AS max_size, "
    "avg(size) AS avg_size FROM d GROUP BY date"
)


def compact_staging(staged: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write one copy of each staged record as a new staging folder.

    The distinct records are saved as Parquet (with ``first_rec_id`` and
    ``copies``) in ``<out_dir>/copies``, and as JSON Lines in
    ``<out_dir>/staging``. The source folder is only read, never changed,
    so it stays valid until the new one is complete.
    Returns the distinct records with their copy counts.
    """
    dedup = distinct_staged(staged).select("first_rec_id", "copies", *RAW_FIELDS)
    saved = materialize(dedup, f"{out_dir}/copies")
    sinks.write_json(saved.select(*RAW_FIELDS), f"{out_dir}/staging", mode)
    return saved


STAGING_DEDUP_SQL = _S + (
    f"SELECT min(rec_id) AS first_rec_id, count(*) AS copies, {', '.join(RAW_FIELDS)} "
    f"FROM staged GROUP BY {', '.join(RAW_FIELDS)}"
)

STAGING_QUARANTINE_SQL = _S + "SELECT rec_id, stage_path, reason, value FROM staging_bad"


def staged_to_typed(staged: DataFrame) -> DataFrame:
    """Staged records in the typed record schema, keyed by ``rec_id``."""
    typed = to_typed(staged)
    return typed.select(F.col("rec_id"), *[c for c in RECORD_COLUMNS if c != "line_id"])


def _unq(c: str) -> str:
    return (
        f"CASE WHEN length({c}) >= 2 AND starts_with({c}, '\"') AND ends_with({c}, '\"') "
        f"THEN substr({c}, 2, length({c}) - 2) ELSE {c} END"
    )


def _typed_text(c: str) -> str:
    return f"CASE WHEN {c} <> 'NA' THEN {_unq(c)} END"


STAGED_TO_TYPED_SQL = _S + (
    ", t AS (SELECT rec_id, "
    f"{_typed_text('date')} AS d, {_typed_text('time')} AS time, CAST(size AS BIGINT) AS size, "
    f"{_typed_text('rVersion')} AS r_version, {_typed_text('rArch')} AS r_arch, {_typed_text('rOS')} AS r_os, "
    f"{_typed_text('package')} AS package, {_typed_text('version')} AS version, "
    f"{_typed_text('country')} AS country, "
    f"CASE WHEN ipId <> 'NA' THEN trim({_unq('ipId')}, ' ' || chr(9)) END AS ip_id FROM staged) "
    "SELECT rec_id, CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(d AS DATE) END AS date, "
    "time, size, r_version, r_arch, r_os, package, version, country, ip_id FROM t "
    "WHERE (CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(d AS DATE) END) IS NOT NULL"
)

__all__ = [
    "split_staging",
    "staged_records",
    "staged_daily_report",
    "staged_daily_report_distinct",
    "distinct_staged",
    "compact_staging",
    "staged_to_typed",
]
