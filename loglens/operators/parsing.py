"""Turning raw log lines into download records.

Input is a DataFrame of log lines with at least ``line_id`` (the line's
position in the whole log) and ``value`` (the text of the line). Other columns,
such as ``log_file`` and ``landed_at``, are carried along.

Two dialects:

* ``classify_lines`` / ``parsed_records`` — the typed dialect: comma-separated
  fields with double-quote quoting, bare ``NA`` as null, validated date and
  size. Malformed lines are kept aside with a reason, never fail the job.
* ``raw_split`` / ``raw_typed`` — the raw dialect of the legacy batch jobs:
  split on every comma ignoring quotes, text kept exactly.

All of it is a single narrow projection per line: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import text as tx
from loglens.operators.fence import fence
from loglens.schema import (
    FIELDS,
    HEADER_LINE,
    KIND_BLANK,
    KIND_HEADER,
    KIND_MALFORMED,
    KIND_VALID,
    RAW_FIELDS,
    RECORD_COLUMNS,
)

# Reasons a line is set aside.
REASON_FIELDS = "bad_fields"
REASON_DATE = "bad_date"
REASON_SIZE = "bad_size"
REASON_TOO_FEW_FIELDS = "too_few_fields"


def classify_lines(
    lines: DataFrame,
    header: str = HEADER_LINE,
    keep: tuple[str, ...] | None = None,
) -> DataFrame:
    """Every input line with its kind and, for records, its typed fields.

    Per line: one trailing carriage return is dropped; a line containing the
    header text (case-sensitive substring, so BOM-prefixed and repeated
    headers match) is ``header``; an empty line is ``blank``; a line of exactly
    ten well-quoted fields with a valid ``yyyy-mm-dd`` date and a null or
    64-bit whole-number size is ``valid``; anything else is ``malformed`` with
    a ``reason``.

    Adds columns ``kind``, ``reason`` and the typed fields in ``FIELDS`` to
    the input columns, or only to the columns in ``keep`` when given (so the
    scan reads nothing else).

    Each step is its own projection so that every expensive expression (the
    line regular expression, splits, casts) runs once per line.
    """
    if not header:
        raise ValueError("header text must not be empty")
    if keep is None:
        base = [c for c in lines.columns if c not in FIELDS + ("kind", "reason")]
    else:
        base = [c for c in keep if c in lines.columns]
    line = tx.strip_one_cr(F.col("value"))
    step = lines.select(*base, line.alias("_line"))
    pre = (
        F.when(F.col("_line").contains(header), F.lit(KIND_HEADER))
        .when(F.col("_line") == "", F.lit(KIND_BLANK))
    )
    step = step.select(*base, "_line", pre.alias("_pre"))
    step = step.select(*base, "_pre", *tx.quoted_fields_steps(F.col("_line"), F.col("_pre").isNull()))
    ok, fields = tx.quoted_fields_result()
    step = step.select(
        *base,
        F.coalesce(F.col("_pre"), F.when(~ok, F.lit(REASON_FIELDS))).alias("_pre"),
        F.when(ok, fields).alias("_f"),
    )
    # Only date and size decide validity; they are typed before the fence.
    step = step.select(
        *base,
        "_pre",
        "_f",
        F.expr(tx.field_value_sql("_f[0]")).alias("_date_text"),
        F.expr(tx.field_value_sql("_f[2]")).alias("_size_text"),
    )
    step = step.select(
        *base,
        "_pre",
        "_f",
        "_size_text",
        F.expr(tx.parse_date_sql("_date_text")).alias("date"),
        F.expr(tx.parse_whole_number_sql("_size_text")).alias("size"),
    )
    reason = (
        "CASE WHEN _pre IS NOT NULL THEN _pre "
        f"WHEN date IS NULL THEN '{REASON_DATE}' "
        f"WHEN _size_text IS NOT NULL AND size IS NULL THEN '{REASON_SIZE}' END"
    )
    step = step.select(*base, "_f", "date", "size", F.expr(reason).alias("_reason"))
    quiet = f"_reason IN ('{KIND_HEADER}', '{KIND_BLANK}')"
    fenced = fence(
        step.select(
            *base,
            F.expr(f"CASE WHEN _reason IS NULL THEN '{KIND_VALID}' WHEN {quiet} THEN _reason ELSE '{KIND_MALFORMED}' END").alias("kind"),
            F.expr(f"CASE WHEN NOT {quiet} THEN _reason END").alias("reason"),
            "_f",
            "date",
            "size",
        ),
        base,
    )
    # The other fields are derived after the fence, so a job that never uses
    # a field never computes it.
    typed = {
        name: F.expr(tx.field_value_sql(f"_f[{i}]", trim=(name == "ip_id"))).alias(name)
        for i, name in enumerate(FIELDS)
        if name not in ("date", "size")
    }
    return fenced.select(
        *base,
        "kind",
        "reason",
        *[F.col(name) if name in ("date", "size") else typed[name] for name in FIELDS],
    )


#: What is kept of a malformed line.
QUARANTINE_COLUMNS = ("line_id", "log_file", "value", "reason")


def split_lines(lines: DataFrame, origin: tuple[str, ...] = ()) -> DataFrame:
    """Every line with its ``kind``, in columns for both records and malformed
    lines, so that one pass can write them apart: the typed fields, the columns
    of ``origin`` that there are, and the text (null unless malformed) with the
    ``reason``."""
    there = [c for c in origin if c in lines.columns]
    text = F.when(F.col("kind") == KIND_MALFORMED, F.col("value")).alias("value")
    return classify_lines(lines, keep=("line_id", "value", *there)).select(*RECORD_COLUMNS, *there, text, "reason", "kind")


def sniff_header(lines: DataFrame) -> str:
    """The log's first line (smallest ``line_id``), to use as the header text
    of a log whose header differs from the usual one. One trailing carriage
    return and a leading byte-order mark are removed; a blank first line is
    rejected, since every line would then contain it."""
    first = lines.orderBy("line_id").select("value").first()
    text = (first[0] if first else "") or ""
    if text.endswith("\r"):
        text = text[:-1]
    text = text.removeprefix("\ufeff")
    if not text:
        raise ValueError("the first line is blank; pass the header text explicitly")
    return text


def drop_header(lines: DataFrame, header: str = HEADER_LINE) -> DataFrame:
    """Lines that do not contain the header text (case-sensitive substring,
    so repeated and BOM-prefixed headers go too)."""
    if not header:
        raise ValueError("header text must not be empty")
    return lines.filter(~F.col("value").contains(header))


def project_pairs(records: DataFrame, key: str = "country", value: str = "ip_id") -> DataFrame:
    """The (key, value) pairs the legacy per-country lookup was built from."""
    return records.select(key, value)


def parsed_records(lines: DataFrame, extra: tuple[str, ...] = (), header: str = HEADER_LINE) -> DataFrame:
    """The valid download records of a log: ``line_id`` and the ten typed
    fields (plus any ``extra`` input columns), one row per valid line,
    repeated lines kept."""
    return (
        classify_lines(lines, header, keep=("line_id", *extra))
        .filter(F.col("kind") == KIND_VALID)
        .select(*RECORD_COLUMNS, *extra)
    )


def quarantined_lines(lines: DataFrame, header: str = HEADER_LINE) -> DataFrame:
    """Malformed lines with ``line_id``, ``log_file``, the raw ``value`` and
    the ``reason`` they were set aside."""
    keep = [c for c in ("line_id", "log_file") if c in lines.columns]
    return (
        classify_lines(lines, header, keep=(*keep, "value"))
        .filter(F.col("kind") == KIND_MALFORMED)
        .select(*keep, "value", "reason")
    )


def raw_split(
    lines: DataFrame,
    header: str = HEADER_LINE,
    trim_last: bool = True,
    with_status: bool = False,
) -> DataFrame:
    """The raw dialect: data lines split on every comma into ten text fields.

    Lines with a trailing carriage return lose it; header and empty lines are
    skipped. Quotes are not special, so a quoted comma shifts later fields.
    Trailing empty fields are dropped first; lines with fewer than ten fields
    are left out (see ``raw_malformed``) and fields past ten are ignored.
    Every field is kept exactly as text, except that ``ipId`` is trimmed of
    spaces and tabs when ``trim_last`` is set.

    Columns: the input columns other than ``value``, then ``RAW_FIELDS``.
    With ``with_status`` short lines are kept too, with a boolean ``ok``
    column that is false for them (and their fields null).
    """
    base_cols = [c for c in lines.columns if c != "value"]
    line = tx.strip_one_cr(F.col("value"))
    step = lines.select(*base_cols, line.alias("_line"))
    step = step.filter(~F.col("_line").contains(header) & (F.col("_line") != ""))
    step = step.select(*base_cols, tx.raw_fields(F.col("_line")).alias("_f"))
    ok = F.size("_f") >= 10
    if not with_status:
        step = step.filter(ok)
    cols = []
    for i, name in enumerate(RAW_FIELDS):
        c = F.when(ok, F.col("_f")[i])
        if name == "ipId" and trim_last:
            c = tx.trim_blanks(c)
        cols.append(c.alias(name))
    if with_status:
        cols.append(ok.alias("ok"))
    return step.select(*base_cols, *cols)


def classify_raw(lines: DataFrame, header: str = HEADER_LINE) -> DataFrame:
    """Every line in the raw dialect with its ``kind`` and, if malformed, its
    origin, text and ``reason``: ``too_few_fields`` or ``bad_size``. Valid lines
    have their ten fields, with ``size`` as a 32-bit integer."""
    line = tx.strip_one_cr(F.col("value"))
    origin = [c for c in ("line_id", "log_file", "value") if c in lines.columns]
    step = lines.select(*origin, line.alias("_line"))
    quiet = F.when(F.col("_line").contains(header), F.lit(KIND_HEADER)).when(F.coalesce("_line", F.lit("")) == "", F.lit(KIND_BLANK))
    step = step.select(*origin, quiet.alias("_quiet"), tx.raw_fields(F.col("_line")).alias("_f"))
    step = step.select(*origin, "_quiet", "_f", tx.parse_padded_int(F.when(F.size("_f") >= 10, F.col("_f")[2])).alias("_size"))
    reason = F.when(F.size("_f") < 10, F.lit(REASON_TOO_FEW_FIELDS)).when(F.col("_size").isNull(), F.lit(REASON_SIZE))
    step = step.select(*origin, "_f", "_size", "_quiet", F.when(F.col("_quiet").isNull(), reason).alias("reason"))
    kind = F.coalesce("_quiet", F.when(F.col("reason").isNull(), F.lit(KIND_VALID)).otherwise(F.lit(KIND_MALFORMED)))
    step = fence(step.select(*origin, "_f", "_size", "reason", kind.alias("kind")), origin)
    good, bad = F.col("kind") == KIND_VALID, F.col("kind") == KIND_MALFORMED
    fields = {name: F.col("_f")[i] for i, name in enumerate(RAW_FIELDS)}
    fields |= {"size": F.col("_size"), "ipId": tx.trim_blanks(fields["ipId"])}
    return step.select(
        *[F.when(good, c).alias(name) for name, c in fields.items()],
        *[F.when(bad, F.col(c)).alias(c) for c in (*origin, "reason")],
        "kind",
    )


def raw_malformed(lines: DataFrame, header: str = HEADER_LINE) -> DataFrame:
    """Raw-dialect data lines with fewer than ten fields, with a reason."""
    keep = [c for c in ("line_id", "log_file") if c in lines.columns]
    line = tx.strip_one_cr(F.col("value"))
    return (
        lines.select(*keep, "value", line.alias("_line"))
        .filter(~F.col("_line").contains(header) & (F.col("_line") != ""))
        .filter(F.size(tx.raw_fields(F.col("_line"))) < 10)
        .select(*keep, "value", F.lit(REASON_TOO_FEW_FIELDS).alias("reason"))
    )


def raw_typed(split: DataFrame) -> DataFrame:
    """Raw-dialect fields with ``size`` parsed as a 32-bit integer (optionally
    padded with blanks), plus a ``size_ok`` flag; rows where it is false are
    malformed for the typed raw schema."""
    size = tx.parse_padded_int(F.col("size"))
    others = [c for c in split.columns if c != "size"]
    ordered = [c for c in split.columns]
    out = split.select(*others, size.alias("_size"))
    return out.select(
        *[F.col("_size").alias("size") if c == "size" else F.col(c) for c in ordered],
        F.col("_size").isNotNull().alias("size_ok"),
    )


def _duck_field(f: str, trim: bool = False) -> str:
    inner = f"substr({f}, 2, length({f}) - 2)"
    if trim:
        t = "' ' || chr(9)"
        return (
            f"CASE WHEN starts_with({f}, '\"') THEN trim({inner}, {t}) "
            f"WHEN trim({f}, {t}) IN ('NA', '') THEN NULL ELSE trim({f}, {t}) END"
        )
    return f"CASE WHEN starts_with({f}, '\"') THEN {inner} WHEN {f} IN ('NA', '') THEN NULL ELSE {f} END"


_DUCK_PATTERN = "^" + ",".join(['("[^"]*"|[^,"]*)'] * 10) + "$"
_DUCK_GROUPS = ", ".join(f"'f{i}'" for i in range(1, 11))

# DuckDB statement prefix defining ``parsed_log``: the valid download records
# of ``log_lines`` (line_id, log_file, landed_at and the ten typed fields),
# written independently of the Spark parser so tests can compare the two.
PARSED_LOG_SQL_PREFIX = (
    "WITH _lines AS (SELECT line_id, log_file, landed_at, "
    "CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line "
    "FROM log_lines), "
    "_cands AS (SELECT line_id, log_file, landed_at, "
    f"regexp_extract(line, '{_DUCK_PATTERN}', [{_DUCK_GROUPS}]) AS g FROM _lines "
    f"WHERE NOT contains(line, '{HEADER_LINE}') AND line <> '' "
    f"AND regexp_full_match(line, '{_DUCK_PATTERN}')), "
    "_vals AS (SELECT line_id, log_file, landed_at, "
    + ", ".join(
        f"{_duck_field(f'g.f{i + 1}', trim=(name == 'ip_id'))} AS {name}"
        for i, name in enumerate(FIELDS)
    )
    + " FROM _cands), "
    "parsed_log AS (SELECT line_id, log_file, landed_at, "
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date, "
    "time, CASE WHEN regexp_full_match(size, '-?[0-9]+') THEN try_cast(size AS BIGINT) END AS size, "
    "r_version, r_arch, r_os, package, version, country, ip_id FROM _vals "
    "WHERE (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END) IS NOT NULL "
    "AND (size IS NULL OR (CASE WHEN regexp_full_match(size, '-?[0-9]+') THEN try_cast(size AS BIGINT) END) IS NOT NULL)) "
)

# DuckDB statement prefix defining ``raw_log``: data lines split on every
# comma (quotes kept, trailing empty fields dropped), at least ten fields,
# with the raw field names; ``ipId`` trimmed of spaces and tabs and
# ``ipId_exact`` as written.
RAW_LOG_SQL_PREFIX = (
    "WITH _rl AS (SELECT line_id, log_file, "
    "CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line "
    "FROM log_lines), "
    "_rp AS (SELECT line_id, log_file, string_split(rtrim(line, ','), ',') AS p FROM _rl "
    f"WHERE NOT contains(line, '{HEADER_LINE}') AND line <> ''), "
    "raw_log AS (SELECT line_id, log_file, "
    + ", ".join(f"p[{i + 1}] AS {name}" for i, name in enumerate(RAW_FIELDS[:9]))
    + ", trim(p[10], ' ' || chr(9)) AS ipId, p[10] AS ipId_exact FROM _rp WHERE len(p) >= 10) "
)

RAW_FIELD_SPLIT_SQL = RAW_LOG_SQL_PREFIX + f"SELECT line_id, {', '.join(RAW_FIELDS)} FROM raw_log"

# DuckDB statement listing the valid records, as ``parsed_records`` does.
LOG_VALIDATION_SQL = PARSED_LOG_SQL_PREFIX + f"SELECT {', '.join(RECORD_COLUMNS)} FROM parsed_log"
