"""Column expressions for reading log lines.

Everything here builds JVM-side expressions (regular expressions, splits,
casts), so a parse stays inside whole-stage code generation and never moves
rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a comma-separated line: either fully enclosed in double quotes
# (a quoted comma stays inside it) or bare text with no comma and no quote.
_FIELD = '("[^"]*"|[^,"]*)'

# A whole line of exactly ten such fields.
TEN_FIELDS_PATTERN = "^" + ",".join([_FIELD] * 10) + "\\z"

# Separator used to hand the ten captured fields to split(); lines that already
# contain it take a slower per-group extraction instead.
_SEP = "\u0001"

_DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_WHOLE_NUMBER = "^-?[0-9]+$"
_PADDED_INTEGER = "^ *[+-]?[0-9]+ *$"

BLANKS = " \t"


def strip_one_cr(c: Column) -> Column:
    """Drop a single trailing carriage return, as left by CRLF line ends."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def quoted_fields_steps(line: Column, wanted: Column) -> list[Column]:
    """First step of a quote-aware split of ``line`` (where ``wanted``):
    the line rewritten with the ten fields joined by a separator, computed
    once. Feed the result to ``quoted_fields_result`` in the next projection.
    """
    replacement = _SEP.join(f"${i}" for i in range(1, 11))
    has_sep = F.instr(line, _SEP) > 0
    return [
        line.alias("_line"),
        has_sep.alias("_has_sep"),
        F.when(wanted & ~has_sep, F.regexp_replace(line, TEN_FIELDS_PATTERN, replacement)).alias("_joined"),
        wanted.alias("_wanted"),
    ]


def quoted_fields_result() -> tuple[Column, Column]:
    """Second step of the quote-aware split: ``(ok, fields)`` where ``ok``
    is true when the line is exactly ten well-formed fields (fields either
    fully enclosed in double quotes or bare text with no comma or quote) and
    ``fields`` the array of the ten field texts, quotes still on.

    Lines that already contain the separator take a slower per-group
    extraction instead.
    """
    line, has_sep, joined, wanted = F.col("_line"), F.col("_has_sep"), F.col("_joined"), F.col("_wanted")
    ok = wanted & F.when(has_sep, line.rlike(TEN_FIELDS_PATTERN)).otherwise(F.instr(joined, _SEP) > 0)
    fields = F.when(
        has_sep,
        F.array(*[F.regexp_extract(line, TEN_FIELDS_PATTERN, i) for i in range(1, 11)]),
    ).otherwise(F.split(joined, _SEP, -1))
    return ok, fields


def is_quoted(field: Column) -> Column:
    return field.startswith('"')


def unquote(field: Column) -> Column:
    """Remove one pair of enclosing double quotes; other text is unchanged."""
    return F.when(
        is_quoted(field) & field.endswith('"') & (F.length(field) >= 2),
        field.substr(F.lit(2), F.length(field) - 2),
    ).otherwise(field)


def field_value_sql(field: str, trim: bool = False) -> str:
    """Typed value of one well-formed field, as SQL over the field's SQL text:
    enclosing quotes removed, a bare ``NA`` or an empty bare field becomes null,
    a quoted ``"NA"`` stays the text ``NA``. With ``trim``, spaces and tabs go too.

    Building the per-field rules as SQL text lets Spark parse them in one call
    per column, which keeps plan construction cheap for wide parses.
    """
    inner = f"substr({field}, 2, length({field}) - 2)"
    bare = field
    if trim:
        inner = f"btrim({inner}, ' \\t')"
        bare = f"btrim({field}, ' \\t')"
    return f"CASE WHEN startswith({field}, '\"') THEN {inner} WHEN {bare} IN ('NA', '') THEN NULL ELSE {bare} END"


def parse_date_sql(text: str) -> str:
    """``parse_date`` as SQL text."""
    return f"CASE WHEN {text} RLIKE '{_DATE_TEXT}' THEN try_cast({text} AS DATE) END"


def parse_whole_number_sql(text: str) -> str:
    """Whole-number text to BIGINT, null when not a 64-bit whole number, as SQL text."""
    return f"CASE WHEN {text} RLIKE '{_WHOLE_NUMBER}' THEN try_cast({text} AS BIGINT) END"


def parse_date(text: Column) -> Column:
    """``yyyy-mm-dd`` text to DATE; null when the text is not a valid date."""
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def parse_padded_int(text: Column) -> Column:
    """Integer text, optionally padded with blanks, to a 32-bit INT; null when
    it is not one (the rule the legacy staging step applied to sizes)."""
    return F.when(text.rlike(_PADDED_INTEGER), F.btrim(text, F.lit(" ")).try_cast("int"))


def trim_blanks(c: Column) -> Column:
    """Trim spaces and tabs from both ends."""
    return F.btrim(c, F.lit(BLANKS))


def raw_fields(line: Column) -> Column:
    """Split on every comma, ignoring quotes, and drop trailing empty fields,
    the way a plain ``String.split(",")`` does."""
    return F.split(F.regexp_replace(line, ",+\\z", ""), ",", -1)


def path_date(path: Column) -> Column:
    """The ``yyyy-mm-dd`` segment of a file path, as a DATE."""
    seg = F.regexp_extract(path, "(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)", 1)
    return F.when(seg != "", seg.try_cast("date"))
