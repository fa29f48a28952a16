"""Reading JSON staging records.

A staging value is one JSON object with the keys ``date, time, size,
rVersion, rArch, rOS, package, version, country, ipId`` as the legacy
staging step wrote them: text values keep their inner double quotes, ``NA``
stays the text ``NA``, ``size`` is a JSON number.

Values are parsed with Spark's VARIANT type, so each value is parsed once and
the JSON type of ``size`` can be checked per row (a number given as a JSON
string is an error, not a silent cast). The schema is fixed: unknown keys are
ignored and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import text as tx
from loglens.operators.fence import fence
from loglens.schema import FIELDS, RAW_FIELDS

REASON_NOT_JSON = "not_json"
REASON_BAD_SIZE = "bad_size"
END_MARK = 7302


def read_staged(values: DataFrame) -> DataFrame:
    """Every staging value with its parsed fields and a ``reason``.

    ``reason`` is ``not_json`` when the value is not a complete JSON object,
    ``bad_size`` when ``size`` is present and not null but not a JSON integer
    within 32 bits, and null otherwise. Fields of a bad-size record are kept
    with a null ``size``. Input columns are carried along.
    """
    keep = [c for c in values.columns if c not in RAW_FIELDS]
    # The parser stops after the first JSON value. With a marker behind it, text
    # that follows the object, or an object cut short, is seen as well.
    v = F.try_parse_json(F.concat(F.lit("["), "value", F.lit(f",{END_MARK}]")))
    step = values.select(*keep, v.alias("_v"))
    whole = F.coalesce(F.try_variant_get("_v", "$[1]", "int") == END_MARK, F.lit(False)) & F.variant_get("_v", "$[2]", "variant").isNull()
    is_object = whole & F.col("value").rlike("^[ \\t\\r\\n]*\\{")
    step = step.select(
        *keep,
        is_object.alias("_obj"),
        F.schema_of_variant(F.variant_get(F.col("_v"), "$[0].size", "variant")).alias("_size_type"),
        F.try_variant_get(F.col("_v"), "$[0].size", "int").alias("_size_int"),
        *[F.try_variant_get(F.col("_v"), f"$[0].{n}", "string").alias(n) for n in RAW_FIELDS if n != "size"],
    )
    obj, size_type, size_int = F.col("_obj"), F.col("_size_type"), F.col("_size_int")
    size_ok = size_type.isNull() | (size_type == "VOID") | ((size_type == "BIGINT") & size_int.isNotNull())
    cols = [
        F.when(obj & (size_type == "BIGINT"), size_int).alias("size") if n == "size" else F.when(obj, F.col(n)).alias(n)
        for n in RAW_FIELDS
    ]
    reason = F.when(~obj, F.lit(REASON_NOT_JSON)).when(~size_ok, F.lit(REASON_BAD_SIZE))
    return fence(step.select(*keep, *cols, reason.alias("reason")), keep)


def staged_records(values: DataFrame) -> DataFrame:
    """Readable staging records (JSON objects), copies kept. A size that is
    not a 32-bit JSON integer reads as null."""
    return read_staged(values).filter(F.col("reason").isNull() | (F.col("reason") == REASON_BAD_SIZE)).drop("reason")


def staging_quarantine(values: DataFrame) -> DataFrame:
    """Staging values that are not JSON objects or carry a bad size."""
    keep = [c for c in ("rec_id", "stage_path") if c in values.columns]
    return read_staged(values).filter(F.col("reason").isNotNull()).select(*keep, "reason", "value")


def to_typed(staged: DataFrame) -> DataFrame:
    """Staged raw-dialect records converted to the typed record schema.

    Each text value loses one pair of enclosing double quotes and a value of
    exactly ``NA`` becomes null; ``date`` must then be a valid ``yyyy-mm-dd``
    or the record is left out; ``size`` widens to BIGINT; ``ipId`` is trimmed
    of blanks and renamed ``ip_id``.
    """
    keep = [c for c in staged.columns if c not in RAW_FIELDS]

    def text(c: str):
        return F.when(F.col(c) != "NA", tx.unquote(F.col(c)))

    out = staged.select(
        *keep,
        tx.parse_date(text("date")).alias("date"),
        text("time").alias("time"),
        F.col("size").cast("bigint").alias("size"),
        *[text(raw).alias(typed) for raw, typed in zip(RAW_FIELDS[3:9], FIELDS[3:9])],
        F.when(F.col("ipId") != "NA", tx.trim_blanks(tx.unquote(F.col("ipId")))).alias("ip_id"),
    )
    return out.filter(F.col("date").isNotNull())


# DuckDB statement prefix defining ``staged``: the readable staging records
# (rec_id, stage_path and the ten raw fields, size null unless a 32-bit JSON
# integer) and ``staging_bad``: the values set aside with a reason.
STAGED_SQL_PREFIX = (
    "WITH _obj AS (SELECT rec_id, stage_path, value, "
    "CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj FROM staging_lines), "
    "_typed AS (SELECT *, CASE WHEN is_obj THEN json_type(value, '$.size') END AS size_type FROM _obj), "
    "staged AS (SELECT rec_id, stage_path, "
    + ", ".join(
        f"json_extract_string(value, '$.{n}') AS {n}"
        if n != "size"
        else "CASE WHEN size_type IN ('BIGINT', 'UBIGINT') "
        "AND try_cast(json_extract_string(value, '$.size') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        "THEN CAST(json_extract_string(value, '$.size') AS INTEGER) END AS size"
        for n in RAW_FIELDS
    )
    + " FROM _typed WHERE is_obj), "
    "staging_bad AS (SELECT rec_id, stage_path, CASE WHEN NOT is_obj THEN 'not_json' ELSE 'bad_size' END AS reason, "
    "value FROM _typed WHERE NOT is_obj OR (size_type IS NOT NULL AND size_type <> 'NULL' AND NOT ("
    "size_type IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract_string(value, '$.size') AS HUGEINT) "
    "BETWEEN -2147483648 AND 2147483647))) "
)
