"""Names, types and constants of the download log.

A download log line has ten comma-separated fields. Two dialects exist:

* the typed dialect (``FIELDS``): quotes removed, bare ``NA`` as null, a real
  ``DATE`` and a 64-bit ``size``;
* the raw dialect (``RAW_FIELDS``): the fields as the legacy batch jobs saw
  them, text with its quotes, and the camel-case column names they used.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The header line every log file starts with (and some repeat mid-file).
HEADER_LINE = '"date","time","size","r_version","r_arch","r_os","package","version","country","ip_id"'

# Typed dialect column names, in field order.
FIELDS = (
    "date",
    "time",
    "size",
    "r_version",
    "r_arch",
    "r_os",
    "package",
    "version",
    "country",
    "ip_id",
)

# Raw dialect column names, in field order.
RAW_FIELDS = (
    "date",
    "time",
    "size",
    "rVersion",
    "rArch",
    "rOS",
    "package",
    "version",
    "country",
    "ipId",
)

# A parsed download record: its position in the log plus the typed fields.
RECORD_COLUMNS = ("line_id",) + FIELDS

RECORD_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + [
        T.StructField(
            name,
            T.DateType() if name == "date" else T.LongType() if name == "size" else T.StringType(),
        )
        for name in FIELDS
    ]
)

# Raw dialect with size parsed to a 32-bit integer: the JSON staging schema.
RAW_TYPED_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name == "size" else T.StringType())
        for name in RAW_FIELDS
    ]
)

# The input table of raw log lines.
LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

# Size class labels and the bounds between them.
SMALL, MEDIUM, LARGE = "Small", "Medium", "Large"
SIZE_LOW = 100_000
SIZE_HIGH = 1_000_000

# Line kinds assigned by the parser.
KIND_VALID = "valid"
KIND_HEADER = "header"
KIND_BLANK = "blank"
KIND_MALFORMED = "malformed"
