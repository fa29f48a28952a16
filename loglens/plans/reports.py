"""Reports over parsed download records.

Each function takes the DataFrame of parsed records (``line_id`` plus the ten
typed fields, as returned by ``loglens.operators.parsing.parsed_records``) and
returns a lazy DataFrame. They are plain Spark plans: partial aggregation
before every shuffle, per-group top-k limits before the shuffle, no Python
on the rows.

Beside most reports is a DuckDB statement over the raw ``log_lines`` table
(built on ``PARSED_LOG_SQL_PREFIX``) that computes the same result
independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.classify import size_bucket, size_class
from loglens.functions.text import path_date
from loglens.operators.aggregates import (
    count_by,
    sort_for_output,
    share_within,
    size_stats,
    top_k,
    top_k_per_group,
)
from loglens.operators.parsing import PARSED_LOG_SQL_PREFIX as _P
from loglens.schema import FIELDS, HEADER_LINE, KIND_BLANK, KIND_HEADER, KIND_MALFORMED, KIND_VALID, RECORD_COLUMNS

# Size classes with the legacy strict rule, in DuckDB.
_CLASS_SQL = (
    "CASE WHEN size < 100000 THEN 'Small' WHEN size > 100000 AND size < 1000000 "
    "THEN 'Medium' ELSE 'Large' END"
)


def daily_report(records: DataFrame) -> DataFrame:
    """Per record date: downloads, and min, max and unrounded mean of the
    non-null sizes."""
    return size_stats(records, "date")


DAILY_REPORT_SQL = _P + (
    "SELECT date, count(*) AS total_downloads, min(size) AS min_size, max(size) AS max_size, "
    "avg(size) AS avg_size FROM parsed_log GROUP BY date"
)


def size_class_summary(records: DataFrame, contiguous: bool = False) -> DataFrame:
    """Downloads per country and size class; only occurring combinations."""
    classed = records.select("country", size_class(F.col("size"), contiguous=contiguous).alias("download_type"))
    return count_by(classed, "country", "download_type")


SIZE_CLASS_SUMMARY_SQL = _P + (
    f"SELECT country, {_CLASS_SQL} AS download_type, count(*) AS total_downloads "
    "FROM parsed_log GROUP BY 1, 2"
)

SIZE_CLASS_CONTIGUOUS_SQL = _P + (
    "SELECT country, CASE WHEN size < 100000 THEN 'Small' WHEN size < 1000000 THEN 'Medium' "
    "WHEN size >= 1000000 THEN 'Large' END AS download_type, count(*) AS total_downloads "
    "FROM parsed_log GROUP BY 1, 2"
)


def daily_unique_clients(records: DataFrame) -> DataFrame:
    """Distinct clients (non-null ip_id within a date) and downloads per date."""
    return records.groupBy("date").agg(
        F.count_distinct("ip_id").alias("unique_clients"),
        F.count(F.lit(1)).alias("total_downloads"),
    )


DAILY_UNIQUE_CLIENTS_SQL = _P + (
    "SELECT date, count(DISTINCT ip_id) AS unique_clients, count(*) AS total_downloads "
    "FROM parsed_log GROUP BY date"
)


def country_daily_clients(records: DataFrame) -> DataFrame:
    """Distinct clients and downloads per (date, country)."""
    return records.groupBy("date", "country").agg(
        F.count_distinct("ip_id").alias("unique_clients"),
        F.count(F.lit(1)).alias("total_downloads"),
    )


COUNTRY_DAILY_CLIENTS_SQL = _P + (
    "SELECT date, country, count(DISTINCT ip_id) AS unique_clients, count(*) AS total_downloads "
    "FROM parsed_log GROUP BY date, country"
)


def heavy_clients(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest clients of each date by download count, ties broken
    by ip_id; with their distinct packages and total bytes."""
    per_client = (
        records.filter(F.col("ip_id").isNotNull())
        .groupBy("date", "ip_id")
        .agg(
            F.count(F.lit(1)).alias("total_downloads"),
            F.count_distinct("package").alias("distinct_packages"),
            F.sum("size").alias("total_bytes"),
        )
    )
    ranked = top_k_per_group(per_client, ["date"], [F.desc("total_downloads"), F.asc("ip_id")], k)
    return ranked.select("date", "rank", "ip_id", "total_downloads", "distinct_packages", "total_bytes")


HEAVY_CLIENTS_SQL = _P + (
    ", per AS (SELECT date, ip_id, count(*) AS total_downloads, count(DISTINCT package) AS distinct_packages, "
    "CAST(sum(size) AS BIGINT) AS total_bytes FROM parsed_log WHERE ip_id IS NOT NULL GROUP BY 1, 2) "
    "SELECT date, CAST(rank AS INTEGER) AS rank, ip_id, total_downloads, distinct_packages, total_bytes "
    "FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY total_downloads DESC, ip_id) AS rank "
    "FROM per) WHERE rank <= 10"
)


def repeat_downloads(records: DataFrame) -> DataFrame:
    """(date, client, package, version) groups with two or more downloads."""
    return (
        records.filter(F.col("ip_id").isNotNull() & F.col("package").isNotNull())
        .groupBy("date", "ip_id", "package", "version")
        .agg(
            F.count(F.lit(1)).alias("downloads"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .filter(F.col("downloads") >= 2)
    )


REPEAT_DOWNLOADS_SQL = _P + (
    "SELECT date, ip_id, package, version, count(*) AS downloads, min(time) AS first_time, "
    "max(time) AS last_time FROM parsed_log WHERE ip_id IS NOT NULL AND package IS NOT NULL "
    "GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"
)


def package_country_reach(records: DataFrame) -> DataFrame:
    """Per package: distinct countries, distinct client-days, downloads."""
    return (
        records.filter(F.col("package").isNotNull())
        .groupBy("package")
        .agg(
            F.count_distinct("country").alias("countries"),
            F.count_distinct("date", "ip_id").alias("client_days"),
            F.count(F.lit(1)).alias("total_downloads"),
        )
    )


PACKAGE_COUNTRY_REACH_SQL = _P + (
    "SELECT package, count(DISTINCT country) AS countries, "
    "count(DISTINCT CASE WHEN ip_id IS NOT NULL THEN CAST(date AS VARCHAR) || '|' || ip_id END) AS client_days, "
    "count(*) AS total_downloads FROM parsed_log WHERE package IS NOT NULL GROUP BY package"
)


def package_first_seen(records: DataFrame) -> DataFrame:
    """First and last (date, time) each package version was downloaded.

    Dates are fixed-width ``yyyy-mm-dd`` text, so the smallest
    ``date + ' ' + time`` string is the smallest (date, time) pair. Rows are
    first counted per time, which a hash aggregate can do.
    """
    stamp = F.when(F.col("time").isNotNull(), F.concat(F.col("date").cast("string"), F.lit(" "), F.col("time")))
    return (
        records.filter(F.col("package").isNotNull())
        .groupBy("package", "version", "date", "time")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("package", "version")
        .agg(
            F.min(stamp).alias("first_seen"),
            F.max(stamp).alias("last_seen"),
            F.sum("n").alias("total_downloads"),
        )
    )


PACKAGE_FIRST_SEEN_SQL = _P + (
    "SELECT package, version, min(CAST(date AS VARCHAR) || ' ' || time) AS first_seen, "
    "max(CAST(date AS VARCHAR) || ' ' || time) AS last_seen, count(*) AS total_downloads "
    "FROM parsed_log WHERE package IS NOT NULL GROUP BY 1, 2"
)

NULLABLE_FIELDS = FIELDS[1:]


def null_field_counts(records: DataFrame) -> DataFrame:
    """Per parsed column other than date: how many records have it null."""
    agg = records.agg(
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in NULLABLE_FIELDS],
        F.count(F.lit(1)).alias("total_records"),
    )
    return agg.unpivot(["total_records"], list(NULLABLE_FIELDS), "column_name", "null_count").select(
        "column_name", "null_count", "total_records"
    )


NULL_FIELD_COUNTS_SQL = _P + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS total_records FROM parsed_log"
    for c in NULLABLE_FIELDS
)


def country_class_share(records: DataFrame) -> DataFrame:
    """Share of each size class within each country's downloads."""
    return share_within(size_class_summary(records), ["country"], "total_downloads")


COUNTRY_CLASS_SHARE_SQL = _P + (
    f", c AS (SELECT country, {_CLASS_SQL} AS download_type, count(*) AS total_downloads "
    "FROM parsed_log GROUP BY 1, 2) "
    "SELECT *, CAST(total_downloads AS DOUBLE) / sum(total_downloads) OVER (PARTITION BY country) AS share FROM c"
)


def version_adoption(records: DataFrame) -> DataFrame:
    """Daily share of downloads made from each R version."""
    return share_within(count_by(records, "date", "r_version"), ["date"], "total_downloads")


VERSION_ADOPTION_SQL = _P + (
    ", c AS (SELECT date, r_version, count(*) AS total_downloads FROM parsed_log GROUP BY 1, 2) "
    "SELECT *, CAST(total_downloads AS DOUBLE) / sum(total_downloads) OVER (PARTITION BY date) AS share FROM c"
)


def size_histogram(records: DataFrame) -> DataFrame:
    """Downloads and bytes per date and power-of-ten size bucket."""
    return (
        records.filter(F.col("size").isNotNull())
        .select("date", "size", size_bucket(F.col("size")).alias("bucket"))
        .groupBy("date", "bucket")
        .agg(F.count(F.lit(1)).alias("total_downloads"), F.sum("size").alias("total_bytes"))
    )


SIZE_HISTOGRAM_SQL = _P + (
    "SELECT date, CAST(CASE WHEN size < 1 THEN 0 ELSE length(CAST(size AS VARCHAR)) END AS INTEGER) AS bucket, "
    "count(*) AS total_downloads, CAST(sum(size) AS BIGINT) AS total_bytes FROM parsed_log "
    "WHERE size IS NOT NULL GROUP BY 1, 2"
)


def count_by_package(records: DataFrame) -> DataFrame:
    return count_by(records, "package")


COUNT_BY_PACKAGE_SQL = _P + "SELECT package, count(*) AS total_downloads FROM parsed_log GROUP BY package"


def top_packages(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most downloaded packages, ties by name in code-point order."""
    counts = count_by(records.filter(F.col("package").isNotNull()), "package")
    ranked = top_k(counts, [F.desc("total_downloads"), F.asc("package")], k)
    return ranked.select("rank", "package", "total_downloads")


TOP_PACKAGES_SQL = _P + (
    ", c AS (SELECT package, count(*) AS total_downloads FROM parsed_log WHERE package IS NOT NULL GROUP BY 1) "
    "SELECT CAST(rank AS INTEGER) AS rank, package, total_downloads FROM ("
    "SELECT *, row_number() OVER (ORDER BY total_downloads DESC, package) AS rank FROM c) WHERE rank <= 20"
)


def top_packages_per_country(records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most downloaded packages of each country."""
    counts = count_by(
        records.filter(F.col("country").isNotNull() & F.col("package").isNotNull()), "country", "package"
    )
    ranked = top_k_per_group(counts, ["country"], [F.desc("total_downloads"), F.asc("package")], k)
    return ranked.select("country", "rank", "package", "total_downloads")


TOP_PACKAGES_PER_COUNTRY_SQL = _P + (
    ", c AS (SELECT country, package, count(*) AS total_downloads FROM parsed_log "
    "WHERE country IS NOT NULL AND package IS NOT NULL GROUP BY 1, 2) "
    "SELECT country, CAST(rank AS INTEGER) AS rank, package, total_downloads FROM ("
    "SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_downloads DESC, package) AS rank FROM c) "
    "WHERE rank <= 3"
)


def size_stats_by_country(records: DataFrame) -> DataFrame:
    return size_stats(records, "country", total_bytes=True)


SIZE_STATS_BY_COUNTRY_SQL = _P + (
    "SELECT country, count(*) AS total_downloads, min(size) AS min_size, max(size) AS max_size, "
    "avg(size) AS avg_size, CAST(sum(size) AS BIGINT) AS total_bytes FROM parsed_log GROUP BY country"
)


def size_stats_by_package(records: DataFrame) -> DataFrame:
    return size_stats(records, "package", "version")


SIZE_STATS_BY_PACKAGE_SQL = _P + (
    "SELECT package, version, count(*) AS total_downloads, min(size) AS min_size, max(size) AS max_size, "
    "avg(size) AS avg_size FROM parsed_log GROUP BY 1, 2"
)


def country_daily_report(records: DataFrame) -> DataFrame:
    return size_stats(records, "date", "country")


COUNTRY_DAILY_REPORT_SQL = _P + (
    "SELECT date, country, count(*) AS total_downloads, min(size) AS min_size, max(size) AS max_size, "
    "avg(size) AS avg_size FROM parsed_log GROUP BY 1, 2"
)


def daily_class_counts(records: DataFrame) -> DataFrame:
    classed = records.select("date", size_class(F.col("size")).alias("download_type"))
    return count_by(classed, "date", "download_type")


DAILY_CLASS_COUNTS_SQL = _P + (
    f"SELECT date, {_CLASS_SQL} AS download_type, count(*) AS total_downloads FROM parsed_log GROUP BY 1, 2"
)


def platform_counts(records: DataFrame) -> DataFrame:
    return count_by(records, "r_version", "r_arch", "r_os")


PLATFORM_COUNTS_SQL = _P + (
    "SELECT r_version, r_arch, r_os, count(*) AS total_downloads FROM parsed_log GROUP BY 1, 2, 3"
)

VALID_CLOCK = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def hourly_counts(records: DataFrame) -> DataFrame:
    """Downloads and bytes per date and hour of day (valid HH:mm:ss only)."""
    return (
        records.filter(F.col("time").rlike(VALID_CLOCK))
        .select("date", F.substring("time", 1, 2).cast("int").alias("hour"), "size")
        .groupBy("date", "hour")
        .agg(F.count(F.lit(1)).alias("total_downloads"), F.sum("size").alias("total_bytes"))
    )


HOURLY_COUNTS_SQL = _P + (
    "SELECT date, CAST(substr(time, 1, 2) AS INTEGER) AS hour, count(*) AS total_downloads, "
    "CAST(sum(size) AS BIGINT) AS total_bytes FROM parsed_log "
    "WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') GROUP BY 1, 2"
)


def daily_bytes(records: DataFrame) -> DataFrame:
    return records.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_downloads"),
        F.sum("size").alias("total_bytes"),
        F.count(F.when(F.col("size").isNull(), F.lit(1))).alias("null_sizes"),
    )


DAILY_BYTES_SQL = _P + (
    "SELECT date, count(*) AS total_downloads, CAST(sum(size) AS BIGINT) AS total_bytes, "
    "count(*) FILTER (WHERE size IS NULL) AS null_sizes FROM parsed_log GROUP BY date"
)


def package_daily_counts(records: DataFrame) -> DataFrame:
    return (
        records.filter(F.col("package").isNotNull())
        .groupBy("date", "package")
        .agg(F.count(F.lit(1)).alias("total_downloads"), F.count_distinct("ip_id").alias("unique_clients"))
    )


PACKAGE_DAILY_COUNTS_SQL = _P + (
    "SELECT date, package, count(*) AS total_downloads, count(DISTINCT ip_id) AS unique_clients "
    "FROM parsed_log WHERE package IS NOT NULL GROUP BY 1, 2"
)


def last_value_lookup(records: DataFrame) -> DataFrame:
    """Per country, the ip_id of its record with the largest line_id."""
    return country_totals_with_last_client(records).select("country", "last_ip_id")


LAST_VALUE_LOOKUP_SQL = _P + (
    "SELECT country, arg_max(ip_id, line_id) AS last_ip_id FROM parsed_log GROUP BY country"
)


def country_totals_with_last_client(records: DataFrame) -> DataFrame:
    """Per country: downloads and the client number of its last line.

    The legacy job built a code → last-client map and joined the per-country
    counts to it. Both sides come from the same rows, so here one aggregate
    gives both, without a join and with exactly one row per country. Rows are
    first counted per client: these figures fit a hash aggregate, while text
    taken by the largest line would make Spark sort all rows.
    """
    return last_by_line(records, ["country"], "ip_id")


def last_by_line(rows: DataFrame, keys: list[str], client: str) -> DataFrame:
    """Per key, ``last_ip_id``, the client on the row with the largest
    ``line_id``, and ``total_downloads``."""
    clients = rows.groupBy(*keys, client).agg(F.max("line_id").alias("last"), F.count(F.lit(1)).alias("n"))
    return clients.groupBy(*keys).agg(F.max_by(client, "last").alias("last_ip_id"), F.sum("n").alias("total_downloads"))


COUNTRY_TOTALS_WITH_LAST_CLIENT_SQL = _P + (
    "SELECT country, arg_max(ip_id, line_id) AS last_ip_id, count(*) AS total_downloads "
    "FROM parsed_log GROUP BY country"
)


def duplicate_records(records: DataFrame) -> DataFrame:
    """Records occurring more than once (all ten fields equal, nulls equal)."""
    return (
        records.groupBy(*FIELDS)
        .agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("first_line_id", "date", "time", "size", "package", "country", "ip_id", "copies")
    )


DUPLICATE_RECORDS_SQL = _P + (
    "SELECT min(line_id) AS first_line_id, date, time, size, package, country, ip_id, count(*) AS copies "
    f"FROM parsed_log GROUP BY {', '.join(FIELDS)} HAVING count(*) >= 2"
)


def late_lines(records: DataFrame) -> DataFrame:
    """Records whose date is before the date in their log file's path.

    ``records`` must carry ``log_file``.
    """
    fd = path_date(F.col("log_file"))
    return (
        records.select("line_id", "log_file", "date", fd.alias("file_date"))
        .filter(F.col("date") < F.col("file_date"))
        .withColumn("days_late", F.datediff("file_date", "date"))
    )


LATE_LINES_SQL = _P + (
    ", f AS (SELECT line_id, log_file, date, "
    "try_cast(regexp_extract(log_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS file_date "
    "FROM parsed_log) SELECT line_id, log_file, date, file_date, "
    "CAST(date_diff('day', date, file_date) AS INTEGER) AS days_late FROM f WHERE date < file_date"
)


def preview(records: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` records in log order."""
    return records.orderBy("line_id").limit(n)


PREVIEW_SQL = _P + f"SELECT {', '.join(RECORD_COLUMNS)} FROM parsed_log ORDER BY line_id LIMIT 20"


def earliest_n(records: DataFrame, k: int = 50) -> DataFrame:
    """The first ``k`` records in date order, ties by log order."""
    return records.orderBy("date", "line_id").limit(k)


EARLIEST_N_SQL = _P + f"SELECT {', '.join(RECORD_COLUMNS)} FROM parsed_log ORDER BY date, line_id LIMIT 50"


def sorted_by_date(records: DataFrame) -> DataFrame:
    """All records sorted by date, ties by log order.

    The log-order tie-breaker also lets the range partitioner split one busy
    date over many tasks instead of sorting a whole day in one.
    """
    return sort_for_output(records, "date", "line_id")


DAILY_SORTED_COPY_SQL = _P + f"SELECT {', '.join(RECORD_COLUMNS)} FROM parsed_log ORDER BY date, line_id"


def file_ingest_audit(classified: DataFrame) -> DataFrame:
    """Per log file: header, blank, malformed and valid line counts.

    ``classified`` is every log line with its ``kind``, as returned by
    ``loglens.operators.parsing.classify_lines``.
    """
    kind = F.col("kind")
    return classified.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count(F.when(kind == KIND_HEADER, 1)).alias("header_lines"),
        F.count(F.when(kind == KIND_BLANK, 1)).alias("blank_lines"),
        F.count(F.when(kind == KIND_MALFORMED, 1)).alias("malformed_lines"),
        F.count(F.when(kind == KIND_VALID, 1)).alias("valid_lines"),
        F.min("landed_at").alias("first_landed_at"),
    )


FILE_INGEST_AUDIT_SQL = _P + (
    ", k AS (SELECT l.log_file, l.landed_at, CASE WHEN contains(l.line, '" + HEADER_LINE + "') THEN 'header' "
    "WHEN l.line = '' THEN 'blank' WHEN p.line_id IS NOT NULL THEN 'valid' ELSE 'malformed' END AS kind "
    "FROM _lines l LEFT JOIN parsed_log p ON l.line_id = p.line_id) "
    "SELECT log_file, count(*) AS total_lines, count(*) FILTER (WHERE kind = 'header') AS header_lines, "
    "count(*) FILTER (WHERE kind = 'blank') AS blank_lines, count(*) FILTER (WHERE kind = 'malformed') AS malformed_lines, "
    "count(*) FILTER (WHERE kind = 'valid') AS valid_lines, min(landed_at) AS first_landed_at FROM k GROUP BY log_file"
)


def count_by_country(records: DataFrame) -> DataFrame:
    """Downloads per country (null country its own row)."""
    return count_by(records, "country")


COUNT_BY_COUNTRY_SQL = _P + "SELECT country, count(*) AS total_downloads FROM parsed_log GROUP BY country"


def count_by_date(records: DataFrame) -> DataFrame:
    """Downloads per record date."""
    return count_by(records, "date")


COUNT_BY_DATE_SQL = _P + "SELECT date, count(*) AS total_downloads FROM parsed_log GROUP BY date"


def min_size_by_date(records: DataFrame) -> DataFrame:
    """Smallest non-null size per record date."""
    return records.groupBy("date").agg(F.min("size").alias("min_size"))


MIN_SIZE_BY_DATE_SQL = _P + "SELECT date, min(size) AS min_size FROM parsed_log GROUP BY date"


def max_size_by_date(records: DataFrame) -> DataFrame:
    """Largest non-null size per record date."""
    return records.groupBy("date").agg(F.max("size").alias("max_size"))


MAX_SIZE_BY_DATE_SQL = _P + "SELECT date, max(size) AS max_size FROM parsed_log GROUP BY date"


def avg_size_by_date(records: DataFrame) -> DataFrame:
    """Unrounded mean of the non-null sizes per record date."""
    return records.groupBy("date").agg(F.avg("size").alias("avg_size"))


AVG_SIZE_BY_DATE_SQL = _P + "SELECT date, avg(size) AS avg_size FROM parsed_log GROUP BY date"

COUNT_BY_COUNTRY_CLASS_SQL = SIZE_CLASS_SUMMARY_SQL


def late_lines_by_file(records: DataFrame) -> DataFrame:
    """Per log file: records, how many are dated before the file's date, their
    share and the largest delay in days, to watch mirror lag.

    ``records`` must carry ``log_file``.
    """
    fd = path_date(F.col("log_file"))
    days = F.datediff(fd, F.col("date"))
    late = fd.isNotNull() & (F.col("date") < fd)
    return records.groupBy("log_file").agg(
        F.first(fd).alias("file_date"),
        F.count(F.lit(1)).alias("total_records"),
        F.count(F.when(late, 1)).alias("late_records"),
        (F.count(F.when(late, 1)) / F.count(F.lit(1))).alias("late_share"),
        F.max(F.when(late, days)).alias("max_days_late"),
    )


LATE_LINES_BY_FILE_SQL = _P + (
    ", f AS (SELECT log_file, date, "
    "try_cast(regexp_extract(log_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS file_date "
    "FROM parsed_log) SELECT log_file, any_value(file_date) AS file_date, count(*) AS total_records, "
    "count(*) FILTER (WHERE date < file_date) AS late_records, "
    "CAST(count(*) FILTER (WHERE date < file_date) AS DOUBLE) / count(*) AS late_share, "
    "CAST(max(CASE WHEN date < file_date THEN date_diff('day', date, file_date) END) AS INTEGER) AS max_days_late "
    "FROM f GROUP BY log_file"
)


def mirror_of(log_file: Column) -> Column:
    """The mirror a log file came from: the first segment of its path."""
    return F.regexp_extract(log_file, "^([^/]+)/", 1)


def mirror_daily_counts(records: DataFrame) -> DataFrame:
    """Downloads, bytes and distinct clients per mirror and record date.

    ``records`` must carry ``log_file``.
    """
    return (
        records.select(mirror_of(F.col("log_file")).alias("mirror"), "date", "size", "ip_id")
        .groupBy("mirror", "date")
        .agg(
            F.count(F.lit(1)).alias("total_downloads"),
            F.sum("size").alias("total_bytes"),
            F.count_distinct("ip_id").alias("unique_clients"),
        )
    )


MIRROR_DAILY_COUNTS_SQL = _P + (
    "SELECT regexp_extract(log_file, '^([^/]+)/', 1) AS mirror, date, count(*) AS total_downloads, "
    "CAST(sum(size) AS BIGINT) AS total_bytes, count(DISTINCT ip_id) AS unique_clients FROM parsed_log GROUP BY 1, 2"
)
