"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
input tables (``log_lines``, ``staging_lines``, ``country_names`` as
``<base>/<name>.parquet``) and returns the job's result as a DataFrame.

Jobs that write outputs (text reports, JSON staging, Parquet tables) write
them under the session's work folder (``loglens.session.work_dir``) and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loglens.operators.aggregates import deal_out
from loglens.operators.joins import clean_lookup
from loglens.operators.parsing import classify_lines, parsed_records, raw_split, raw_typed
from loglens.operators.staging import staged_records, staging_quarantine as _staging_quarantine
from loglens.plans import approx as A
from loglens.plans import clustered as C
from loglens.plans import deliveries as D
from loglens.plans import incremental as I
from loglens.plans import packages as K
from loglens.plans import pipelines as P
from loglens.plans import reports as R
from loglens.plans import staging_reports as S
from loglens.plans import usage as U
from loglens.schema import (
    RAW_FIELDS,
    RECORD_COLUMNS,
)
from loglens.session import new_database, new_path
from loglens.sources import sinks, tables
from loglens.streaming import streams as ST


def records(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The parsed download records of ``<base>/log_lines.parquet``."""
    return parsed_records(tables.log_lines(spark, base), extra=extra)


def daily_unique_clients(spark: SparkSession, base: str) -> DataFrame:
    """Distinct clients (an ip_id within one date) and downloads per date."""
    return R.daily_unique_clients(records(spark, base))


def country_daily_clients(spark: SparkSession, base: str) -> DataFrame:
    """Distinct clients and downloads per (date, country)."""
    return R.country_daily_clients(records(spark, base))


def heavy_clients(spark: SparkSession, base: str) -> DataFrame:
    """The ten busiest clients of each date, to spot mirrors and crawlers."""
    return R.heavy_clients(records(spark, base))


def repeat_downloads(spark: SparkSession, base: str) -> DataFrame:
    """Clients that fetched the same package version more than once on a date."""
    return R.repeat_downloads(records(spark, base))


def package_country_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per package: distinct countries, distinct client-days and downloads."""
    return R.package_country_reach(records(spark, base))


def package_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """First and last download time of each package version."""
    return R.package_first_seen(records(spark, base))


def null_field_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many parsed records have each field missing."""
    return R.null_field_counts(records(spark, base))


def country_class_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of each size class within each country's downloads."""
    return R.country_class_share(records(spark, base))


def version_adoption(spark: SparkSession, base: str) -> DataFrame:
    """Daily share of downloads made from each R version."""
    return R.version_adoption(records(spark, base))


def size_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Downloads and bytes per date in powers-of-ten size buckets."""
    return R.size_histogram(records(spark, base))


def count_by_package(spark: SparkSession, base: str) -> DataFrame:
    """Downloads per package over the whole log."""
    return R.count_by_package(records(spark, base))


def top_packages(spark: SparkSession, base: str) -> DataFrame:
    """The 20 most downloaded packages."""
    return R.top_packages(records(spark, base))


def top_packages_per_country(spark: SparkSession, base: str) -> DataFrame:
    """The three most downloaded packages of each country."""
    return R.top_packages_per_country(records(spark, base))


def size_stats_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Count and min / max / mean / total size per country."""
    return R.size_stats_by_country(records(spark, base))


def size_stats_by_package(spark: SparkSession, base: str) -> DataFrame:
    """Count and min / max / mean size per package version."""
    return R.size_stats_by_package(records(spark, base))


def country_daily_report(spark: SparkSession, base: str) -> DataFrame:
    """The daily report split by country."""
    return R.country_daily_report(records(spark, base))


def daily_class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Downloads per date and size class (legacy strict rule)."""
    return R.daily_class_counts(records(spark, base))


def platform_counts(spark: SparkSession, base: str) -> DataFrame:
    """Downloads per R version, architecture and operating system."""
    return R.platform_counts(records(spark, base))


def hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Downloads and bytes per date and hour of day."""
    return R.hourly_counts(records(spark, base))


def daily_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Bytes served and downloads per date, with the count of unknown sizes."""
    return R.daily_bytes(records(spark, base))


def package_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Downloads and distinct clients per package per date."""
    return R.package_daily_counts(records(spark, base))


def last_value_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Per country, the client number on its last line in log order."""
    return R.last_value_lookup(records(spark, base))


def country_totals_with_last_client(spark: SparkSession, base: str) -> DataFrame:
    """Per country, downloads and the client number of its last line."""
    return R.country_totals_with_last_client(records(spark, base))


def duplicate_records(spark: SparkSession, base: str) -> DataFrame:
    """Records occurring more than once, with their copy count."""
    return R.duplicate_records(parsed_records(deal_out(tables.log_lines(spark, base).select("line_id", "value"))))


def late_lines(spark: SparkSession, base: str) -> DataFrame:
    """Records logged in a file dated after the download, with days late."""
    return R.late_lines(records(spark, base, extra=("log_file",)))


def preview(spark: SparkSession, base: str) -> DataFrame:
    """The first 20 records in log order."""
    return R.preview(records(spark, base))


def earliest_n(spark: SparkSession, base: str) -> DataFrame:
    """The first 50 records in date order."""
    return R.earliest_n(records(spark, base))


def size_class_contiguous(spark: SparkSession, base: str) -> DataFrame:
    """Size-class counts per country with half-open class bounds."""
    return R.size_class_summary(records(spark, base), contiguous=True)


def log_validation(spark: SparkSession, base: str) -> DataFrame:
    """The valid, typed download records of the log; malformed lines are
    written aside with their reason in the same pass."""
    return P.validate_log(tables.log_lines(spark, base), new_path(spark, "log_validation")).result


def raw_field_split(spark: SparkSession, base: str) -> DataFrame:
    """Every data line split on every comma into ten text fields (raw dialect)."""
    return raw_split(tables.log_lines(spark, base)).select("line_id", *RAW_FIELDS)


def file_ingest_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per log file: header, blank, malformed and valid line counts."""
    return R.file_ingest_audit(classify_lines(tables.log_lines(spark, base), keep=("log_file", "landed_at")))


def country_lookup_check(spark: SparkSession, base: str) -> DataFrame:
    """Per code of the name table: rows, distinct names, chosen name, conflict."""
    return clean_lookup(tables.country_names(spark, base), "country_code", "country_name")


def lookup_misses(spark: SparkSession, base: str) -> DataFrame:
    """Log countries that the name table cannot name, with their downloads."""
    return P.lookup_misses(records(spark, base), tables.country_names(spark, base))


def country_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-country totals and last client as text lines (raw dialect)."""
    out = new_path(spark, "country_report")
    return P.country_report(tables.log_lines(spark, base), out).result


def country_name_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-country totals joined to the name table, as text lines."""
    out = new_path(spark, "country_name_report")
    return P.country_name_report(records(spark, base), tables.country_names(spark, base), out).result


def size_class_summary(spark: SparkSession, base: str) -> DataFrame:
    """Size-class counts per country, saved as a managed Parquet table."""
    table = f"{new_database(spark, 'loglens')}.size_class_summary"
    return P.size_class_summary(records(spark, base), table).result


def size_class_summary_raw(spark: SparkSession, base: str) -> DataFrame:
    """The size-class summary of the raw dialect, saved as a table."""
    table = f"{new_database(spark, 'loglens')}.size_class_summary_raw"
    return P.size_class_summary_raw(tables.log_lines(spark, base), table).result


def daily_report(spark: SparkSession, base: str) -> DataFrame:
    """Stage as JSON, then count / min / max / mean size per date as JSON outputs."""
    out = new_path(spark, "daily_report")
    return P.daily_report(records(spark, base), out).result


def daily_sorted_copy(spark: SparkSession, base: str) -> DataFrame:
    """All records written as JSON in date order, read back in that order."""
    return P.sorted_copy(records(spark, base), new_path(spark, "sorted_copy")).result.orderBy("date", "line_id")


_COUNT_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("total_downloads", T.LongType())]
)


def daily_report_rerun(spark: SparkSession, base: str) -> DataFrame:
    """Two append-mode runs of the daily report; the count output after both."""
    out = new_path(spark, "daily_report_rerun")
    recs = records(spark, base)
    P.daily_report(recs, out, mode="append")
    done = P.daily_report(recs, out, mode="append")
    return sinks.read_json(spark, done.paths["count"], _COUNT_SCHEMA)


def daily_report_raw(spark: SparkSession, base: str) -> DataFrame:
    """The daily report of the raw dialect (quoted dates, 32-bit sizes)."""
    out = new_path(spark, "daily_report_raw")
    return P.daily_report_raw(tables.log_lines(spark, base), out).result


def log_staging(spark: SparkSession, base: str) -> DataFrame:
    """Raw typed records appended to a JSON staging folder, read back."""
    return P.log_staging(tables.log_lines(spark, base), new_path(spark, "log_staging")).result


def log_table_load(spark: SparkSession, base: str) -> DataFrame:
    """The parsed log as a managed Parquet table, with views of its records and
    of its malformed lines; the records read back."""
    return P.load_log_table(tables.log_lines(spark, base), f"{new_database(spark, 'loglens')}.downloads").result


def log_partitioned_export(spark: SparkSession, base: str) -> DataFrame:
    """Parsed records written as Parquet folders per date, read back."""
    out = new_path(spark, "log_export")
    return P.export_partitioned(records(spark, base), out).result


def sql_over_log(spark: SparkSession, base: str) -> DataFrame:
    """The parsed log registered as the SQL view ``downloads``, selected whole."""
    view = P.register_view(records(spark, base), "downloads")
    return spark.sql(f"SELECT * FROM {view}")


def staged(spark: SparkSession, base: str) -> DataFrame:
    """Readable records of ``<base>/staging_lines.parquet``."""
    return staged_records(tables.staging_lines(spark, base))


def staged_daily_report(spark: SparkSession, base: str) -> DataFrame:
    """Per staged date text: counts (rerun copies included) and size stats;
    unreadable values are set aside in a quarantine folder."""
    return S.staged_daily_report(S.split_staging(tables.staging_lines(spark, base), new_path(spark, "staging_split")))


def staged_daily_report_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Per staged date text, with rerun copies counted once; unreadable
    values are set aside in a quarantine folder."""
    read = S.split_staging(tables.staging_lines(spark, base), new_path(spark, "staging_split"))
    return S.staged_daily_report_distinct(deal_out(read.select("rec_id", *RAW_FIELDS)))


def staging_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The staging folder compacted to one copy per record."""
    out = new_path(spark, "staging_dedup")
    return S.compact_staging(staged_records(deal_out(tables.staging_lines(spark, base).select("rec_id", "value"))), out)


def staging_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Staging values that are not JSON objects or carry a bad size."""
    return _staging_quarantine(tables.staging_lines(spark, base))


def staged_to_typed(spark: SparkSession, base: str) -> DataFrame:
    """Staging records converted to the typed record schema."""
    return S.staged_to_typed(staged(spark, base))


def size_class_summary_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the log into the size-class summary one landing batch at a time."""
    merged = I.size_class_merge(spark, new_database(spark, "loglens"), new_path(spark, "merge"))
    merged.run(tables.log_lines(spark, base))
    return merged.current()


def daily_report_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the log into the per-date report one landing batch at a time."""
    merged = I.daily_merge(spark, new_database(spark, "loglens"), new_path(spark, "merge"))
    merged.run(tables.log_lines(spark, base))
    return merged.current()


def log_table_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the log into the download table file batch by file batch."""
    load = I.IncrementalLoad(spark, new_database(spark, "loglens"), "downloads", new_path(spark, "load"))
    load.run(tables.log_lines(spark, base))
    return load.current()


def _stream(spark: SparkSession, base: str) -> DataFrame:
    """The ``log_lines`` table of ``base`` read as a stream: the table's
    folder of Parquet files, or its single Parquet file."""
    path = tables.table_path(base, "log_lines")
    if sinks.is_dir(spark, path):
        return ST.line_stream(spark, path)
    return ST.line_stream(spark, base, glob=path.rsplit("/", 1)[-1])


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def streaming_country_counts(spark: SparkSession, base: str) -> DataFrame:
    """Downloads per country, kept by a streaming query that also writes the
    malformed lines aside."""
    return ST.country_counts(_stream(spark, base), *_stream_dirs(spark, "stream_country_counts"))


def streaming_daily_report(spark: SparkSession, base: str) -> DataFrame:
    """The daily report kept by a streaming query, late rows included."""
    return ST.daily_report(_stream(spark, base), *_stream_dirs(spark, "stream_daily_report"))


def streaming_size_class_summary(spark: SparkSession, base: str) -> DataFrame:
    """Size-class counts per country kept by a streaming query."""
    return ST.size_class_counts(_stream(spark, base), *_stream_dirs(spark, "stream_size_class"))


def streaming_log_staging(spark: SparkSession, base: str) -> DataFrame:
    """Records staged as JSON by a streaming query, exactly once."""
    return ST.stage_stream(_stream(spark, base), *_stream_dirs(spark, "stream_staging"))


def streaming_distinct_downloads(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records with their earliest line, from a stream."""
    return ST.distinct_downloads(_stream(spark, base), *_stream_dirs(spark, "stream_distinct"))


def streaming_hourly_windows(spark: SparkSession, base: str) -> DataFrame:
    """Event-time hourly counts closed after a lateness allowance."""
    return ST.hourly_windows(_stream(spark, base), *_stream_dirs(spark, "stream_hourly"))


def approx_daily_unique_clients(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct clients per date (HLL sketch)."""
    return A.approx_daily_unique_clients(records(spark, base))


def approx_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50 / p90 / p99 size per date."""
    return A.approx_size_quantiles(records(spark, base))


def approx_top_packages(spark: SparkSession, base: str) -> DataFrame:
    """Packages with at least 1% of the downloads, with counts."""
    return A.approx_top_packages(records(spark, base))


def approx_package_reach(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct client-days per package (HLL sketch)."""
    return A.approx_package_reach(records(spark, base))


def count_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Downloads per country."""
    return R.count_by_country(records(spark, base))


def count_by_country_class(spark: SparkSession, base: str) -> DataFrame:
    """Downloads per country and size class, without saving a table."""
    return R.size_class_summary(records(spark, base))


def count_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Downloads per record date."""
    return R.count_by_date(records(spark, base))


def min_size_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Smallest size per record date."""
    return R.min_size_by_date(records(spark, base))


def max_size_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Largest size per record date."""
    return R.max_size_by_date(records(spark, base))


def avg_size_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Mean size per record date."""
    return R.avg_size_by_date(records(spark, base))


def late_lines_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per log file: share of records dated before the file and the largest delay."""
    return R.late_lines_by_file(records(spark, base, extra=("log_file",)))


def mirror_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Downloads, bytes and distinct clients per mirror and date."""
    return R.mirror_daily_counts(records(spark, base, extra=("log_file",)))


def client_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Bursts of downloads per date and client, to tell installs by hand from scripts."""
    return U.client_sessions(records(spark, base), new_path(spark, "client_sessions"))


def version_upgrade_lag(spark: SparkSession, base: str) -> DataFrame:
    """Days from a version's first download until most downloads were of it."""
    return U.version_upgrade_lag(records(spark, base))


def trending_packages(spark: SparkSession, base: str) -> DataFrame:
    """For each date, the ten packages that grew most over the week before."""
    return U.trending_packages(records(spark, base), new_path(spark, "trending_packages"))


def package_associations(spark: SparkSession, base: str) -> DataFrame:
    """Packages that the same clients fetch on the same day."""
    return U.package_associations(records(spark, base), new_path(spark, "package_associations"))


def staging_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per date, what the staging folder lacks of the log or holds too often."""
    logged = raw_typed(raw_split(deal_out(tables.log_lines(spark, base).select("line_id", "value")))).filter("size_ok")
    values = deal_out(tables.staging_lines(spark, base).select("rec_id", "value"))
    return U.staging_reconciliation(logged, staged_records(values))


def outdated_downloads(spark: SparkSession, base: str) -> DataFrame:
    """Downloads of a package version when a newer one was already out."""
    return K.outdated_downloads(records(spark, base), new_path(spark, "outdated_downloads"))


def lookalike_packages(spark: SparkSession, base: str) -> DataFrame:
    """Rarely fetched names one edit away from a popular one."""
    return K.lookalike_packages(records(spark, base), new_path(spark, "lookalike_packages"))


def download_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Dates when a package's share of downloads moved to a new level for good."""
    return K.download_shifts(records(spark, base), new_path(spark, "download_shifts"))


def redelivered_records(spark: SparkSession, base: str) -> DataFrame:
    """Records of the latest files that earlier files already delivered."""
    return D.redelivered_records(tables.log_lines(spark, base), new_path(spark, "redelivered_records"))


def daily_report_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How each date's report changed as later files landed."""
    return D.daily_report_revisions(records(spark, base, extra=("landed_at",)))


def package_rank(spark: SparkSession, base: str) -> DataFrame:
    """Packages by how central they are to what clients fetch next."""
    return K.package_rank(records(spark, base), new_path(spark, "package_rank"))


def install_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Packages that many clients fetch in the same order."""
    return K.install_sequences(records(spark, base), new_path(spark, "install_sequences"))


def clustered_export(spark: SparkSession, base: str) -> DataFrame:
    """Parsed records written so that filters by date, package or country skip most files."""
    return C.export_clustered(records(spark, base), new_path(spark, "clustered_export"), new_path(spark, "clustered_scratch"))


def reach_cube(spark: SparkSession, base: str) -> DataFrame:
    """Estimated client-days per week, country and package, from stored sketches."""
    return A.reach_cube(A.store_reach(records(spark, base), new_path(spark, "reach")))
