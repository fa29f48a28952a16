"""Incremental loads and merges as log files land.

Log files arrive over time; each distinct ``landed_at`` is one batch. Rather
than rebuilding a report from the whole log, these jobs fold each new batch
into managed Parquet tables and record which files they took, so a restarted
run picks up exactly where the last committed batch ended.

Tables kept per job, in a catalog database:

* ``<name>`` — a view of the current report, committed batches only.
* ``<name>_versions`` — the report after each committed batch, partitioned by
  ``version``. A batch writes its partition with dynamic partition overwrite,
  so retrying a batch replaces its own partition and nothing else.
* ``<name>_ledger`` — one row per merged file with its ``version``. A batch
  is committed once its ledger rows are written; the current report is the
  partition of the highest committed version.

A stop between the two writes leaves an uncommitted partition that the next
run overwrites; a file in the ledger is never merged again, so re-merging a
batch changes nothing.

The merges themselves are tiny: the batch is aggregated first (a partial
aggregate over the batch's lines only) and combined with the previous
version by a union and a re-aggregation keyed on the report's keys (null
keys included), never by rescanning earlier files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.classify import size_class
from loglens.operators.parsing import PARSED_LOG_SQL_PREFIX, QUARANTINE_COLUMNS, parsed_records, split_lines
from loglens.schema import KIND_MALFORMED, KIND_VALID, RECORD_COLUMNS
from loglens.session import materialize

_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("version", T.IntegerType()),
    ]
)


@dataclass
class Ledger:
    """Which files a job has taken, and in which committed version."""

    spark: SparkSession
    table: str

    def ensure(self) -> None:
        if not self.spark.catalog.tableExists(self.table):
            empty = self.spark.createDataFrame([], _LEDGER_SCHEMA)
            empty.write.format("parquet").saveAsTable(self.table)

    def files(self) -> DataFrame:
        return self.spark.table(self.table)

    def committed_version(self) -> int:
        v = self.files().agg(F.max("version")).first()[0]
        return int(v) if v is not None else 0

    def record(self, files: DataFrame, version: int) -> None:
        rows = files.select("log_file", "landed_at", F.lit(version).cast("int").alias("version"))
        rows.write.insertInto(self.table)


def _pending(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Lines of files not yet in the ledger.

    A file without a landing time counts as the oldest.
    """
    landed = F.coalesce("landed_at", F.lit("1970-01-01").cast("timestamp_ntz"))
    return lines.withColumn("landed_at", landed).join(ledger.files().select("log_file"), "log_file", "left_anti")


def _between(first: str, last: str):
    """Rows landed from ``first`` to ``last`` inclusive."""
    ts = F.col("landed_at")
    return (ts >= F.lit(first).cast("timestamp_ntz")) & (ts <= F.lit(last).cast("timestamp_ntz"))


def _commit_groups(files: DataFrame, max_batches: int | None, commit_every: int | None) -> list[tuple[str, str, int]]:
    """First and last landing time and number of batches of each group that is
    committed together, oldest first: one group of all pending batches by
    default, else groups of ``commit_every``."""
    if max_batches is None and commit_every is None:
        ends = files.agg(F.min("landed_at").cast("string"), F.max("landed_at").cast("string"), F.count_distinct("landed_at"))
        first, last, n = ends.first()
        return [(first, last, n)] if n else []
    pending = files.select("landed_at").distinct().orderBy("landed_at")
    if max_batches is not None:
        pending = pending.limit(max_batches)
    stamps = [r[0] for r in pending.select(F.col("landed_at").cast("string")).collect()]
    step = commit_every or max(1, len(stamps))
    groups = [stamps[i : i + step] for i in range(0, len(stamps), step)]
    return [(g[0], g[-1], len(g)) for g in groups]


def _publish(view: str, columns: str, storage: str, committed: str, ledger: Ledger) -> None:
    """A view of the rows whose batch is committed, for all who read the table."""
    latest = f"(SELECT coalesce(max(version), 0) FROM {ledger.table})"
    ledger.spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS SELECT {columns} FROM {storage} WHERE {committed} {latest}")


def _insert_partition(df: DataFrame, table: str, column: str, value: int) -> None:
    """Replace one partition of a managed table with ``df`` (all other
    partitions untouched), by a static-partition INSERT OVERWRITE."""
    view = f"_loglens_insert_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    try:
        df.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = {int(value)}) SELECT {cols} FROM {view}")
    finally:
        df.sparkSession.catalog.dropTempView(view)


@dataclass
class MergedReport:
    """A report kept current by merging batches of new files into it.

    ``delta`` aggregates parsed records into partial state, grouped by the
    extra keys it is given and the report's keys; ``combine`` re-aggregates a
    union of partial states (previous version plus batch) into one row per
    key; ``published`` has the report's columns, as SQL over the state. The
    view ``<database>.<name>`` shows the report as of the last committed batch.
    """

    spark: SparkSession
    database: str
    name: str
    keys: Sequence[str]
    state_schema: T.StructType
    delta: Callable[[DataFrame, Sequence[str]], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    published: str
    work_root: str

    @property
    def versions_table(self) -> str:
        return f"{self.database}.{self.name}_versions"

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.spark, f"{self.database}.{self.name}_ledger")

    @property
    def state_columns(self) -> list[str]:
        return [f.name for f in self.state_schema.fields]

    def ensure(self) -> None:
        self.ledger.ensure()
        if not self.spark.catalog.tableExists(self.versions_table):
            schema = T.StructType(list(self.state_schema.fields) + [T.StructField("version", T.IntegerType())])
            empty = self.spark.createDataFrame([], schema)
            empty.write.format("parquet").partitionBy("version").saveAsTable(self.versions_table)
        _publish(f"{self.database}.{self.name}", self.published, self.versions_table, "version =", self.ledger)

    def state(self, version: int | None = None) -> DataFrame:
        v = self.ledger.committed_version() if version is None else version
        return self.spark.table(self.versions_table).filter(F.col("version") == v).select(*self.state_columns)

    def current(self) -> DataFrame:
        """The published report as of the last committed batch."""
        return self.spark.table(f"{self.database}.{self.name}")

    def run(self, lines: DataFrame, max_batches: int | None = None, commit_every: int | None = None) -> int:
        """Merge pending batches oldest first; returns how many were merged.

        One pass over the pending lines computes every pending batch's
        partial aggregate. Batches are then committed ``commit_every`` at a
        time (each commit one new version); by default a catch-up run commits
        all pending batches at once. ``max_batches`` stops early, as a
        stopped run would.
        """
        self.ensure()
        ledger = self.ledger
        pending = _pending(lines, ledger)
        files = materialize(pending.select("log_file", "landed_at").distinct(), self._scratch("files"))
        records = parsed_records(pending, extra=("landed_at",))
        deltas = materialize(self.delta(records, ("landed_at",)), self._scratch("deltas"))
        version = ledger.committed_version()
        state = self.state(version)
        done = 0
        for first, last, batches in _commit_groups(files, max_batches, commit_every):
            window = _between(first, last)
            batch = deltas.filter(window).select(*self.state_columns)
            merged = self.combine(state.unionByName(batch)).select(*self.state_columns)
            merged = materialize(merged, self._scratch("state"))
            _insert_partition(merged, self.versions_table, "version", version + 1)
            ledger.record(files.filter(window), version + 1)
            version += 1
            state = merged
            done += batches
        return done

    def _scratch(self, what: str) -> str:
        return f"{self.work_root}/{self.name}/_work/{what}-{uuid.uuid4().hex[:12]}"


_CLASS_STATE = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("download_type", T.StringType()),
        T.StructField("total_downloads", T.LongType()),
    ]
)


def size_class_merge(spark: SparkSession, database: str, work_root: str, name: str = "size_class_summary") -> MergedReport:
    """Counts per (country, size class), legacy strict class rule."""

    def delta(records: DataFrame, by: Sequence[str]) -> DataFrame:
        classed = records.select(*by, "country", size_class(F.col("size")).alias("download_type"))
        return classed.groupBy(*by, "country", "download_type").agg(F.count(F.lit(1)).alias("total_downloads"))

    def combine(states: DataFrame) -> DataFrame:
        return states.groupBy("country", "download_type").agg(F.sum("total_downloads").alias("total_downloads"))

    return MergedReport(
        spark, database, name, ("country", "download_type"), _CLASS_STATE, delta, combine, "* EXCEPT (version)", work_root
    )


_DAILY_STATE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("total_downloads", T.LongType()),
        T.StructField("min_size", T.LongType()),
        T.StructField("max_size", T.LongType()),
        T.StructField("sum_size", T.DecimalType(38, 0)),
        T.StructField("n_sizes", T.LongType()),
    ]
)


def daily_merge(spark: SparkSession, database: str, work_root: str, name: str = "daily_report") -> MergedReport:
    """Per record date: count, min, max and exact mean of non-null sizes.

    State keeps the exact sum and count of sizes so the mean stays exact
    however many batches update a date, including late rows for old dates.
    """

    def delta(records: DataFrame, by: Sequence[str]) -> DataFrame:
        return records.groupBy(*by, "date").agg(
            F.count(F.lit(1)).alias("total_downloads"),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
            F.sum(F.col("size").cast("decimal(38,0)")).alias("sum_size"),
            F.count("size").alias("n_sizes"),
        )

    def combine(states: DataFrame) -> DataFrame:
        return states.groupBy("date").agg(
            F.sum("total_downloads").alias("total_downloads"),
            F.min("min_size").alias("min_size"),
            F.max("max_size").alias("max_size"),
            F.sum("sum_size").cast("decimal(38,0)").alias("sum_size"),
            F.sum("n_sizes").alias("n_sizes"),
        )

    published = "date, total_downloads, min_size, max_size, CAST(sum_size AS DOUBLE) / nullif(n_sizes, 0) AS avg_size"
    return MergedReport(spark, database, name, ("date",), _DAILY_STATE, delta, combine, published, work_root)


@dataclass
class IncrementalLoad:
    """Append whole log files to a managed table of parsed records.

    Records and malformed lines go to ``<name>_batches`` in one pass, partitioned
    by ``batch``; a batch's partition is replaced as a whole and committed by its
    ledger rows. The views ``<name>`` (records) and ``<name>_quarantine`` (malformed
    lines) show committed batches only, so a file is never visible half loaded.
    """

    spark: SparkSession
    database: str
    name: str
    work_root: str

    @property
    def table(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"{self.database}.{self.name}_quarantine"

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.spark, f"{self.database}.{self.name}_ledger")

    def ensure(self, lines: DataFrame) -> None:
        self.ledger.ensure()
        storage = f"{self.table}_batches"
        if not self.spark.catalog.tableExists(storage):
            empty = self._lines(lines.limit(0)).withColumn("batch", F.lit(0).cast("int"))
            empty.write.format("parquet").partitionBy("batch").saveAsTable(storage)
        _publish(self.table, ", ".join(("log_file", *RECORD_COLUMNS)), storage, f"kind = '{KIND_VALID}' AND batch <=", self.ledger)
        _publish(self.quarantine_table, ", ".join(QUARANTINE_COLUMNS), storage, f"kind = '{KIND_MALFORMED}' AND batch <=", self.ledger)

    @staticmethod
    def _lines(lines: DataFrame) -> DataFrame:
        return split_lines(lines, ("log_file",)).filter(F.col("kind").isin(KIND_VALID, KIND_MALFORMED))

    def run(self, lines: DataFrame, max_batches: int | None = None, commit_every: int | None = None) -> int:
        """Load pending files oldest batch first; returns how many batches
        were loaded. Batches are committed ``commit_every`` at a time (by
        default all pending batches in one commit); ``max_batches`` stops
        early, as a stopped run would."""
        self.ensure(lines)
        ledger = self.ledger
        pending = _pending(lines, ledger)
        files = materialize(
            pending.select("log_file", "landed_at").distinct(),
            f"{self.work_root}/{self.name}/_work/files-{uuid.uuid4().hex[:12]}",
        )
        version = ledger.committed_version()
        done = 0
        for first, last, batches in _commit_groups(files, max_batches, commit_every):
            window = _between(first, last)
            _insert_partition(self._lines(pending.filter(window)), f"{self.table}_batches", "batch", version + 1)
            ledger.record(files.filter(window), version + 1)
            version += 1
            done += batches
        return done

    def current(self) -> DataFrame:
        return self.spark.table(self.table)


# DuckDB statements for the state after all batches: the same as the
# one-shot reports over the whole log.
SIZE_CLASS_SUMMARY_MERGE_SQL = PARSED_LOG_SQL_PREFIX + (
    "SELECT country, CASE WHEN size < 100000 THEN 'Small' WHEN size > 100000 AND size < 1000000 "
    "THEN 'Medium' ELSE 'Large' END AS download_type, count(*) AS total_downloads FROM parsed_log GROUP BY 1, 2"
)

DAILY_REPORT_MERGE_SQL = PARSED_LOG_SQL_PREFIX + (
    "SELECT date, count(*) AS total_downloads, min(size) AS min_size, max(size) AS max_size, "
    "avg(size) AS avg_size FROM parsed_log GROUP BY date"
)

LOG_TABLE_INCREMENTAL_LOAD_SQL = PARSED_LOG_SQL_PREFIX + (
    f"SELECT log_file, {', '.join(RECORD_COLUMNS)} FROM parsed_log"
)
