"""Structured Streaming versions of the log jobs.

Log lines arrive as Parquet files in a landing folder (same columns as the
``log_lines`` table). Each job parses the stream with the batch parser, keeps
its running state in a checkpoint, and writes through ``foreachBatch`` into
folders keyed by the micro-batch id. A micro-batch that is retried after a
stop rewrites its own folder and nothing else, and the checkpoint says which
micro-batches are done, so a restart neither loses nor double counts input.

* Aggregating jobs run in ``update`` mode: every micro-batch writes the
  current totals of the keys it touched; reading keeps, per key, the row of
  the newest micro-batch (``read_upserts``).
* ``stage_stream`` writes parsed records and malformed lines as JSON Lines,
  split by kind, per micro-batch.
* ``hourly_windows`` closes event-time hours after a lateness allowance
  (a watermark) in ``append`` mode; records later than that are dropped.

State lives in Spark's state store inside the checkpoint; the number of
state partitions is fixed by ``spark.sql.shuffle.partitions`` on the first
run of a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.classify import size_class
from loglens.operators.parsing import PARSED_LOG_SQL_PREFIX, classify_lines
from loglens.sources import sinks
from loglens.schema import FIELDS, KIND_MALFORMED, KIND_VALID, LOG_LINES_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA

BATCH = "batch_id"


def line_stream(
    spark: SparkSession,
    source_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """A stream of log lines from Parquet files landing in ``source_dir``.

    ``glob`` restricts the files taken (e.g. one table file in a folder of
    tables); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _batch_writer(out_dir: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(fmt).save(f"{out_dir}/{BATCH}={batch_id}")

    return write


def run_to_end(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str,
) -> None:
    """Process everything available now, then stop (``availableNow``).

    Progress and state are kept in ``checkpoint``; calling again with the
    same checkpoint resumes after the last completed micro-batch.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def read_upserts(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Current rows of an upsert folder: per key, the newest micro-batch's row.

    ``schema`` is the row schema without the batch id. Keys may be null; a
    null key is its own group. A micro-batch has one row per key, so no key is
    frequent: rows are shuffled first, and no task has to sort a whole split.
    """
    rows = _read_batches(spark, out_dir, schema, "parquet").repartition(*keys)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def _read_batches(spark: SparkSession, out_dir: str, schema: T.StructType, fmt: str) -> DataFrame:
    """All micro-batch folders under ``out_dir`` with their ``batch_id``;
    empty when no micro-batch wrote anything yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    if not sinks.path_exists(spark, out_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).format(fmt).load(out_dir)


def _valid(lines: DataFrame) -> DataFrame:
    return classify_lines(lines, keep=("line_id",)).filter(F.col("kind") == KIND_VALID)


def _aggregate_job(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    keys: Sequence[str],
    build: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run an update-mode aggregation to the end; return its current rows."""
    spark = stream.sparkSession
    agg = build(_valid(stream))
    schema = agg.schema
    run_to_end(agg, _batch_writer(out_dir), checkpoint, "update")
    return read_upserts(spark, out_dir, keys, schema).select(*[f.name for f in schema.fields])


def country_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Running downloads per country (null country its own row).

    Every micro-batch is parsed once. Its folder gets its own downloads per
    country in ``kind=valid``, and in ``kind=malformed`` the lines set aside with
    their reason. The running total is the sum over all micro-batches, so
    nothing but the progress is kept in the checkpoint.
    """
    classified = classify_lines(stream, keep=("line_id", "log_file", "value"))
    good, bad = (F.col("kind") == k for k in (KIND_VALID, KIND_MALFORMED))
    aside = [F.when(bad, F.col(c)).alias(c) for c in QUARANTINE_SCHEMA.fieldNames()]
    rows = classified.filter(good | bad).select("kind", F.when(good, F.col("country")).alias("country"), *aside)

    def write(df: DataFrame, batch_id: int) -> None:
        # Malformed lines have keys of their own and stay apart.
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("total_downloads"))
        counted.write.mode("overwrite").partitionBy("kind").parquet(f"{out_dir}/{BATCH}={batch_id}")

    run_to_end(rows, write, checkpoint, "append")
    schema = T.StructType.fromDDL("country string, total_downloads long, kind string")
    counts = _read_batches(stream.sparkSession, out_dir, schema, "parquet").filter(good)
    return counts.groupBy("country").agg(F.sum("total_downloads").alias("total_downloads"))


def size_class_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Running downloads per country and size class (strict class rule)."""

    def build(records: DataFrame) -> DataFrame:
        classed = records.select("country", size_class(F.col("size")).alias("download_type"))
        return classed.groupBy("country", "download_type").agg(F.count(F.lit(1)).alias("total_downloads"))

    return _aggregate_job(stream, out_dir, checkpoint, ["country", "download_type"], build)


def daily_report(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Running per-date count and min / max / mean of non-null sizes.

    No watermark: a late record updates its date's row whenever it comes.
    State holds one row per date.
    """

    def build(records: DataFrame) -> DataFrame:
        return records.groupBy("date").agg(
            F.count(F.lit(1)).alias("total_downloads"),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
            F.avg("size").alias("avg_size"),
        )

    return _aggregate_job(stream, out_dir, checkpoint, ["date"], build)


def distinct_downloads(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Distinct records (all ten fields, nulls equal), each written once, with
    the smallest ``line_id`` among its copies in the micro-batch that brought it.

    Kept as a streaming aggregate (state: one row per distinct record). A copy
    in a later micro-batch has a later time than the first, and is not written
    again; a restart resumes from the checkpointed state.

    A task holds the distinct records among its lines, so lines are first dealt
    over as many tasks as keep the state.
    """

    def build(records: DataFrame) -> DataFrame:
        timed = records.withColumn("_time", F.current_timestamp())
        seen = timed.groupBy(*FIELDS).agg(F.min("line_id").alias("line_id"), F.min("_time").alias("_first"), F.max("_time").alias("_last"))
        return seen.filter("_first = _last").drop("_first", "_last")

    dealt = stream.select("line_id", "value").repartition("line_id", "value")
    rows = _aggregate_job(dealt, out_dir, checkpoint, list(FIELDS), build)
    return rows.select(*RECORD_COLUMNS)


def stage_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Stage parsed records as JSON Lines, exactly once across restarts.

    Each micro-batch is written in one pass as ``<out_dir>/batch_id=<n>``, split
    by ``kind``: ``valid`` has the records, ``malformed`` the other lines with
    their reason. Returns the valid records read back.
    """
    classified = classify_lines(stream, keep=("line_id", "log_file", "value"))
    bad = F.col("kind") == KIND_MALFORMED
    # Nulls aren't written as JSON, so each kind has its own fields only.
    aside = [F.when(bad, F.col(c)).alias(c) for c in ("log_file", "value", "reason")]
    lines = classified.filter(F.col("kind").isin(KIND_VALID, KIND_MALFORMED)).select(*RECORD_COLUMNS, *aside, "kind")

    def write(df: DataFrame, batch_id: int) -> None:
        with sinks.unsorted_partitions(df.sparkSession):
            df.write.mode("overwrite").options(**sinks.PACKED).partitionBy("kind").json(f"{out_dir}/{BATCH}={batch_id}")

    run_to_end(lines, write, checkpoint, "append")
    schema = T.StructType([*RECORD_SCHEMA.fields, T.StructField("kind", T.StringType())])
    staged = _read_batches(stream.sparkSession, out_dir, schema, "json")
    return staged.filter(F.col("kind") == KIND_VALID).select(*RECORD_COLUMNS)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def quarantine_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Write the malformed lines of a stream aside, one folder per
    micro-batch (``<out_dir>/batch_id=<n>``), exactly once across restarts.
    Runs beside an aggregating job, which keeps only valid records.
    Returns the quarantine read back."""
    spark = stream.sparkSession
    bad = (
        classify_lines(stream, keep=("line_id", "log_file", "value"))
        .filter(F.col("kind") == KIND_MALFORMED)
        .select("line_id", "log_file", "value", "reason")
    )
    run_to_end(bad, _batch_writer(out_dir), checkpoint, "append")
    return _read_batches(spark, out_dir, QUARANTINE_SCHEMA, "parquet").select(*QUARANTINE_SCHEMA.fieldNames())


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("total_downloads", T.LongType()),
        T.StructField("total_bytes", T.LongType()),
    ]
)


def hourly_windows(stream: DataFrame, out_dir: str, checkpoint: str, lateness: str = "24 hours") -> DataFrame:
    """Downloads and bytes per event-time hour, each hour written once.

    Event time is the record's date and time. An hour is closed, and written,
    once the watermark (latest event time seen minus ``lateness``) passes its
    end. A record within the allowance is always counted; one arriving after
    its hour was closed is dropped (Spark keeps the late row only while the
    hour's state still exists). Hours still open when the input ends stay
    unwritten until later input closes them.
    """
    spark = stream.sparkSession
    records = _valid(stream).filter(F.col("time").rlike("^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"))
    timed = records.select(
        F.to_timestamp(F.concat(F.col("date").cast("string"), F.lit(" "), F.col("time"))).alias("event_time"),
        "size",
    )
    hourly = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("total_downloads"), F.sum("size").alias("total_bytes"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total_downloads",
            "total_bytes",
        )
    )
    run_to_end(hourly, _batch_writer(out_dir), checkpoint, "append")
    return _read_batches(spark, out_dir, HOURLY_SCHEMA, "parquet").select(*HOURLY_SCHEMA.fieldNames())


__all__ = [
    "line_stream",
    "run_to_end",
    "read_upserts",
    "country_counts",
    "size_class_counts",
    "daily_report",
    "distinct_downloads",
    "stage_stream",
    "quarantine_stream",
    "hourly_windows",
]


# DuckDB statements for the streaming jobs' results once the whole log has
# been consumed: the same as the batch reports over the whole log.
STREAMING_COUNTRY_COUNTS_SQL = PARSED_LOG_SQL_PREFIX + (
    "SELECT country, count(*) AS total_downloads FROM parsed_log GROUP BY country"
)
STREAMING_DAILY_REPORT_SQL = PARSED_LOG_SQL_PREFIX + (
    "SELECT date, count(*) AS total_downloads, min(size) AS min_size, max(size) AS max_size, "
    "avg(size) AS avg_size FROM parsed_log GROUP BY date"
)
STREAMING_SIZE_CLASS_SUMMARY_SQL = PARSED_LOG_SQL_PREFIX + (
    "SELECT country, CASE WHEN size < 100000 THEN 'Small' WHEN size > 100000 AND size < 1000000 "
    "THEN 'Medium' ELSE 'Large' END AS download_type, count(*) AS total_downloads FROM parsed_log GROUP BY 1, 2"
)
STREAMING_LOG_STAGING_SQL = PARSED_LOG_SQL_PREFIX + f"SELECT {', '.join(RECORD_COLUMNS)} FROM parsed_log"
STREAMING_DISTINCT_DOWNLOADS_SQL = PARSED_LOG_SQL_PREFIX + (
    f"SELECT min(line_id) AS line_id, {', '.join(FIELDS)} FROM parsed_log GROUP BY {', '.join(FIELDS)}"
)
