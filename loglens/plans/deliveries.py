"""What later log files change: records delivered twice, and figures of a date
that grow as its files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.parsing import PARSED_LOG_SQL_PREFIX as _P
from loglens.operators.parsing import parsed_records
from loglens.schema import FIELDS
from loglens.session import materialize


def redelivered_records(lines: DataFrame, scratch: str) -> DataFrame:
    """Records landed on the latest landing date that an earlier file already
    held, so that loading them would count downloads twice.

    Records are the same if all ten fields are, nulls included. The few new
    records are saved, and the history is only read past them: Spark sends them
    to every task if they are small, or else filters the history by a Bloom
    filter of them (``spark.sql.optimizer.runtime.bloomFilter.enabled``) before
    it is shuffled. Only matches are grouped, for the first line of each.
    """
    latest = F.lit(lines.agg(F.to_date(F.max("landed_at"))).scalar())
    is_new = F.col("landed_at") >= latest.cast("timestamp_ntz")
    new = materialize(parsed_records(lines.filter(is_new), extra=("log_file",)), f"{scratch}/new")
    held = parsed_records(lines.filter(~is_new), extra=("log_file",))

    def same(a: DataFrame, b: DataFrame) -> list:
        return [a[c].eqNullSafe(b[c]) for c in FIELDS]

    wanted = new.select(*FIELDS).distinct()
    matches = held.join(wanted, same(held, wanted), "left_semi")
    first = matches.groupBy(*FIELDS).agg(F.min("line_id").alias("held_line_id"), F.min_by("log_file", "line_id").alias("held_log_file"))
    return new.join(first, same(new, first)).select("line_id", "log_file", "held_line_id", "held_log_file")


_SAME = " AND ".join(f"n.{c} IS NOT DISTINCT FROM h.{c}" for c in FIELDS)

REDELIVERED_RECORDS_SQL = _P + (
    ", p AS (SELECT *, CAST(landed_at AS DATE) = (SELECT CAST(max(landed_at) AS DATE) FROM log_lines) AS is_new FROM parsed_log), "
    f"h AS (SELECT {', '.join(FIELDS)}, min(line_id) AS held_line_id, arg_min(log_file, line_id) AS held_log_file FROM p "
    "WHERE NOT is_new GROUP BY ALL) "
    f"SELECT line_id, log_file, held_line_id, held_log_file FROM p n JOIN h ON {_SAME} WHERE is_new"
)


def daily_report_revisions(records: DataFrame) -> DataFrame:
    """The daily report as it stood after each landing date that changed it, to
    see when a day's figures are final. ``records`` need ``landed_at``.

    The log is grouped by date and landing date first; only these few rows are
    added up along time."""
    landed = F.to_date("landed_at").alias("landed_date")
    news = records.groupBy("date", landed).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("size").alias("low"),
        F.max("size").alias("high"),
        F.sum(F.col("size").cast("decimal(38,0)")).alias("bytes"),
        F.count("size").alias("sized"),
    )
    known = Window.partitionBy("date").orderBy("landed_date")
    total = F.sum("n").over(known)
    return news.select(
        "date",
        "landed_date",
        total.alias("total_downloads"),
        F.min("low").over(known).alias("min_size"),
        F.max("high").over(known).alias("max_size"),
        (F.sum("bytes").over(known).cast("double") / F.nullif(F.sum("sized").over(known), F.lit(0))).alias("avg_size"),
        (total / F.sum("n").over(Window.partitionBy("date"))).alias("share_final"),
    )


DAILY_REPORT_REVISIONS_SQL = _P + (
    ", p AS (SELECT date, CAST(landed_at AS DATE) AS landed_date, size FROM parsed_log), "
    "k AS (SELECT DISTINCT date, landed_date FROM p) "
    "SELECT k.date, k.landed_date, count(*) AS total_downloads, min(size) AS min_size, max(size) AS max_size, "
    "avg(size) AS avg_size, count(*) / (SELECT count(*) FROM p q WHERE q.date = k.date) AS share_final "
    "FROM k JOIN p ON p.date = k.date AND p.landed_date <= k.landed_date GROUP BY k.date, k.landed_date"
)
