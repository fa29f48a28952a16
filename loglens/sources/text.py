"""Reading raw text log files into the ``log_lines`` shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import materialize, new_path

#: Lines a file can have before line ids of two files could meet.
FILE_LINES = 1 << 40


def read_log_text(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """All lines of the text files under folder ``root`` whose name matches
    ``pattern``, in folders of any depth.

    Columns: ``line_id``, unique and ascending by file path and line, with gaps;
    ``log_file``, the path below ``root``; ``line_no``, counted from 1 in each
    file; ``landed_at``, when the file was last changed; ``value``, the line
    without its end, which is ``\\n``, ``\\r\\n`` or ``\\r``. A byte-order mark
    that opens a file is left out.

    The files are scanned once. Lines are saved with the part of the file they
    are from and their place in it; parts are then counted, one row each, to
    number the lines. So the numbers don't depend on how files were divided.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/")
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(root)
    scanned = files.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_part"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    ).withColumn("log_file", F.substring("_path", F.instr("_path", folder) + F.lit(len(folder) + 1), F.length("_path")))
    lines = materialize(scanned.drop("_path"), new_path(spark, "text-lines"))

    parts = lines.groupBy("log_file", "_part").agg(F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("log_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = parts.select("log_file").distinct().withColumn("_file", F.row_number().over(Window.orderBy("log_file")))
    joined = lines.join(placed.join(numbered, "log_file"), ["log_file", "_part"])
    line_no = F.col("_before") + F.col("_row") - F.col("_first") + 1
    return joined.select(
        (F.col("_file") * F.lit(FILE_LINES) + line_no).alias("line_id"), "log_file", line_no.alias("line_no"), "landed_at", "value"
    )
