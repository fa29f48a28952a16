"""Writers and the matching readers for job outputs.

Save modes follow Spark's: ``errorifexists`` (the default, so a second run
fails instead of silently mixing outputs), ``overwrite`` and ``append``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.schema import KIND_BLANK, KIND_HEADER, KIND_MALFORMED, KIND_VALID

#: How JSON copies of whole records are written: gzip makes them several times
#: smaller. Such a file is read by one task, so files are kept small.
PACKED = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}

#: Files that a task writes at once, one for each value of a partition column.
OPEN_FILES = 8

_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")


def _check_mode(mode: str) -> str:
    if mode not in _MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {_MODES}")
    return mode


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as a folder of text part files,
    one line per row."""
    if len(lines.columns) != 1:
        raise ValueError("write_text needs exactly one string column")
    lines.write.mode(_check_mode(mode)).text(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", packed: bool = False) -> None:
    """Write JSON Lines part files. Null fields are left out of each object.
    ``packed`` is for copies of whole records: the files are compressed."""
    df.write.mode(_check_mode(mode)).options(**(PACKED if packed else {})).json(path)


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Write to few partition folders without sorting.

    Spark sorts all rows of a task by the partition columns, to have one file
    open at a time, and holds them in memory for that. Here a task keeps a file
    open for each folder. Past ``OPEN_FILES`` folders it sorts the rest."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, max(int(before), OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON Lines folder with a fixed schema; nothing is inferred."""
    return spark.read.schema(schema).json(path)


def kind_path(path: str, kind: str) -> str:
    """Where ``write_by_kind`` puts the lines of one kind."""
    return f"{path}/kind={kind}"


def write_by_kind(lines: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> dict[str, int]:
    """Write valid and malformed lines in one pass, each in a folder of its own,
    and return the number of lines of every ``kind``, which add up to all.

    The lines are counted as they pass, so they are parsed once. Null fields are
    left out of JSON, so fields that one kind lacks don't show there.
    """
    seen = Observation()
    counted = lines.observe(seen, *[F.count_if(F.col("kind") == k).alias(k) for k in (KIND_VALID, KIND_MALFORMED, KIND_HEADER, KIND_BLANK)])
    kept = counted.filter(F.col("kind").isin(KIND_VALID, KIND_MALFORMED))
    with unsorted_partitions(lines.sparkSession):
        kept.write.mode(_check_mode(mode)).options(**(PACKED if fmt == "json" else {})).partitionBy("kind").format(fmt).save(path)
    for kind in (KIND_VALID, KIND_MALFORMED):
        if not seen.get[kind]:
            lines.sparkSession.createDataFrame([], lines.drop("kind").schema).write.mode("append").format(fmt).save(kind_path(path, kind))
    return seen.get


def save_table(df: DataFrame, name: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> DataFrame:
    """Save as a managed Parquet table and return the table."""
    w = df.write.format("parquet").mode(_check_mode(mode))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "errorifexists",
) -> None:
    """Write Parquet folders partitioned by ``partition_by``.

    In ``overwrite`` mode only the partitions present in ``df`` are replaced.
    """
    (
        df.write.mode(_check_mode(mode))
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
