"""Grouped aggregates over download records.

All of these are declarative ``groupBy().agg()`` plans: Spark runs a partial
(map-side) aggregate before the shuffle, so a hot key such as one country or
one package only ever sends one partial row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "total_downloads") -> DataFrame:
    """Rows per distinct key; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def size_stats_columns(size: str = "size", total_bytes: bool = False) -> list[Column]:
    """Count of rows plus min, max and unrounded mean of the non-null sizes
    (null when a group has none); optionally their exact 64-bit sum."""
    s = F.col(size)
    cols = [
        F.count(F.lit(1)).alias("total_downloads"),
        F.min(s).alias("min_size"),
        F.max(s).alias("max_size"),
        F.avg(s).alias("avg_size"),
    ]
    if total_bytes:
        cols.append(F.sum(s).alias("total_bytes"))
    return cols


def size_stats(df: DataFrame, *keys: str, size: str = "size", total_bytes: bool = False) -> DataFrame:
    """Per-key download count and size statistics, in one aggregate."""
    return df.groupBy(*keys).agg(*size_stats_columns(size, total_bytes))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The ``k`` first rows of each group under ``order``, numbered from 1.

    ``order`` must be a total order within a group for a deterministic result.
    Spark plans the ``row_number() <= k`` filter as a partial per-task limit
    before the shuffle (WindowGroupLimit), so each task ships at most ``k``
    rows per group; a hot group never lands whole in one task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Global top-k with ranks 1..k.

    The limit is taken first (Spark's TakeOrderedAndProject keeps k rows per
    task), and only those k rows are numbered.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def share_within(df: DataFrame, groups: Sequence[str], count: str, name: str = "share") -> DataFrame:
    """Add ``count`` divided by its sum over ``groups``.

    Meant for already aggregated rows, where a group holds a handful of rows
    (classes of a country, versions of a date).
    """
    w = Window.partitionBy(*groups)
    return df.withColumn(name, F.col(count) / F.sum(count).over(w))


def output_partitions(df: DataFrame) -> int:
    """How many partitions a full shuffle of ``df`` should use: at least as
    many as its input splits, so output partitions stay split-sized however
    large the input grows, and never fewer than the session's shuffle
    partitions."""
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(df.rdd.getNumPartitions(), configured)


#: Most rows that a task should group by whole records, on average.
GROUPED_ROWS = 500_000


def deal_out(rows: DataFrame) -> DataFrame:
    """``rows``, as read from storage, in so many partitions that each has about
    ``GROUPED_ROWS`` of them at most, to be grouped by whole records next.

    Before the shuffle, a task holds every distinct record of its split, and a
    split of a compressed table can have many millions. Rows are dealt by all
    their columns, so only rows that are equal in each lie together. Tables with
    small splits stay as they are. Counting a stored table reads no column."""
    wanted = -(-rows.count() // GROUPED_ROWS)
    return rows.repartition(wanted, *rows.columns) if wanted > rows.rdd.getNumPartitions() else rows


#: Most rows that a task of a full sort gets on average, when their number is known.
SORTED_ROWS = 500_000


def sort_for_output(df: DataFrame, *cols: str, rows: int = 0) -> DataFrame:
    """A total order on ``cols`` for writing: range-partitioned into
    split-sized partitions, each sorted, so part files hold consecutive
    ranges. Include a unique tie-breaker in ``cols`` so one busy key can be
    split across partitions. Give the number of ``rows`` if the input is
    compressed, as its splits then say little about what a task has to hold."""
    partitions = max(output_partitions(df), -(-rows // SORTED_ROWS))
    return df.repartitionByRange(partitions, *cols).sortWithinPartitions(*cols)
