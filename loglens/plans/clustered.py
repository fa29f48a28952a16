"""An export of the log that can be filtered by date, package or country alone
without reading most of its files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import materialize
from loglens.sources.sinks import path_exists

#: Columns that readers filter by.
FILTERED = ("date", "package", "country")


def _value_ends(records: DataFrame, scratch: str) -> DataFrame:
    """For each value of the filtered columns (``name``, ``value``), its ``rows``,
    the number of records up to its ``end`` in the column's order, and ``total``.

    Distinct values are counted first and then put in order by ranges, so no
    task adds up all values of a column.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in FILTERED]))
    counts = records.select(pairs.alias("pair")).groupBy("pair.name", "pair.value").agg(F.count("*").alias("rows"))
    ranged = counts.repartitionByRange("name", "value").withColumn("range", F.spark_partition_id())
    ranged = materialize(ranged, f"{scratch}/values")
    sums = ranged.groupBy("name", "range").agg(F.sum("rows").alias("own"))
    column = Window.partitionBy("name")
    sums = sums.select(
        "name", "range", (F.sum("own").over(column.orderBy("range")) - F.col("own")).alias("before"), F.sum("own").over(column).alias("total")
    )
    inside = F.sum("rows").over(Window.partitionBy("name", "range").orderBy("value"))
    return ranged.join(sums, ["name", "range"]).select("name", "value", "rows", (F.col("before") + inside).alias("end"), "total")


def _place(value: Column, edges: list[str], first: int = 0) -> Column:
    """How many of the ascending ``edges`` are not above ``value``, by bisection. Null is below all."""
    if not edges:
        return F.lit(first)
    middle = len(edges) // 2
    above = _place(value, edges[middle + 1 :], first + middle + 1)
    return F.when(value >= edges[middle], above).otherwise(_place(value, edges[:middle], first))


def _turning(place: Column, count: int, line: Column) -> Column:
    """``place`` counted backwards in every other line, so that the end of one
    line lies next to the start of the following one."""
    return F.when(line % 2 == 1, count - 1 - place).otherwise(place)


def export_clustered(records: DataFrame, path: str, scratch: str, overwrite: bool = False, file_rows: int = 5_000_000) -> DataFrame:
    """Write each record once, near others of similar date, package and country,
    and return the export read back, with the ``file_name`` of each record.

    Every column is divided into ranges with about as many records each. Files
    follow a path through the grid of these ranges that never jumps: by date,
    within it by package, within that by country, turning at each end. There
    are 64 files, more if they would have over ``file_rows`` records, or one for each
    record if there are fewer. ``<path>/ranges`` keeps the smallest and largest
    value that each file holds; ``read_clustered`` skips files by it.

    Fails if ``path`` exists, unless ``overwrite`` is set.
    """
    spark = records.sparkSession
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(path)
    # Saved once, as the log would otherwise be parsed for the ranges, for the order and for the files.
    records = materialize(records, f"{scratch}/records")
    files = max(64, math.ceil(records.count() / file_rows))
    side = round(files ** (1 / 3))
    ranges = dict(zip(FILTERED, (side, side, 4 * side), strict=True))

    wanted = F.create_map(*[F.lit(x) for pair in ranges.items() for x in pair])[F.col("name")]
    middle = F.col("end") - F.col("rows") / 2
    starts = _value_ends(records, scratch).groupBy("name", F.floor(middle * wanted / F.col("total")).alias("range")).agg(F.min("value").alias("value"))
    starts = starts.where("range > 0 and value is not null").orderBy("value").collect()
    date, package, country = (_place(F.col(c).cast("string"), [s["value"] for s in starts if s["name"] == c]) for c in FILTERED)

    block = date * side + _turning(package, side, date)
    placed = records.select("*", block.alias("_block")).select("*", _turning(country, 4 * side, F.col("_block")).alias("_step"))
    order = ["_block", "_step", "line_id"]
    mode = "overwrite" if overwrite else "errorifexists"
    placed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_block", "_step").write.mode(mode).parquet(f"{path}/data")

    export = spark.read.parquet(f"{path}/data").select("*", "_metadata.file_name")
    bounds = [f(c).alias(f"{word}_{c}") for c in FILTERED for f, word in ((F.min, "least"), (F.max, "most"))]
    export.groupBy("file_name").agg(*bounds).write.mode(mode).parquet(f"{path}/ranges")
    return export


def read_clustered(spark: SparkSession, path: str, **values: object) -> DataFrame:
    """The exported records with the given values, such as ``country="SE"``, read
    from those files only whose ranges cover them."""
    files = spark.read.parquet(f"{path}/ranges")
    for column, value in values.items():
        files = files.where(F.lit(value).between(F.col(f"least_{column}"), F.col(f"most_{column}")))
    names = [f"{path}/data/{row['file_name']}" for row in files.select("file_name").collect()]
    data = spark.read.parquet(*names) if names else spark.read.parquet(f"{path}/data").limit(0)
    for column, value in values.items():
        data = data.where(F.col(column) == F.lit(value))
    return data
