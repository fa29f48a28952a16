"""Whitening of embeddings whose table holds many copies of the same vector."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize, new_path

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _whole(x: np.ndarray, largest: int) -> np.ndarray:
    """``x`` as it is if no result above ``largest`` can occur, else as numbers without a limit."""
    return x if largest < 1 << 62 else x.astype(object)


def _total(table: DataFrame, kind: str, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> dict[int, object]:
    """The sum over all rows of ``table`` of the array that ``of`` returns for
    some vectors and their weights, by place in the array. Each task adds up its
    own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(b["x"]), b["weight"].to_numpy()) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            values = pa.array(total.tolist(), pa.float64() if kind == "double" else pa.decimal128(38))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], ["place", "value"])

    sums = table.select("x", "weight").mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return {r["place"]: r["value"] for r in sums.collect()}


def _covariance(table: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance of the weighted vectors, centred before they are multiplied."""

    def product(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = x - mean
        return ((centred * weight[:, None]).T @ centred).ravel()

    sums = _total(table, "double", product)
    return np.array([sums[i] for i in range(len(sums))]).reshape(len(mean), -1) / n


def whiten(
    vectors: DataFrame, components: int = 4, grid: int = 256, by_copies: bool = False, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Project vectors on their main directions of variance, each scaled to
    variance 1 and independent of the others.

    Entries are first rounded down to multiples of 1/``grid`` and counted in
    these, so vectors that differ by noise only become the same. Each distinct
    vector is fitted and whitened once, however many copies it has, and joined
    back to its rows. It weighs one in the fit or, with ``by_copies``, as much as
    its copies.

    Returns for every vector a row for each of the first ``components``:
    ``vec_id``; ``component`` from 1, by falling variance; ``n``, the weight of all
    fitted vectors; ``deviation``, the squared distance of n times the vector from
    the sum of all, null if it is no 64-bit number; ``whitened``; ``explained``, the
    component's share of all variance; ``identity_error``, how far the covariance
    of the whitened vectors is from the identity at most.

    Vectors that are null, empty, of an unusual length, or hold a null or a number
    that isn't finite take no part. Rows with null or repeated ids are kept.
    Components without variance are left out, so equal vectors alone give no
    rows, and neither does an empty table. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    )
    usual = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not usual:
        return spark.createDataFrame([], SCHEMA)
    rows = rows.where(F.size("vector") == usual["length"]).select("vec_id", F.transform("vector", lambda c: F.floor(c * grid)).alias("x"))
    weight = F.count("*") if by_copies else F.lit(1).cast("long")
    distinct = materialize(rows.groupBy("x").agg(weight.alias("weight")), new_path(spark, "distinct-vectors"))

    def add(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        whole = _whole(x, int(np.abs(x.astype(float)).max()) * int(weight.sum()))
        return np.append((whole * weight[:, None]).sum(0), weight.sum()).astype(object)

    sums = _total(distinct, "decimal(38,0)", add)
    *total, n = (int(sums[i]) for i in range(len(sums)))
    mean = np.array([s / n for s in total])
    covariance = _covariance(distinct, mean, n)
    values, directions = np.linalg.eigh(covariance)
    variance = np.trace(covariance)
    chosen = [i for i in np.argsort(-values)[:components] if values[i] > variance * len(mean) * np.finfo(float).eps]
    if not chosen:
        return spark.createDataFrame([], SCHEMA)
    scaled = directions[:, chosen] / np.sqrt(values[chosen])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["x"])
            # Twice for the difference, squared, for each dimension.
            largest = (2 * n * (int(np.abs(x.astype(float)).max()) + 1)) ** 2 * len(total)
            away = _whole(x, largest) * n - np.array(total, object if largest >= 1 << 62 else np.int64)
            deviation = [d if d < 1 << 63 else None for d in (away**2).sum(1).tolist()]
            white = pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["x"], batch["weight"], pa.array(deviation, pa.int64()), white], ["key", "weight", "deviation", "x"])

    white = materialize(distinct.mapInArrow(project, "key array<long>, weight long, deviation long, x array<double>"), new_path(spark, "white-vectors"))
    centre = _total(white, "double", lambda x, weight: (x * weight[:, None]).sum(0))
    middle = np.array([centre[i] for i in range(len(chosen))]) / n
    error = np.abs(_covariance(white, middle, n) - np.eye(len(chosen))).max()
    explained = F.array(*[F.lit(float(values[i] / variance)) for i in chosen])
    joined = rows.join(white.withColumnRenamed("x", "white"), F.col("x") == F.col("key"))
    return joined.select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
