"""Nearest neighbours through a hierarchical k-means tree."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize, new_path

SEED = 7


def _distances(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (centers**2).sum(1) - 2 * rows @ centers.T


def _k_means(rows: np.ndarray, k: int, random: np.random.Generator, rounds: int = 8) -> np.ndarray:
    distinct = np.unique(rows, axis=0)
    centers = distinct[random.permutation(len(distinct))[:k]]
    for _ in range(rounds):
        own = _distances(rows, centers).argmin(1)
        counts = np.bincount(own, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, own, rows)
        centers = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers)
    return centers


class Tree:
    """Centers that divide space again and again. ``children[i]`` are the nodes
    below node i; a node without children is a leaf."""

    def __init__(self, rows: np.ndarray, leaf_rows: int, branches: int = 8):
        random = np.random.default_rng(SEED)
        centers, self.children, self.leaf_of = [rows.mean(0)], [np.zeros(0, int)], {}
        waiting = [(0, rows)]
        while waiting:
            node, own = waiting.pop()
            split = _k_means(own, branches, random) if len(own) > leaf_rows else own[:0]
            if len(split) < 2:
                self.leaf_of[node] = len(self.leaf_of)
                continue
            near = _distances(own, split).argmin(1)
            self.children[node] = np.arange(len(centers), len(centers) + len(split))
            for i, center in enumerate(split):
                waiting.append((len(centers), own[near == i]))
                centers.append(center)
                self.children.append(np.zeros(0, int))
        self.centers = np.array(centers)
        self.leaves = len(self.leaf_of)

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: the nearest center at every level."""
        leaves, waiting = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            if node in self.leaf_of:
                leaves[own] = self.leaf_of[node]
            elif len(own):
                near = _distances(rows[own], self.centers[self.children[node]]).argmin(1)
                waiting += [(child, own[near == i]) for i, child in enumerate(self.children[node].tolist())]
        return leaves

    def visit(self, row: np.ndarray) -> Iterator[int]:
        """Leaves, best bin first: always go on from the unvisited node whose
        center is nearest to ``row``."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            while node not in self.leaf_of:
                below = self.children[node]
                away = ((self.centers[below] - row) ** 2).sum(1)
                nearest = int(away.argmin())
                for i, child in enumerate(below.tolist()):
                    if i != nearest:
                        heappush(queue, (float(away[i]), child))
                node = int(below[nearest])
            yield self.leaf_of[node]


def nearest(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, most: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query up to ``k`` nearest rows with another id, no farther than
    its distance in ``most``: number of the query, id and distance, nearest
    first, ties to smaller ids.

    Products of matrices tell roughly which rows are near; only for these are
    distances computed in full.
    """
    out = []
    squares = (rows**2).sum(1)
    height = max(1, (1 << 21) // max(1, len(rows)))
    for first in range(0, len(queries) if len(rows) else 0, height):
        part = queries[first : first + height]
        own = (part**2).sum(1)
        rough = np.where(query_ids[first : first + height, None] == ids, np.inf, own[:, None] + squares - 2 * part @ rows.T)
        limit = np.partition(rough, k - 1, axis=1)[:, k - 1] if len(rows) > k else np.full(len(part), np.finfo(float).max)
        if most is not None:
            limit = np.minimum(limit, most[first : first + height] ** 2)
        # What rounding can add to or take from the rough distances.
        limit = np.minimum(limit + 1e-11 * (own + squares.max()), np.finfo(float).max)
        query, row = np.nonzero(rough <= limit[:, None])
        away = np.sqrt(((rows[row] - part[query]) ** 2).sum(1))
        order = np.lexsort((ids[row], away, query))
        query, row, away = query[order], row[order], away[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        if most is not None:
            keep &= away <= most[first + query]
        out.append((first + query[keep], ids[row[keep]], away[keep]))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the most common length."""
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length["length"] if length else 0))


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.98,
    leaf_rows: int = 500,
    block_rows: int = 20_000,
    sample_rows: int = 20_000,
    checked_queries: int = 200,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each row that ``is_query`` picks by its ``vec_id``, the ``k`` nearest
    other rows by Euclidean distance.

    The tree is fitted on ``sample_rows`` rows, and every row is put in one of
    its leaves. ``checked_queries`` rows are compared with all others to see how
    many leaves a search must visit for the wanted ``recall``; every query then
    visits so many, and more if they hold too few rows. Visits widen in rounds, each
    of which looks only for rows nearer than those already found. Leaves are
    searched in blocks of ``block_rows``, so a vector that makes up much of the
    table is spread over many tasks.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance
    in double precision; ties go to the smaller id. Rows without an id, and
    vectors that are null, zero, of an unusual length or hold a null or a number
    that is not finite, take no part. Of rows that repeat an id, none is a
    neighbour of the others. Other columns are ignored. An empty table gives no
    rows.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_column, vector_column)
    schema = "query_id long, rank int, vec_id long, score double"
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    if not total:
        return spark.createDataFrame([], schema)
    points = _matrix(sample["vector"].combine_chunks())
    tree = Tree(points, max(8, leaf_rows * len(points) // total))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.assign(_matrix(batch["vector"]))))

    placed = materialize(rows.mapInArrow(assign, "vec_id long, vector array<double>, leaf long"), new_path(spark, "leaves"))
    # One count for each leaf of the sample's tree.
    sizes = np.zeros(tree.leaves, np.int64)
    for row in placed.groupBy("leaf").count().collect():
        sizes[row["leaf"]] = row["count"]

    tested, tested_ids = points[:checked_queries], sample["vec_id"].to_numpy()[:checked_queries]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = nearest(batch["vec_id"].to_numpy(), _matrix(batch["vector"]), tested_ids, tested, k)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["query_id", "vec_id", "score"])

    truth = _top(placed.mapInArrow(compare, "query_id long, vec_id long, score double"), k)
    truth = truth.join(placed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    turns = [{leaf: turn for turn, leaf in enumerate(tree.visit(q), 1)} for q in tested]
    needed = sorted(turns[q][leaf] for q, leaf in zip(truth["query_id"], truth["leaf"], strict=True))
    visits = needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else tree.leaves

    blocks = -(-sizes // block_rows)
    per_leaf = F.array(*[F.lit(int(max(1, b))) for b in blocks]) if blocks.max() > 1 else None
    block = F.pmod(F.xxhash64("vec_id"), F.get(per_leaf, F.col("leaf").cast("int"))) if per_leaf is not None else F.lit(0).cast("long")
    candidates = placed.withColumn("block", block)
    asked = placed.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))

    def turns_from(begin: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Sends each query to the leaves of its turns from ``begin`` to ``end``, and in
        the last round on until there are enough rows."""

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, leaves, parts = [], [], []
                for i, query in enumerate(_matrix(batch["query"]) if batch.num_rows else []):
                    seen = 0
                    for turn, leaf in enumerate(tree.visit(query)):
                        if turn >= end and (end < visits or seen > k):
                            break
                        seen += sizes[leaf]
                        if turn >= begin:
                            at += [i] * blocks[leaf]
                            leaves += [leaf] * blocks[leaf]
                            parts += range(blocks[leaf])
                taken = batch.take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(leaves, pa.int64()), pa.array(parts, pa.int64())], ["query_id", "query", "most", "leaf", "block"])

        return route

    def look(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, query_ids = own["vec_id"].to_numpy(), asked["query_id"].to_numpy()
        query, near, away = nearest(ids, np.stack(own["vector"].to_numpy()), query_ids, np.stack(asked["query"].to_numpy()), k, asked["most"].to_numpy())
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": near, "score": away})

    # Each round visits three times as many leaves as all before it. What is no
    # nearer than the k-th row found so far never leaves a task.
    found = spark.createDataFrame([], schema)
    begin, end = 0, min(2, visits)
    while begin < visits:
        full = found.where(F.col("rank") == k).select(F.col("query_id").alias("full_id"), F.col("score").alias("most"))
        bounded = asked.join(full, F.col("query_id") == F.col("full_id"), "left").select("query_id", "query", F.coalesce("most", F.lit(float("inf"))).alias("most"))
        routed = bounded.mapInArrow(turns_from(begin, end), "query_id long, query array<double>, most double, leaf long, block long")
        near = candidates.groupBy("leaf", "block").cogroup(routed.groupBy("leaf", "block")).applyInPandas(look, "query_id long, vec_id long, score double")
        both = near.union(found.select("query_id", "vec_id", "score"))
        found = materialize(_top(both, k).select("query_id", "rank", "vec_id", "score"), new_path(spark, "neighbours"))
        begin, end = end, min(4 * end, visits)
    return found
