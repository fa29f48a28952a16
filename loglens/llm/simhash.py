"""Near duplicates by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import components
from loglens.llm.tokens import parts, slices
from loglens.session import materialize, new_path

#: Fingerprints of one bucket that a task compares by itself; more are divided.
SHARD = 4096
LEAF = 64


def _count_bits(found: list[bytes], words: int) -> tuple[np.ndarray, int]:
    """How many shingles of the words have each bit in their hash, and how many
    shingles there are. Too few words are one shingle."""
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.append(0, ends[:-1])[: max(1, len(found) - words + 1)].tolist()
    stops = (ends[min(words, len(found)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)), "<u8", len(starts))
    # Sums of up to 255 bits fit in a byte, which numpy adds fastest.
    bits = np.unpackbits(np.pad(hashes, (0, -len(hashes) % 255)).view(np.uint8), bitorder="little").reshape(-1, 255, 64)
    return bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64), len(hashes)


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, each as often as it occurs:
    a bit is set if it is in over half of their hashes. Long texts are counted
    part by part."""
    counts, total, found = np.zeros(64, np.int64), 0, []
    for part in parts(text):
        found += part.encode().lower().split()
        if len(found) >= words:
            more, shingles = _count_bits(found, words)
            counts, total = counts + more, total + shingles
            found = found[len(found) - words + 1 :]
    if found and not total:
        counts, total = _count_bits(found, words)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


class Groups:
    """Disjoint groups of the numbers below ``size``."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root != (up := self.root[self.root])).any():
                self.root = up


def link_by_tree(points: np.ndarray, most: int) -> np.ndarray:
    """For each fingerprint the first one of its group, where groups connect all
    fingerprints that differ in at most ``most`` bits.

    A vantage-point tree: each node divides its points by their distance from
    one of them. By the triangle inequality, only queries within ``most`` of
    the dividing distance can have a match on both sides; all others follow one
    branch.
    """
    groups = Groups(len(points))
    stack = [(np.arange(len(points)), np.arange(len(points)))]
    while stack:
        inside, queries = stack.pop()
        if not len(inside) or not len(queries):
            continue
        distance = np.bitwise_count(points[inside] ^ points[inside[0]])
        middle = int(np.median(distance))
        near = distance <= middle
        if len(inside) <= LEAF or near.all():
            for start in range(0, len(inside), LEAF):
                leaf = inside[start : start + LEAF]
                for begin in range(0, len(queries), 4096):
                    some = queries[begin : begin + 4096]
                    q, p = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[leaf]) <= most)
                    groups.join(some[q], leaf[p])
            continue
        away = np.bitwise_count(points[queries] ^ points[inside[0]]).astype(np.int64)
        stack.append((inside[near], queries[away <= middle + most]))
        stack.append((inside[~near], queries[away > middle - most]))
    return groups.root


def link_buckets(keys: np.ndarray, points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that connect the near ones of every bucket. Rows
    are sorted by ``keys``."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    found = [(np.zeros(0, "u8"), np.zeros(0, "u8"))]
    large = sizes > 16
    for start, size in zip(starts[large].tolist(), sizes[large].tolist(), strict=True):
        own = points[start : start + size]
        first = link_by_tree(own, most)
        moved = first != np.arange(size)
        found.append((own[moved], own[first[moved]]))
    # All pairs of all small buckets, by how far apart their rows lie.
    small = np.repeat(~large, sizes)
    keys, points = keys[small], points[small]
    for lag in range(1, 16):
        close = (keys[lag:] == keys[:-lag]) & (np.bitwise_count(points[lag:] ^ points[:-lag]) <= most)
        found.append((points[lag:][close], points[:-lag][close]))
    a, b = zip(*found, strict=True)
    return np.concatenate(a), np.concatenate(b)


def _bands(bits: Column, most: int) -> Column:
    """Bucket keys such that fingerprints within ``most`` bits share one: of
    ``most`` + 2 bands of bits, two at least stay the same."""
    cuts = [round(i * 64 / (most + 2)) for i in range(most + 3)]
    bands = [F.shiftrightunsigned(bits, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    keys = [F.lit(i << 56).bitwiseOR(F.shiftleft(a, 28)).bitwiseOR(b) for i, (a, b) in enumerate(combinations(bands, 2))]
    return F.array(*keys)


def near_links(prints: DataFrame, most: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column
    ``print``) at most ``most`` bits apart.

    Fingerprints meet in buckets of equal bands. A bucket with over ``SHARD``
    of them is divided by the Hamming distance from two of its members into
    shells of ``most`` + 1. Whatever lies within ``most`` above a shell joins it
    too, so each near pair meets in one shard at least.
    """
    spark = prints.sparkSession
    rows = prints.select(F.explode(_bands(F.col("print"), most)).alias("bucket"), "print")
    full = rows.groupBy("bucket").agg(F.count("*").alias("size"), F.min("print").alias("v"), F.max("print").alias("w")).where(F.col("size") > SHARD)
    full = materialize(full.drop("size"), new_path(spark, "full-buckets"))

    def shells(vantage: str) -> Column:
        distance = F.bit_count(F.col("print").bitwiseXOR(F.col(vantage)))
        own, below = F.floor(distance / (most + 1)), F.floor(F.greatest(distance - most, F.lit(0)) / (most + 1))
        return F.when(F.col(vantage).isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.array_distinct(F.array(own, below)))

    shards = (
        rows.join(full, "bucket", "left")
        .withColumn("inner", F.explode(shells("v")))
        .withColumn("outer", F.explode(shells("w")))
        .select(F.xxhash64("bucket", "inner", "outer").alias("shard"), "print")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, points = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["shard"].to_numpy()])
            points = np.concatenate([points, batch["print"].to_numpy()])
            # The last shard may go on in the next batch.
            done = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if done:
                yield links(keys[:done], points[:done])
                keys, points = keys[done:], points[done:]
        if len(keys):
            yield links(keys, points)

    def links(keys: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        a, b = link_buckets(keys, points.view("u8"), most)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "a long, b long")


def near_groups(docs: DataFrame, words: int = 3, most: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row the group of near duplicates that it belongs to.

    Texts are lower-cased (A to Z only) and cut into shingles of ``words`` words.
    Those whose fingerprints differ in at most ``most`` bits are linked, and
    links chain into groups. Equal fingerprints count once in the search, so a
    text copied many times costs no more than one.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group. A text without words, null
    included, has fingerprint zero and is linked like any other. Null ids are
    larger than all others. Repeated rows are in one group. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    selected = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = np.array([fingerprint(t, words) for t in batch["text"].to_pylist()], "u8")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    id_type = selected.schema["doc_id"].dataType.simpleString()
    prints = materialize(selected.mapInArrow(run, f"doc_id {id_type}, print long"), new_path(spark, "simhashes"))
    classes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), new_path(spark, "simhash-classes"))
    linked = components(near_links(classes, most))
    roots = classes.join(linked, classes["print"] == linked["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    least = materialize(roots.groupBy("root").agg(F.min("first_id").alias("component_id")), new_path(spark, "simhash-roots"))
    groups = materialize(roots.join(least, "root").select("print", "component_id"), new_path(spark, "simhash-groups"))
    return prints.join(groups, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
