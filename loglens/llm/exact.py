"""Exact duplicates: compressed fingerprints first, full texts only of suspects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize, new_path

BITS = 48
#: Fingerprints up to this number, 16 MB, are sent to every executor.
BROADCAST_ROWS = 2_000_000


def golomb_encode(values: np.ndarray) -> bytes:
    """Ascending distinct integers as Golomb-Rice codes of their gaps: count and
    parameter, then all quotients in unary, then all remainders."""
    gaps = np.diff(values, prepend=0)
    width = int(max(1, gaps.mean())).bit_length() - 1 if len(gaps) else 0
    stops = np.cumsum((gaps >> width) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if len(stops) else 0, np.uint8)
    unary[stops] = 1
    rest = (gaps[:, None] >> np.arange(width)) & 1
    head = np.array([len(values), width, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    count, width, size = np.frombuffer(code, "<i8", 3).tolist()
    data = np.frombuffer(code, np.uint8, offset=24)
    stops = np.flatnonzero(np.unpackbits(data[: -(-size // 8)], count=size))
    rest = np.unpackbits(data[-(-size // 8) :], count=count * width).reshape(count, width)
    return np.cumsum(((np.diff(stops, prepend=-1) - 1) << width) + rest @ (1 << np.arange(width)))


def one_space(text: Column) -> Column:
    """The text with every run of ASCII white space as one space, null as empty.
    Single spaces, most of all, are left as they are."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"(?:\x20(?=[\x20\x09-\x0D])|[\x09-\x0D])[\x20\x09-\x0D]*", " ")


def _repeated_prints(prints: DataFrame, owners: int) -> DataFrame:
    """The fingerprints that more than one row has, found by exchanging codes.

    Each task sends every owner of a range of fingerprints a sorted, coded list
    of its own, each once, with a bit for those it saw repeatedly. The owner
    answers each list with a bitmap of the repeated ones.
    """
    span = -(-(1 << BITS) // owners)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b["print"].to_numpy() for b in batches]
        values, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *own]), return_counts=True)
        cuts = np.searchsorted(values, np.arange(owners + 1) * span)
        sender = TaskContext.get().partitionId()
        rows = [
            {"owner": i, "sender": sender, "code": golomb_encode(values[a:b] - i * span), "repeated": np.packbits(counts[a:b] > 1).tobytes()}
            for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
            if a < b
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("owner", pa.int64()), ("sender", pa.int64()), ("code", pa.binary()), ("repeated", pa.binary())]))

    def answer(lists: pd.DataFrame) -> pd.DataFrame:
        values = [golomb_decode(code) for code in lists["code"]]
        own = [np.unpackbits(np.frombuffer(r, np.uint8), count=len(v)).astype(bool) for r, v in zip(lists["repeated"], values, strict=True)]
        _, inverse, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        bits = (counts[inverse] > 1) | np.concatenate(own)
        cuts = np.cumsum([len(v) for v in values])[:-1]
        return lists[["owner", "sender"]].assign(bitmap=[np.packbits(b).tobytes() for b in np.split(bits, cuts)])

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, code, bitmap in zip(*(batch[c].to_pylist() for c in ("owner", "code", "bitmap")), strict=True):
                values = golomb_decode(code)
                hit = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(values)).astype(bool)
                yield pa.RecordBatch.from_arrays([pa.array(values[hit] + owner * span)], ["print"])

    spark = prints.sparkSession
    sent = materialize(
        prints.select("print").mapInArrow(send, "owner long, sender long, code binary, repeated binary"),
        new_path(spark, "print-lists"),
    )
    answered = sent.groupBy("owner").applyInPandas(answer, "owner long, sender long, bitmap binary")
    return sent.join(answered, ["owner", "sender"]).mapInArrow(suspects, "print long").distinct()


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row the group of texts equal to its own, white space aside.

    Tasks exchange compressed fingerprints to learn which may be repeated. Only
    texts with such a fingerprint are shuffled and grouped by their bytes, each
    task sending every different text once.

    Returns ``doc_id``; ``keep_id``, the smallest id of the group; ``group_size``
    in rows; ``kept``, whether the row has that id; ``text_sha256`` of the text
    with single spaces. A null text equals an empty one. A null id is larger than
    any other. Rows that repeat an id and a text are told apart by nothing and
    have the same result. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("doc_id"), one_space(F.col(text_column).cast("string")).alias("text"))
    fingerprint = F.shiftrightunsigned(F.xxhash64("text"), 64 - BITS).alias("print")
    prints = materialize(texts.select("doc_id", fingerprint, F.sha2("text", 256).alias("text_sha256")), new_path(spark, "prints"))

    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), prints.count() // 4_000_000)
    repeated = materialize(_repeated_prints(prints, owners), new_path(spark, "repeated-prints"))
    few = repeated.count() <= BROADCAST_ROWS
    suspects = texts.withColumn("print", fingerprint).join(F.broadcast(repeated) if few else repeated, "print", "left_semi")
    groups = (
        suspects.groupBy("text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    grouped = prints.join(materialize(groups, new_path(spark, "equal-texts")), "text_sha256", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
