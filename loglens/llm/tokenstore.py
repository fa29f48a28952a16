"""Token files as wavelet matrices: compressed, yet searchable."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.files import read_file, write_file
from loglens.llm.tokens import library_encoder, read_vocabulary, slices
from loglens.session import materialize

MAGIC = b"WVLT0001"


class BitPlane:
    """Bits with rank and select in little time."""

    def __init__(self, packed: bytes, size: int):
        self.size = size
        self._words = np.frombuffer(packed.ljust(-(-size // 64) * 8 + 8, b"\0"), "<u8")
        self._before = np.append(0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64))
        self.zeros = size - int(self._before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self._words.view(np.uint8), count=self.size, bitorder="little").astype(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self._words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        """Rank: the number of ones before each position."""
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[at >> 6] + np.bitwise_count(self._words[at >> 6] & mask)

    def select(self, bit: bool, nth: np.ndarray) -> np.ndarray:
        """The position of each nth one or zero, counted from 0."""
        before = self._before if bit else np.arange(len(self._before)) * 64 - self._before
        word = np.searchsorted(before, nth, side="right") - 1
        bits = np.unpackbits(self._words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        return word * 64 + (np.cumsum(bits, axis=1) <= (nth - before[word])[:, None]).sum(axis=1)


class WaveletMatrix:
    """A sequence of ids as one plane per bit, highest first. Before each
    further plane, the ids with a zero in this one move to the front."""

    def __init__(self, size: int, planes: list[BitPlane]):
        self.size, self._planes = size, planes

    @staticmethod
    def planes_of(ids: np.ndarray) -> list[bytes]:
        planes, levels = [], int(ids.max(initial=1)).bit_length()
        ids = ids.astype("u2" if levels <= 16 else "u4")
        for bit in reversed(range(levels)):
            ones = (ids >> ids.dtype.type(bit) & ids.dtype.type(1)).astype(bool)
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            # On random bits, compress() takes a third of the time of ids[ones].
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return planes

    def all(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.size, "u2" if len(self._planes) <= 16 else "u4")
        for bit, plane in enumerate(reversed(self._planes)):
            ones, moved = plane.bits(), ids
            ids = np.empty_like(moved)
            ids[np.flatnonzero(~ones)] = moved[: plane.zeros]
            ids[np.flatnonzero(ones)] = moved[plane.zeros :] | ids.dtype.type(1 << bit)
        return ids.astype("u4")

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at some positions."""
        at, ids = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for plane in self._planes:
            ones, before = plane.get(at), plane.ones_before(at)
            ids = ids << np.uint32(1) | ones.astype(np.uint32)
            at = np.where(ones, plane.zeros + before, at - before)
        return ids

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences before ``end`` lie after the last plane."""
        if token < 0 or token >> len(self._planes):
            return 0, 0
        span = np.array([0, end])
        for plane, bit in zip(self._planes, reversed(range(len(self._planes))), strict=True):
            ones = plane.ones_before(span)
            span = plane.zeros + ones if token >> bit & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs, in all or before a position."""
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def occurrences(self, token: int) -> np.ndarray:
        """The positions of a token, ascending."""
        at = np.arange(*self._range(token, self.size))
        for bit, plane in enumerate(reversed(self._planes)):
            one = bool(token >> bit & 1)
            at = plane.select(one, at - plane.zeros * one)
        return at


def to_file(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A shard: magic, header length, JSON header, then sections compressed
    with Zstandard: document ids, their lengths, and each bit-plane."""
    sections = [doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(), *WaveletMatrix.planes_of(ids)]
    packed = [pa.compress(s, codec="zstd", asbytes=True) for s in sections]
    header = {"documents": len(doc_ids), "tokens": len(ids), "sections": [[len(s), len(p)] for s, p in zip(sections, packed, strict=True)]}
    head = json.dumps(header).encode()
    return b"".join([MAGIC, len(head).to_bytes(4, "little"), head, *packed])


def from_file(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """The document ids, their lengths and the tokens of a shard."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    at = 12 + int.from_bytes(data[8:12], "little")
    header, sections = json.loads(data[12:at]), []
    for size, packed in header["sections"]:
        sections.append(pa.decompress(data[at : at + packed], decompressed_size=size, codec="zstd", asbytes=True) if size else b"")
        at += packed
    planes = [BitPlane(s, header["tokens"]) for s in sections[2:]]
    return np.frombuffer(sections[0], "<i8"), np.frombuffer(sections[1], "<i8"), WaveletMatrix(header["tokens"], planes)


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int = 2,
    shard_tokens: int = 1 << 22,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every text, append ``end_id`` and write all ids under
    ``folder`` in ascending order of the integer document id.

    Documents are dealt out by ranges of ids. Each task writes a file for every
    ``shard_tokens`` ids or a little more; a document is never divided. Returns
    the list of files, saved in ``folder`` too: ``path``, ``part`` and
    ``number``, which order them, ``documents``, ``tokens``.

    A null text has only its end id. Rows whose id is null are left out, as they
    have no place in the order. Rows that repeat an id lie side by side. Other
    columns are ignored. An empty table gives no files.
    """
    definition = read_vocabulary(vocabulary)
    end = np.array([end_id], "<u4").tobytes()
    selected = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ordered = selected.where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(definition), TaskContext.get().partitionId()
        doc_ids: list[int] = []
        tokens: list[bytes] = []
        size = number = 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(tokens), "<u4")
            data = to_file(np.array(doc_ids, np.int64), np.array([len(t) // 4 for t in tokens], np.int64), ids)
            path = write_file(folder, f"tokens-{part:06d}-{number:04d}", ".wvlt", data)
            return pa.RecordBatch.from_pylist([{"path": path, "part": part, "number": number, "documents": len(doc_ids), "tokens": len(ids)}])

        for batch in slices(batches, "text", 1 << 22):
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist()), strict=True):
                doc_ids.append(doc)
                tokens.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= shard_tokens:
                    yield shard()
                    doc_ids, tokens, size, number = [], [], 0, number + 1
        if doc_ids:
            yield shard()

    written = ordered.mapInArrow(run, "path string, part long, number long, documents long, tokens long")
    return materialize(written, f"{folder}/files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` (the ids of all
    documents before it), ``n_tokens`` and ``tokens``, its ids as little-endian
    unsigned 32-bit integers."""
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file of millions of ids, so one task can add up their sizes.
    placed = files.select("path", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                doc_ids, lengths, matrix = from_file(read_file(path))
                ends = np.cumsum(lengths)
                tokens = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(np.append(0, ends * 4).astype("i8")), pa.py_buffer(matrix.all().astype("<u4"))]
                )
                columns = [pa.array(doc_ids), pa.array(start + ends - lengths), pa.array(lengths), tokens.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "tokens"])

    # With a number, the few small rows aren't gathered into one task again.
    return placed.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, tokens binary")
