"""Packing of documents into training sequences of several lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tokens import library_encoder, read_vocabulary, slices

SIZES = (256, 512, 1024, 2048)
#: Training steps that a task keeps back, to deal its last windows among them.
HELD = 8


class Piece(NamedTuple):
    """A run of one document's ids, little-endian unsigned 32-bit."""

    doc: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: 4 * length], self.ids[4 * length :]
        return self._replace(ids=head), self._replace(start=self.start + length, ids=tail)

    @property
    def length(self) -> int:
        return len(self.ids) // 4


class Pool:
    """Pieces that wait for a place, by length."""

    def __init__(self, pieces: list[Piece]):
        self._pieces = sorted(pieces, key=lambda p: p.length)
        self._lengths = [p.length for p in self._pieces]

    def __len__(self) -> int:
        return len(self._pieces)

    def _pop(self, i: int) -> Piece:
        del self._lengths[i]
        return self._pieces.pop(i)

    def longest(self) -> Piece:
        return self._pop(-1)

    def fitting(self, room: int) -> Piece:
        """The longest piece that fits; if none does, the start of the shortest."""
        if i := bisect_right(self._lengths, room):
            return self._pop(i - 1)
        head, tail = self._pop(0).cut(room)
        at = bisect_left(self._lengths, tail.length)
        self._pieces.insert(at, tail)
        self._lengths.insert(at, tail.length)
        return head


def fill_windows(pieces: list[Piece], sizes: Sequence[int]) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, and the pieces left over, which together are shorter than
    the longest window.

    A piece longer than the longest size fills windows of its own. Every other
    piece goes to the tier of the smallest size that holds it. Tiers are packed
    from the longest down; the gap beside a piece is filled with the longest
    shorter pieces that fit, and its last tokens with the start of another.
    """
    windows, waiting = [], []
    for piece in pieces:
        while piece.length > sizes[-1]:
            head, piece = piece.cut(sizes[-1])
            windows.append([head])
        waiting.append(piece)
    pool = Pool(waiting)
    while len(pool):
        window = [pool.longest()]
        room = sizes[bisect_left(sizes, window[0].length)] - window[0].length
        while room and len(pool):
            window.append(pool.fitting(room))
            room -= window[-1].length
        if room:
            return windows, window
        windows.append(window)
    return windows, []


def deal_steps(windows: list[list[Piece]], step_tokens: int) -> list[int]:
    """A training step for each window. Windows are dealt out by length in
    turns that run to and fro, so steps hold nearly equal numbers of tokens and
    of each length, and cost nearly the same attention."""
    lengths = np.array([sum(p.length for p in w) for w in windows])
    steps = max(1, round(lengths.sum() / step_tokens))
    turn, place = np.divmod(np.arange(len(windows)), steps)
    dealt = np.empty(len(windows), np.int64)
    dealt[np.argsort(-lengths, kind="stable")] = np.where(turn % 2, steps - 1 - place, place)
    return dealt.tolist()


def hold_back(windows: list[list[Piece]], step_tokens: int) -> tuple[list[list[Piece]], list[list[Piece]]]:
    """Windows that fill whole steps, and those to be dealt later: ``HELD``
    steps and what fills none, with as many of each length in proportion."""
    lengths = np.array([sum(p.length for p in w) for w in windows], np.int64)
    ready = lengths.sum() // step_tokens - HELD
    if ready <= 0:
        return [], windows
    share = ready * step_tokens / lengths.sum()
    chosen = np.empty(len(windows), bool)
    chosen[np.argsort(-lengths, kind="stable")] = np.diff(np.floor(np.arange(len(windows) + 1) * share)) > 0
    return [w for w, c in zip(windows, chosen, strict=True) if c], [w for w, c in zip(windows, chosen, strict=True) if not c]


def pack(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = 1,
    sizes: Sequence[int] = SIZES,
    step_tokens: int = 1 << 17,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every text, append ``end_id`` and pack the ids into sequences
    whose lengths are exactly one of ``sizes``. Only the last sequence of a
    task can be shorter, and is to be padded to the longest size.

    ``vocabulary`` is the path of a tokenizers file. Each task packs the rows
    it reads, without a shuffle, a few megabytes of text at a time, so neither
    one frequent source nor one long text needs more memory elsewhere. ``docs``
    should come from storage, where a repeated task reads the same rows again.

    Returns one row per piece: ``doc_id``; ``start``, the document's ids before
    it; ``length``; ``tokens``, its ids as little-endian unsigned 32-bit
    integers; ``doc_tokens``, the ids of the document; ``sequence_id`` and
    ``offset`` there; ``sequence_tokens``; ``step_id``, a group of sequences
    for one training step. The steps of a task hold nearly equal numbers of
    tokens, about ``step_tokens`` if it has several.

    A null or empty text has only its end id. Rows with a null or repeated id
    are packed as documents of their own. Other columns are ignored. An empty
    table gives no rows.
    """
    sizes = tuple(sorted(sizes))
    definition = read_vocabulary(vocabulary)
    end = np.array([end_id], "<u4").tobytes()
    selected = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    id_type = selected.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start long, length long, tokens binary, doc_tokens long,"
        " sequence_id long, offset long, sequence_tokens long, step_id long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition)
        first = TaskContext.get().partitionId() << 36
        left: list[Piece] = []
        held: list[list[Piece]] = []
        sequences = steps = 0
        kind = pa.int64()

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequences, steps
            out = []
            dealt = deal_steps(windows, step_tokens)
            for window, step in zip(windows, dealt, strict=True):
                total, offset = sum(p.length for p in window), 0
                for p in window:
                    out.append((p.doc, p.start, p.length, p.ids, p.doc_tokens, first + sequences, offset, total, first + steps + step))
                    offset += p.length
                sequences += 1
            steps += max(dealt) + 1
            types = [kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

        for batch in slices(batches, "text"):
            kind = batch["doc_id"].type
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist()), strict=True):
                left.append(Piece(doc, 0, ids + end, len(ids) // 4 + 1))
            windows, left = fill_windows(left, sizes)
            windows, held = hold_back(held + windows, step_tokens)
            if windows:
                yield rows(windows)
        if left:
            held.append(left)
        if held:
            yield rows(held)

    return selected.mapInArrow(run, schema)
