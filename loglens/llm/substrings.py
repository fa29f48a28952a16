"""Long passages that documents share, found in a compacted de Bruijn graph."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.tokens import ragged, slices
from loglens.session import materialize, new_path

#: Words of the k-mers that mark a place in a text.
MARK = 8
BLANK_BYTE = np.isin(np.arange(256), [32, *range(9, 14)])
LETTERS, WORDS = 0x9E3779B97F4A7C15 | 5, 0xD6E8FEB86659FD93 | 5


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of a number, modulo 2**64, from 1 on."""
    width = 1 + int(size**0.5)

    def few(factor: int) -> np.ndarray:
        return np.cumprod(np.append(np.uint64(1), np.full(width - 1, factor % (1 << 64), "u8")), dtype="u8")

    return np.multiply.outer(few(pow(base, width, 1 << 64)), few(base)).ravel()[:size]


def _mix(values: np.ndarray) -> np.ndarray:
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ values >> np.uint64(33)) * np.uint64(factor)
    return values ^ values >> np.uint64(33)


#: Other values for letters than their bytes.
OTHER = _mix(np.arange(1, 257, dtype="u8"))


class Hasher:
    """Hashes of any span of a sequence, each from two sums."""

    def __init__(self, values: np.ndarray, base: int):
        self._inverse = _powers(pow(base, -1, 1 << 64), len(values) + 1)
        self._sums = np.append(np.uint64(0), np.cumsum(values * _powers(base, len(values)), dtype="u8"))

    def span(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _mix((self._sums[stops] - self._sums[starts]) * self._inverse[starts] + (stops - starts).astype("u8"))


class Words:
    """The words of some texts in one sequence: where they lie, whose they are,
    their hashes, and hashers over letters and words."""

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").encode() for t in texts]
        self.data = b" ".join([*parts, b""])
        raw = np.frombuffer(self.data, np.uint8)
        blank = np.append(True, BLANK_BYTE[raw])
        self.starts = np.flatnonzero(blank[:-1] & ~blank[1:])
        self.stops = np.flatnonzero(~blank[:-1] & blank[1:])
        begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
        #: The first word of each text, and the end of the last.
        self.first = np.searchsorted(self.starts, begins)
        self.text = np.repeat(np.arange(len(parts)), np.diff(self.first))
        self.letters = Hasher(raw.astype("u8") + np.uint64(1), LETTERS)
        self.values = self.letters.span(self.starts, self.stops)
        self.hasher = Hasher(self.values, WORDS)

    @functools.cached_property
    def second(self) -> Hasher:
        """A hasher over words that starts from other values for letters, so its
        hashes are independent of the first one's."""
        letters = Hasher(OTHER[np.frombuffer(self.data, np.uint8)], LETTERS)
        return Hasher(letters.span(self.starts, self.stops), WORDS)


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the first least value in every run of ``width``."""
    at, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        covered += step
    return at


def paths(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Divide all windows of ``window`` words into paths.

    Each window is marked by the k-mer in it whose hash is least, so equal
    windows have equal marks wherever they stand. Neighbouring windows with the
    same mark make a path. Returns for each path its text, first window,
    windows, hash of the mark, and two independent hashes of all its words.
    """
    total = len(words.starts)
    if total < window:
        return (*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, "u8")] * 3)
    kmers = np.arange(total - MARK + 1)
    hashes = words.hasher.span(kmers, kmers + MARK)
    marks = _least_of_each(hashes, window - MARK + 1)
    inside = np.flatnonzero(words.text[: total - window + 1] == words.text[window - 1 :])
    marks = marks[inside]
    starts = np.flatnonzero((np.diff(marks, prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
    counts = np.diff(np.append(starts, len(inside)))
    first, mark = inside[starts], marks[starts]
    content, second = (h.span(first, first + counts + window - 1) for h in (words.hasher, words.second))
    return words.text[first], first - words.first[words.text[first]], counts, hashes[mark], _mix(content + (mark - first).astype("u8")), second


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _shared_windows(texts: DataFrame, window: int) -> DataFrame:
    """Runs of windows (``doc_id``, ``copy``, ``first``, ``windows``) whose words
    also stand in a document with a smaller id."""
    spark = texts.sparkSession
    span = ["mark", "content", "second"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            text, first, counts, mark, content, second = paths(Words(batch["text"].to_pylist()), window)
            columns = [batch["doc_id"].take(pa.array(text)), batch["copy"].take(pa.array(text)), pa.array(first), pa.array(counts), _signed(mark), _signed(content), _signed(second)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "first", "windows", "mark", "content", "second"])

    found = texts.mapInArrow(find, "doc_id long, copy int, first long, windows long, mark long, content long, second long")
    # Marks of one document only are not repeated. They are the most by far.
    # What is joined below is written first each time: only a join of two shuffled
    # inputs can split a mark that very many documents have.
    shared = found.groupBy("mark").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    shared = materialize(shared.select("mark"), new_path(spark, "shared-marks"))
    found = materialize(found.join(shared, "mark"), new_path(spark, "shared-paths"))

    # Equal paths compact to one, which belongs to the smallest id. Where other
    # paths lead through the same mark, the graph branches.
    compact = materialize(found.groupBy(*span).agg(F.min("doc_id").alias("owner")), new_path(spark, "compact-paths"))
    branches = compact.groupBy("mark").agg(F.min("owner").alias("least"), F.max("owner").alias("most")).where("least < most").select("mark", F.lit(True).alias("branches"))
    branches = materialize(branches, new_path(spark, "branches"))
    judged = found.join(compact.join(branches, "mark", "left"), span).select(
        "doc_id", "copy", "first", "windows", "mark", (F.col("doc_id") > F.col("owner")).alias("repeated"), "branches"
    )
    judged = materialize(judged.where("repeated or branches"), new_path(spark, "judged-paths"))

    # A path that is the first of its kind can still share single windows with
    # other branches. Only there are windows compared one by one.
    open_paths = judged.where("not repeated").groupBy("doc_id", "copy").agg(F.collect_set(F.struct("first", "windows", "mark")).alias("paths"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            words, lists = Words(batch["text"].to_pylist()), batch["paths"]
            text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            first, windows, mark = (lists.flatten().field(i).to_numpy() for i in range(3))
            at = ragged(first, windows)
            text, mark = np.repeat(text, windows), np.repeat(mark, windows)
            start = at + words.first[text]
            columns = [batch["doc_id"].take(pa.array(text)), batch["copy"].take(pa.array(text)), pa.array(at), pa.array(mark)]
            columns += [_signed(h.span(start, start + window)) for h in (words.hasher, words.second)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "first", "mark", "content", "second"])

    single = materialize(
        texts.join(open_paths.hint("shuffle_hash"), ["doc_id", "copy"]).mapInArrow(expand, "doc_id long, copy int, first long, mark long, content long, second long"),
        new_path(spark, "single-windows"),
    )
    owners = single.groupBy(*span).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("most")).where("owner < most")
    repeated = single.join(materialize(owners, new_path(spark, "window-owners")), span).where("doc_id > owner")
    return judged.where("repeated").select("doc_id", "copy", "first", "windows").union(
        repeated.select("doc_id", "copy", "first", F.lit(1).cast("long"))
    )


def remove_repeats(
    docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """Remove every word that is part of ``window`` successive words which also
    stand in a document with a smaller id. All texts are judged as they came.

    Windows are the edges of a de Bruijn graph of word sequences. Runs of them
    that share a mark are compacted to one row, about a twentieth of the words,
    before anything is shuffled; whole runs are then judged at once, and single
    windows only where the graph branches. Spans are compared by 128 bits of
    hashes over all their words and traced by document and position.

    Returns ``doc_id``; ``text``, the words that stay, joined by one space, or
    the text as it was if all stay; ``n_words``; ``n_removed``; and, if columns to
    ``carry`` are named, ``carried``, a struct of them. Words are separated by ASCII white space. A null text has no words and stays null. A
    row with a null id is compared with none and keeps its words. Rows that
    repeat an id are never compared with each other. Other columns are ignored.
    """
    text = F.col(text_column).cast("string")
    # ``copy`` tells apart rows with the same id and other texts.
    keys = [F.col(id_column).cast("long").alias("doc_id"), F.hash(text).alias("copy"), text.alias("text")]
    rest = [F.struct(*[F.col(c) for c in carry]).alias("carried")] if carry else []
    texts = docs.select(*keys, *rest)
    shared = _shared_windows(docs.select(*keys).where("doc_id is not null and text is not null"), window)
    # As sets: rows that repeat an id and its text find the same runs, each as often as there are such rows.
    runs = shared.groupBy("doc_id", "copy").agg(F.collect_set(F.struct("first", "windows")).alias("runs"))
    joined = texts.join(runs.hint("shuffle_hash"), ["doc_id", "copy"], "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, counts, removed = [], [], []
            runs = batch["runs"]
            ends = np.cumsum(runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            first, windows = (runs.flatten().field(i).to_numpy() for i in range(2))
            begin = 0
            for text, end in zip(batch["text"].to_pylist(), ends, strict=True):
                words = (text or "").encode().split()
                counts.append(len(words))
                if begin == end:
                    kept.append(text)
                    removed.append(0)
                    continue
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, first[begin:end], 1)
                np.add.at(edges, first[begin:end] + windows[begin:end] + window - 1, -1)
                stay = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
                kept.append(b" ".join([words[i] for i in stay]).decode())
                removed.append(len(words) - len(stay))
                begin = end
            columns = [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            others = batch.drop_columns(["text", "runs"])
            yield pa.RecordBatch.from_arrays([*columns, *others.columns], ["text", "n_words", "n_removed", *others.schema.names])

    added = T.StructType().add("text", "string").add("n_words", "long").add("n_removed", "long")
    given = joined.select("text", "runs", "doc_id", *(["carried"] if carry else []))
    return given.mapInArrow(remove, T.StructType(added.fields + given.schema.fields[2:]))
