"""Stretches of text that repeat the same few words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tokens import slices


def _shifted(numbers: np.ndarray, by: int) -> np.ndarray:
    return np.append(numbers[by:], np.full(min(by, len(numbers)), -1))


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers that stands in several places, equal
    for equal pairs; -1 for all others."""
    joined = np.full(len(left), -1)
    at = np.flatnonzero((left >= 0) & (right >= 0))
    if len(at):
        _, pair, counts = np.unique(left[at] * (right.max() + 1) + right[at], return_inverse=True, return_counts=True)
        again = counts[pair] > 1
        joined[at[again]] = pair[again]
    return joined


def _equal(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words are the same from places ``a`` and ``b`` on (a < b), going by ``step`` 1 or -1."""
    total, width = 0, 32
    while room := min(width, len(words) - b - total if step > 0 else a + 1 - total):
        i, j = a + step * total, b + step * total
        span = lambda k: words[k : k + room] if step > 0 else words[k - room + 1 : k + 1][::-1]
        other = np.flatnonzero(span(i) != span(j))
        if len(other):
            return total + int(other[0])
        total += room
        width *= 2
    return total


def find_runs(words: np.ndarray, text: np.ndarray, least_length: int = 6, copies: int = 4) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period.

    ``words`` are numbers, ``text`` says whose each word is, in ascending order.
    A run is as long as its period lasts, at least ``least_length`` words and
    ``copies`` periods, which must be 3 or more.

    Periods are searched from p to 2p at a time. A run of such a period or a
    longer one is so long that the first k words, for the k below, come again one
    period later. As k is no less than the period, they don't come again before.
    So only neighbouring occurrences of a k-gram in a text are seeds. A seed is extended in both directions, unless
    an earlier one with the same lag has covered it.
    """
    if copies < 3:
        raise ValueError("copies must be 3 or more")
    runs, covered = [], {}
    if not len(words):
        return runs
    # Equal words of different texts get different numbers, so nothing below crosses from text to text.
    own = np.unique(text * (words.max() + 1) + words, return_inverse=True)[1]
    grams, width, period = np.where(np.bincount(own)[own] > 1, own, -1), 1, 1
    while (grams >= 0).any():
        # The overlap of a run with itself falls with its period as long as least_length decides, and grows from there.
        turn = least_length // copies
        k = min(max(least_length, copies * q) - q for q in (max(period, turn), max(period, turn + 1)))
        while 2 * width <= k:
            grams, width = _join(grams, _shifted(grams, width)), 2 * width
        seeds = _join(grams, _shifted(grams, k - width)) if k > width else grams
        at = np.flatnonzero(seeds >= 0)
        at = at[np.argsort(seeds[at], kind="stable")]
        lags = np.diff(at)
        near = np.flatnonzero((seeds[at[:-1]] == seeds[at[1:]]) & (lags >= period) & (lags < 2 * period))
        near = near[np.argsort(at[near])]
        for i, lag in zip(at[near].tolist(), lags[near].tolist(), strict=True):
            if i < covered.get(lag, 0):
                continue
            start = i - _equal(own, i - 1, i + lag - 1, -1)
            covered[lag] = i + _equal(own, i, i + lag, 1)
            length = covered[lag] + lag - start
            if length >= max(least_length, copies * lag):
                runs.append((start, length, lag))
        period *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse_runs(docs: DataFrame, least_length: int = 6, copies: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every run of words that repeats with a period, and keep one period of it.

    A run has at least ``least_length`` words and ``copies`` (3 or more) periods.
    Every text is searched whole, in the task that reads it, in time that grows
    with its length, whatever repeats in it.

    Returns ``doc_id``; ``n_words``; ``runs``, structs of ``start`` (a word's number
    from 0), ``length`` and smallest ``period``, by start and period; ``text``, the
    words that stay, joined by one space. A word goes if it is in any run after
    that run's first period. Words are separated by ASCII white space. A null text
    has no words and becomes an empty one. Rows with null or repeated ids are
    searched like any other. Other columns are ignored. An empty table gives no
    rows.
    """
    selected = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            parts = pc.ascii_split_whitespace(batch["text"])
            words, text = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
            full = pc.greater(pc.binary_length(words), 0)
            words, text = words.filter(full), text[full.to_numpy(zero_copy_only=False)]
            runs = np.array(find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), text, least_length, copies), np.int64).reshape(-1, 3)
            start, length, period = runs.T
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, start + period, 1)
            np.add.at(gone, start + length, -1)
            stay = np.cumsum(gone[:-1]) == 0
            bounds = np.arange(batch.num_rows + 1)
            first = np.searchsorted(text, bounds)
            offsets = lambda owners: pa.array(np.searchsorted(owners, bounds).astype(np.int32))
            owner = text[start]
            found = pa.StructArray.from_arrays([pa.array(c) for c in (start - first[owner], length, period)], ["start", "length", "period"])
            kept = pa.ListArray.from_arrays(offsets(text[stay]), words.filter(pa.array(stay)))
            columns = [batch["doc_id"], pa.array(np.diff(first)), pa.ListArray.from_arrays(offsets(owner), found), pc.binary_join(kept, " ")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    id_type = selected.schema["doc_id"].dataType.simpleString()
    return selected.mapInArrow(run, f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
