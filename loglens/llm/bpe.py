"""Byte-level BPE as rounds of array operations over many words at once."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.tokens import PieceEncoder, byte_alphabet, ragged, read_vocabulary, slices

NO_MERGE = np.iinfo(np.int64).max


class MergeTable:
    """The merges of a vocabulary, for many words at a time."""

    def __init__(self, vocabulary: str):
        parsed = json.loads(vocabulary)
        ids: dict[str, int] = parsed["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        alphabet = byte_alphabet()
        self.added = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.base = max([*ids.values(), *self.added.values()]) + 1
        self.symbols = np.array([ids[c] for c in alphabet], np.int64)
        pairs = np.array([ids[a] * self.base + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        byte_of = {c: b for b, c in enumerate(alphabet)}
        self.contents = [b""] * self.base
        for token, i in ids.items():
            self.contents[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in self.added.items():
            self.contents[i] = token.encode()

    def _ranks_of(self, symbols: np.ndarray, last: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The rank of the merge with the right neighbour, for the symbols at ``places``."""
        keys = symbols[places] * self.base + symbols[np.minimum(places + 1, len(symbols) - 1)]
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & ~last[places], self.ranks[at], NO_MERGE)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and the number for each.

        The symbols of all words lie in one array. Each round merges, in every
        word, the pair of the lowest rank wherever it occurs, from left to
        right. Words without a pair left are finished and leave the array. Only
        merged symbols and their left neighbours are ranked again.
        """
        if not len(self.pairs):
            return self.symbols[np.frombuffer(b"".join(words), np.uint8)], np.array([len(w) for w in words], np.int64)
        symbols = self.symbols[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        last = np.append(word[1:] != word[:-1], True)[: len(word)]
        ranks = self._ranks_of(symbols, last, np.arange(len(symbols)))
        done_symbols, done_words = [], []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            open_ = lowest != NO_MERGE
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            symbols, word, last, ranks, lowest = (a[open_] for a in (symbols, word, last, ranks, lowest))
            # Of pairs that overlap, as in "aaa", every second one merges.
            merges = np.flatnonzero(ranks == lowest)
            index = np.arange(len(merges))
            begins = np.maximum.accumulate(np.where(np.diff(merges, prepend=-2) != 1, index, 0))
            merges = merges[(index - begins) % 2 == 0]
            symbols[merges] = self.merged[ranks[merges]]
            last[merges] = last[merges + 1]
            changed = np.zeros(len(symbols), bool)
            changed[merges] = True
            keep = np.ones(len(symbols), bool)
            keep[merges + 1] = False
            symbols, word, last, ranks, changed = (a[keep] for a in (symbols, word, last, ranks, changed))
            changed[:-1] |= changed[1:]
            places = np.flatnonzero(changed)
            ranks[places] = self._ranks_of(symbols, last, places)
        word = np.concatenate([np.zeros(0, np.int64), *done_words])
        order = np.argsort(word, kind="stable")
        ids = np.concatenate([np.zeros(0, np.int64), *done_symbols])[order]
        return ids, np.bincount(word, minlength=len(words))


class MergeEncoder(PieceEncoder):
    """Whole texts by a ``MergeTable``. Fewer pieces are remembered than by
    default, as a task that also decodes has two Python workers to hold."""

    def __init__(self, vocabulary: str, capacity: int = 150_000):
        super().__init__(vocabulary, capacity)
        self._table = MergeTable(vocabulary)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self._table.encode_words([w.encode() for w in words])


class Decoder:
    """Texts from ids: the bytes of all tokens are gathered in one step."""

    def __init__(self, vocabulary: str):
        contents = MergeTable(vocabulary).contents
        self._bytes = np.frombuffer(b"".join(contents), np.uint8)
        self._lengths = np.array([len(c) for c in contents], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        lengths = self._lengths[ids]
        data = self._bytes[ragged(self._starts[ids], lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


@functools.lru_cache(maxsize=2)
def merge_encoder(vocabulary: str) -> MergeEncoder:
    """The encoder of this Python worker, which keeps its pieces from task to task."""
    return MergeEncoder(vocabulary)


@functools.lru_cache(maxsize=2)
def decoder(vocabulary: str) -> Decoder:
    return Decoder(vocabulary)


def encode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every whole text.

    ``vocabulary`` is the path of a byte-level BPE file of the tokenizers
    library, whose ids these equal; added tokens that stand in a text count as
    such. A null or empty text has no ids. Every row is encoded by itself,
    repeated ones and those with a null id too; other columns are ignored.
    """
    definition = read_vocabulary(vocabulary)
    selected = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            ids = merge_encoder(definition).encode(batch["text"].to_pylist())
            ends = np.append(0, np.cumsum([len(x) // 4 for x in ids])).astype("i4")
            values = np.frombuffer(b"".join(ids), "<u4").astype("i4")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])

    return selected.mapInArrow(run, f"doc_id {selected.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``encoded`` (``doc_id``, ``ids``) with ``text``, the decoded
    ids, special tokens included. Null ids give an empty text."""
    definition = read_vocabulary(vocabulary)
    selected = encoded.select("doc_id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = batch["ids"]
                counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = decoder(definition).decode(ids.flatten().to_numpy(zero_copy_only=False), counts)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return selected.mapInArrow(run, f"doc_id {selected.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
