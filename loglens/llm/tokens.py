"""Fast exact tokenization of whole texts inside Spark tasks.

A byte-level BPE never lets a token cross from a non-blank character to a
following blank. A text can therefore be cut at those places, and the ids of
its pieces, most of which come again and again, joined to the ids of the text.
"""

from __future__ import annotations

import functools
import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import zip_longest
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# White space as Unicode defines it, which is what the split patterns of BPE vocabularies mean by \s.
BLANK = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
ASCII_BLANK = re.compile(r"[\x20\x09-\x0D]")
PIECE = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
)
# What each byte is by itself: 1 a letter, 2 a digit, 3 white space, 4 a part of a longer character, 0 any other.
KIND = np.array([1 if c.isalpha() else 2 if c.isdigit() else 3 if c in BLANK else 0 for c in map(chr, range(128))] + [4] * 128, np.uint8)
LETTER, DIGIT, SPACE, PART = 1, 2, 3, 4
# Longer UTF-8 sequences that are white space, as numbers.
BLANK_PAIRS, BLANK_TRIPLES = ([int.from_bytes(b) for c in BLANK if len(b := c.encode()) == n] for n in (2, 3))


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in a vocabulary: printable
    Latin-1 characters stand for themselves, the others for 256, 257, ..."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def read_vocabulary(path: str) -> str:
    """The tokenizer file at ``path`` as text. It travels with the task, so
    that executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class PieceMemory(ABC):
    """Looks up something for every piece of whole texts, and works it out for
    new pieces only.

    The pieces of earlier texts are remembered, at most twice ``capacity`` of
    them. When these are full, only pieces that come again stay.
    """

    def __init__(self, capacity: int = 500_000):
        self._capacity = capacity
        self._known: dict[str, Any] = {}
        self._older: dict[str, Any] = {}

    def look_up(self, texts: list[str | None]) -> Iterator[Iterator[Any]]:
        """For each text what belongs to its pieces, in order; null has none."""
        pieces = [PIECE.findall(text) if text else [] for text in texts]
        self.remember(set().union(*pieces))
        return (map(self._known.__getitem__, p) for p in pieces)

    def remember(self, seen: set[str]) -> None:
        """Learn what is new among ``seen``, so that all of them are known."""
        new = seen.difference(self._known)
        if len(self._known) + len(new) > self._capacity:
            self._older, self._known = self._known, {}
            new = seen
        again = {p: self._older[p] for p in new.intersection(self._older)}
        self._known.update(again)
        self._known.update(self.learn(list(new.difference(again))))

    @abstractmethod
    def learn(self, pieces: list[str]) -> Iterator[tuple[str, Any]]:
        """Each piece with what belongs to it."""


def in_groups(pieces: list[str], most: int = 1000) -> Iterator[list[str]]:
    """Groups of pieces that are still the same pieces when joined to one text.
    Working on such a text costs less than working on each piece."""
    fit = [p for p in pieces if p[0] in BLANK and p[-1] not in BLANK]
    yield from (fit[i : i + most] for i in range(0, len(fit), most))
    yield from ([p] for p in pieces if p[0] not in BLANK or p[-1] in BLANK)


def cut_pieces(texts: list[str | None], added: regex.Pattern | None = None) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Pieces of all texts that no word of ``WORDS`` crosses, one after another,
    and the number of each text's. What ``added`` matches is a piece of its own.

    Texts are cut where an ASCII blank follows another character, and after
    ASCII letters and digits where something else follows.
    """
    encoded = [text.encode() if text else b"" for text in texts]
    joined = b"".join(encoded)
    data = np.frombuffer(joined, np.uint8)
    kinds = KIND[data]
    before, after = kinds[:-1], kinds[1:]
    ends_word = ((before == LETTER) | (before == DIGIT)) & (after != PART)
    cuts = np.flatnonzero((before != after) & (ends_word | (after == SPACE))) + 1
    # Longer characters can be blanks too, and blanks stay together.
    wide = np.flatnonzero(kinds[cuts - 1] == PART)
    pairs = data[cuts[wide] - 2].astype("u4") << 8 | data[cuts[wide] - 1]
    triples = data[cuts[wide] - 3].astype("u4") << 16 | pairs
    cuts = np.delete(cuts, wide[np.isin(pairs, BLANK_PAIRS) | np.isin(triples, BLANK_TRIPLES)])
    bounds = np.append(0, np.cumsum([*map(len, encoded)], dtype=np.int64))
    starts = np.zeros(len(joined) + 1, bool)
    starts[cuts] = starts[bounds] = True
    if added:
        for text, start in zip(texts, bounds.tolist(), strict=False):
            for match in added.finditer(text or ""):
                first = start + len(text[: match.start()].encode())
                last = first + len(match[0].encode())
                starts[first:last] = False
                starts[[first, last]] = True
    offsets = np.flatnonzero(starts)
    pieces = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined))
    return pieces, np.diff(np.searchsorted(offsets, bounds))


class PieceEncoder(PieceMemory):
    """Ids of whole texts, put together from the ids of their pieces."""

    def __init__(self, vocabulary: str, capacity: int):
        super().__init__(capacity)
        self._added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in json.loads(vocabulary).get("added_tokens", [])}
        contents = sorted(self._added, key=len, reverse=True)
        self._find_added = regex.compile("|".join(map(regex.escape, contents))) if contents else None

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers; null has none."""
        pieces, counts = cut_pieces(texts, self._find_added)
        # Most pieces come again in the same texts, so each is looked up once.
        distinct = pieces.dictionary_encode()
        names, index = distinct.dictionary.to_numpy(zero_copy_only=False).tolist(), distinct.indices.to_numpy()
        ids = [*map(self._known.get, names)]
        new = [i for i, known in enumerate(ids) if known is None]
        self.remember({names[i] for i in new})
        for i in new:
            ids[i] = self._known[names[i]]
        sizes = np.array([*map(len, ids)], np.int64) // 4
        lengths = sizes[index]
        data = np.frombuffer(b"".join(ids), "<u4")[ragged((np.cumsum(sizes) - sizes)[index], lengths)].tobytes()
        ends = (4 * np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]).tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    @abstractmethod
    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and the number for each."""

    def learn(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        yield from ((p, self._added[p]) for p in pieces if p in self._added)
        groups = [*in_groups([p for p in pieces if p not in self._added])]
        if not groups:
            return
        words = [w for group in groups for w in WORDS.findall("".join(group))]
        ids, counts = self.encode_words(words)
        # Words and pieces divide the same text, so each piece ends where a word does.
        pieces = [p for group in groups for p in group]
        final = np.searchsorted(np.cumsum([*map(len, words)]), np.cumsum([*map(len, pieces)]))
        stops = (4 * np.cumsum(counts)[final]).tolist()
        data = ids.astype("<u4").tobytes()
        yield from zip(pieces, map(data.__getitem__, map(slice, [0, *stops[:-1]], stops)), strict=True)


class LibraryEncoder(PieceEncoder):
    """Ids equal to those of the tokenizers library without added special
    tokens, truncation or padding.

    The library's model merges each new word once. A vocabulary that changes
    texts or divides them in another way gets whole texts.
    """

    def __init__(self, vocabulary: str, capacity: int = 300_000):
        super().__init__(vocabulary, capacity)
        # A task has one core. More threads would only take those of others, and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        definition = json.loads(vocabulary) | {"truncation": None, "padding": None}
        self._by_words = divides_plainly(definition)
        if self._by_words:
            definition |= {"pre_tokenizer": None, "added_tokens": []}
        self._tokenizer = Tokenizer.from_str(json.dumps(definition))
        # A byte-level vocabulary writes each byte of a token as one character.
        self._alphabet = dict(enumerate(byte_alphabet()))
        ids = self._tokenizer.get_vocab()
        self._sizes = np.zeros(max(ids.values()) + 1, np.int64)
        self._sizes[[*ids.values()]] = [*map(len, ids)]

    def _library_ids(self, texts: list, **how: bool) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False, **how)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if self._by_words:
            return super().encode(texts)
        return [ids.tobytes() for ids in self._library_ids([text or "" for text in texts])]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The byte FF, which no text has, divides the words while all are rewritten at once.
        data = "\udcff".join(words).encode(errors="surrogateescape")
        written = data.decode("latin-1").translate(self._alphabet).split(self._alphabet[0xFF])
        ids = np.concatenate(self._library_ids([written[i : i + 1000] for i in range(0, len(written), 1000)], is_pretokenized=True))
        last = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum([*map(len, written)]))
        return ids, np.diff(last, prepend=-1)


def divides_plainly(definition: dict) -> bool:
    """Whether a vocabulary divides unchanged texts into ``WORDS`` and merges their bytes."""
    division, model = definition["pre_tokenizer"] or {}, definition["model"]
    return (
        division.get("type") == "ByteLevel" and division.get("use_regex", True) and not division["add_prefix_space"]
        and not definition["normalizer"] and model["type"] == "BPE" and {*byte_alphabet()} <= model["vocab"].keys()
        and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in definition["added_tokens"])
    )


@functools.lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> LibraryEncoder:
    """The encoder of this Python worker, which keeps its pieces from task to task."""
    return LibraryEncoder(vocabulary)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most`` bytes in each, one
    row at least: what a task builds from a slice stays small. In the end, memory
    that Arrow holds for later is given back, as Python workers outlive tasks."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()


def parts(text: str | None, most: int = 1 << 20) -> Iterator[str]:
    """``text`` cut before ASCII white space into parts of about ``most``
    characters, so that words stay whole. Null has one empty part."""
    text, start = text or "", 0
    while len(text) - start > most and (cut := ASCII_BLANK.search(text, start + most)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def in_parts(texts: list[str | None]) -> Iterator[tuple[str, ...]]:
    """The first parts of all texts, then their second parts, and so on; texts
    that have no more are empty. Sums over the words of very long texts can be
    built from these in little memory."""
    return zip_longest(*map(parts, texts), fillvalue="")


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every (start, length), one after another."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return np.zeros(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
