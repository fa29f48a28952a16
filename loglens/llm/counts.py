"""Token counts of texts, without their token ids."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.tokens import BLANK, PIECE, PieceMemory, in_groups, read_vocabulary, slices

#: Where a text can be divided: no token reaches from a non-blank character to a blank.
CUT = re.compile(f"(?<=[^{BLANK}])(?=[{BLANK}])")
#: Heap entries hold the rank of a pair above this many bits, and its place below.
PLACE = 40


class PairMerger:
    """The merges of a byte-pair vocabulary, applied to one word at a time."""

    def __init__(self, model: dict):
        strange = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        if model["type"] != "BPE" or strange:
            raise ValueError(f"not a plain byte-pair vocabulary: {model['type']} {strange}")
        ids, self._suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._ids = ids
        self._ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._merged = [ids[a + b] for a, b in pairs]

    def count(self, word: str) -> int:
        """Tokens of ``word``: its symbols less its merges. A symbol that the
        vocabulary lacks gives no token.

        Always merges the pair of the lowest rank, and of these the first. The
        symbols are a linked list, so a merge touches its neighbours only. Heap
        entries of pairs that are gone stay until they are popped.
        """
        symbols = [*map(self._ids.get, word[:-1]), self._ids.get(word[-1:] + self._suffix)]
        if None in symbols:
            symbols = [s for s in symbols if s is not None]
        end = left = len(symbols)
        rank_of = self._ranks.get
        # The rank of each symbol and the one after it, None if they don't merge.
        ranks = [*map(rank_of, zip(symbols, symbols[1:], strict=False)), None]
        heap = [rank << PLACE | i for i, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        after, before = [*range(1, end + 1)], [*range(-1, end)]
        while heap:
            entry = heappop(heap)
            rank, i = entry >> PLACE, entry & (1 << PLACE) - 1
            if ranks[i] != rank:
                continue
            symbols[i] = merged = self._merged[rank]
            j = after[i]
            ranks[j] = None
            after[i] = k = after[j]
            before[k] = i
            left -= 1
            ranks[i] = right = rank_of((merged, symbols[k])) if k < end else None
            if right is not None:
                heappush(heap, right << PLACE | i)
            if i and (h := before[i]) >= 0:
                ranks[h] = pair = rank_of((symbols[h], merged))
                if pair is not None:
                    heappush(heap, pair << PLACE | h)
        return left


class TokenCounter(PieceMemory):
    """Counts the tokens of whole texts as the tokenizers library gives them
    without added tokens, truncation or padding. The strings of the vocabulary's
    added tokens count as one token each wherever they stand in a text."""

    def __init__(self, vocabulary: str, capacity: int = 200_000):
        super().__init__(capacity)
        definition = json.loads(vocabulary)
        added = definition["added_tokens"]
        for token in added:
            if token["normalized"] or token["single_word"] or token["lstrip"] or token["rstrip"] or PIECE.findall(token["content"]) != [token["content"]]:
                raise ValueError(f"added token {token['content']!r} depends on the text around it")
        contents = sorted((re.escape(t["content"]) for t in added), key=len, reverse=True)
        self._added = re.compile("|".join(contents) or r"(?!)")
        library = Tokenizer.from_str(vocabulary)
        self._normalize = library.normalizer.normalize_str if library.normalizer else str
        self._words = library.pre_tokenizer.pre_tokenize_str
        self._of_word = functools.lru_cache(capacity)(PairMerger(definition["model"]).count)

    def _count_piece(self, piece: str) -> int:
        parts = self._added.split(piece)
        return len(parts) - 1 + sum(self._of_word(word) for part in parts if part for word, _ in self._words(self._normalize(part)))

    def learn(self, pieces: list[str]) -> Iterator[tuple[str, int]]:
        for group in in_groups(pieces):
            text = self._normalize("".join(group))
            cuts = [m.start() for m in CUT.finditer(text)]
            if len(cuts) != len(group) - 1 or self._added.search(text):
                yield from zip(group, map(self._count_piece, group), strict=True)
                continue
            words = self._words(text)
            owner = np.searchsorted(cuts, [start for _, (start, _) in words], side="right")
            counts = np.bincount(owner, [self._of_word(word) for word, _ in words], len(group))
            yield from zip(group, counts.astype(int).tolist(), strict=True)

    def count(self, texts: list[str], most: int = 1 << 20) -> list[int]:
        """Tokens of each text. Long texts are worked on in parts of about ``most`` characters."""
        totals = []
        for text in texts:
            total = start = 0
            while len(text) - start > most and (cut := CUT.search(text, start + most)):
                total += sum(*self.look_up([text[start : cut.start()]]))
                start = cut.start()
            totals.append((total, text[start:]))
        return [total + sum(rest) for (total, _), rest in zip(totals, self.look_up([t for _, t in totals]), strict=True)]


@functools.lru_cache(maxsize=1)
def token_counter(vocabulary: str) -> TokenCounter:
    """The counter of this Python worker, which remembers words from task to task."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The length of every text in bytes and in tokens, to plan batches or find
    texts that a model's context can't hold, without storing any token.

    ``vocabulary`` is the path of a tokenizers file with a byte-pair model.
    Each word is merged pair by pair, lowest rank first; its tokens are its
    symbols less the merges. Counts of frequent words are remembered.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, whether
    there are more than ``limit``. A null text counts as empty and has none. Rows
    with null or repeated ids are counted like any other. Other columns are
    ignored. An empty table gives no rows. Memory grows with the longest
    unbroken word, not with the text.
    """
    definition = read_vocabulary(vocabulary)
    selected = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(definition)
        for batch in slices(batches, "text"):
            counts = pa.array(counter.count(batch["text"].to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts], ["doc_id", "n_bytes", "n_tokens"])

    id_type = selected.schema["doc_id"].dataType.simpleString()
    counted = selected.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
