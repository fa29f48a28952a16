"""Tokenization, packing and token files against the tokenizers library."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loglens.llm import bpe, packing, tokenstore
from loglens.llm.tokens import LibraryEncoder, read_vocabulary
from loglens.session import new_path

# Made up for the tests: blanks of all kinds, contractions, an added token, runs that merge with themselves.
PARTS = ["a", "the", " ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "!", "12", "'s", "é", "日本", "<|endoftext|>", "\r\n", "😀", "aaaa", "<|", "​"]


def odd_texts(count):
    choose = random.Random(3)
    return ["".join(choose.choices(PARTS, k=choose.randint(0, 12))) for _ in range(count)]


@pytest.mark.parametrize("encoder", [LibraryEncoder, bpe.MergeEncoder])
def test_encoders_equal_the_library(vocabulary, encoder):
    texts = odd_texts(5000)
    own = encoder(read_vocabulary(vocabulary))
    own._capacity = 700
    library = Tokenizer.from_file(vocabulary)
    for i in range(0, len(texts), 500):
        part = texts[i : i + 500]
        wanted = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(part, add_special_tokens=False)]
        assert own.encode(part) == wanted


@pytest.mark.parametrize("encoder", [LibraryEncoder, bpe.MergeEncoder])
def test_words_are_learned_without_the_signs_after_them(vocabulary, encoder, monkeypatch):
    learn, learned = encoder.learn, []

    def watched(self, pieces):
        learned.extend(pieces)
        return learn(self, pieces)

    monkeypatch.setattr(encoder, "learn", watched)
    words, signs = ["these", "words", "come", "again", "and", "again2"], [",", ".", "!", "?", ";", ")", "..."]
    text = "".join(f" {word}{sign}" for word in words for sign in signs)
    own = encoder(read_vocabulary(vocabulary)).encode([text])
    assert own == [np.array(Tokenizer.from_file(vocabulary).encode(text).ids, "<u4").tobytes()]
    # "again2" adds its digit.
    assert len(learned) <= len(words) + len(signs) + 1


def test_repeated_words_are_looked_up_once(vocabulary):
    class Counted(dict):
        looked_up = 0

        def get(self, key):
            self.looked_up += 1
            return super().get(key)

        def __getitem__(self, key):
            self.looked_up += 1
            return super().__getitem__(key)

    encoder, text = LibraryEncoder(read_vocabulary(vocabulary)), "the same words " * 1000
    encoder._known = Counted()
    assert encoder.encode([text]) == [np.array(Tokenizer.from_file(vocabulary).encode(text).ids, "<u4").tobytes()]
    assert encoder._known.looked_up < 20


def test_only_merged_symbols_are_ranked_again(vocabulary, monkeypatch):
    ranks_of, ranked = bpe.MergeTable._ranks_of, []

    def watched(*args):
        ranked.append(ranks_of(*args))
        return ranked[-1]

    monkeypatch.setattr(bpe.MergeTable, "_ranks_of", watched)
    word = b"internationalization" * 20
    bpe.MergeTable(read_vocabulary(vocabulary)).encode_words([word])
    # Each merge takes a symbol away, and two are ranked again for it.
    assert sum(map(len, ranked)) <= 3 * len(word)


def test_encode_and_decode(documents, vocabulary):
    texts = [None, "", *odd_texts(200), "word " * 30_000]
    library = Tokenizer.from_file(vocabulary)
    rows = bpe.decode(bpe.encode(documents(*texts, extra="ids"), vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["text"] == text


def test_packing_places_every_id_once(documents, vocabulary):
    texts = [None, "", "short text", *["some words of a text " * n for n in range(1, 90)], "long " * 9000]
    library = Tokenizer.from_file(vocabulary)
    rows = packing.pack(documents(*texts), vocabulary).collect()
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        pieces[r["doc_id"]][r["start"]] = bytes(r["tokens"])
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
        assert len(r["tokens"]) == 4 * r["length"]
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(pieces[i][k] for k in sorted(pieces[i])) == np.array(ids, "<u4").tobytes()
    lengths = []
    for sequence in sequences.values():
        ends = np.cumsum([0, *(sequence[k] for k in sorted(sequence))])
        assert ends[:-1].tolist() == sorted(sequence)
        lengths.append(ends[-1])
    assert max(lengths) == 2048
    assert sum(n not in packing.SIZES for n in lengths) <= len({s >> 36 for s in sequences})


def test_steps_are_balanced():
    window = lambda n: [packing.Piece(0, 0, bytes(4 * n), n)]
    windows = [window(2048)] * 90 + [window(256)] * 70 + [window(1024)] * 33
    steps = packing.deal_steps(windows, 40_000)
    tokens = np.bincount(steps, [w[0].length for w in windows])
    assert len(tokens) > 3 and tokens.max() - tokens.min() <= 2048


def test_steps_of_a_whole_task_are_balanced(documents, vocabulary):
    # More text than is packed at a time.
    texts = ["some words of a text " * (n % 700) for n in range(700)]
    rows = packing.pack(documents(*texts).coalesce(1), vocabulary, step_tokens=30_000).collect()
    steps = defaultdict(int)
    for r in rows:
        steps[r["step_id"]] += r["length"]
    assert len(steps) > 2 * packing.HELD
    assert 27_000 < min(steps.values()) and max(steps.values()) < 33_000


def test_wavelet_matrix_answers_like_an_array():
    ids = np.random.default_rng(1).zipf(1.3, 5000).clip(0, 50_256).astype("u4")
    doc_ids, lengths, matrix = tokenstore.from_file(tokenstore.to_file(np.array([4, 9]), np.array([2000, 3000]), ids))
    assert doc_ids.tolist() == [4, 9] and lengths.tolist() == [2000, 3000]
    assert (matrix.all() == ids).all()
    at = np.array([0, 1, 63, 64, 4999])
    assert (matrix.access(at) == ids[at]).all()
    for token in (1, 2, 7, int(ids.max()), 60_000, 1 << 20):
        assert matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, 1234) == (ids[:1234] == token).sum()


def test_token_files_keep_the_order_of_ids(spark, documents, vocabulary):
    texts = [None, "", *odd_texts(300)]
    docs = documents(*texts, extra="tokens").repartition(5)
    files = tokenstore.write_tokens(docs, new_path(spark, "tokens"), vocabulary, shard_tokens=300)
    assert files.count() > 3
    library, start = Tokenizer.from_file(vocabulary), 0
    for row, text in zip(tokenstore.read_tokens(files).orderBy("doc_id").collect(), texts, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(row["tokens"]) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_empty_tables(spark, documents, vocabulary):
    none = documents("x").where("doc_id < 0")
    assert packing.pack(none, vocabulary).count() == 0
    assert bpe.decode(bpe.encode(none, vocabulary), vocabulary).count() == 0
    assert tokenstore.read_tokens(tokenstore.write_tokens(none, new_path(spark, "tokens"), vocabulary)).count() == 0
