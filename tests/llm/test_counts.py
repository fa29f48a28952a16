"""Token counts against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from loglens.llm import counts
from loglens.llm.tokens import read_vocabulary

# Made up for the tests: blanks, contractions, added tokens, composed and decomposed letters, repeated symbols.
PARTS = ["a", "The", "THE", " ", "  ", "\n", "\xa0", "　", "\x1c", "!", "12", "'s", "'S", "é", "é", "́", "İ", "Σ", "日本", "<|endoftext|>", "<|startoftext|>", "<|END", "|>", "\r\n", "😀", "aaaaaaaaaaaaa", "ation", "\0"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    choose = random.Random(5)
    texts = ["".join(choose.choices(PARTS, k=choose.randint(0, 14))) for _ in range(20_000)]
    texts += ["".join(choose.choices("abcdefghijklmnopqrstuvwxyz", k=choose.randint(1, 90))) for _ in range(5000)]
    counter = counts.TokenCounter(read_vocabulary(path), capacity=500)
    wanted = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [n for i in range(0, len(texts), 100) for n in counter.count(texts[i : i + 100])] == wanted
    # The same when long texts are worked on in parts.
    long = " ".join(texts)
    assert counter.count([long, ""], most=50_000) == [len(Tokenizer.from_file(path).encode(long, add_special_tokens=False).ids), 0]


def test_table_of_counts(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = counts.count_tokens(documents(None, "", "é b", "a " * 7, extra="n_tokens"), path, limit=6).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, False), (1, 0, 0, False), (2, 4, 2, False), (3, 14, 7, True)]
    assert counts.count_tokens(documents("a").where("doc_id > 5"), path).count() == 0
