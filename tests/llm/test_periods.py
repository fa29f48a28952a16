"""Runs of words that repeat with a period, against trying every period."""

import random

import numpy as np
import pytest

from loglens.llm import periods


def slow_runs(words, least_length, copies):
    runs = []
    for period in range(1, len(words) // copies + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            stretch = words[start : start + length]
            if length >= max(least_length, copies * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                runs.append((start, length, period))
            i += 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def odd_words(choose):
    """Made up: random words of a small alphabet with periodic stretches between them."""
    words = []
    for _ in range(choose.randint(0, 6)):
        unit = choose.choices("abc", k=choose.randint(1, 14))
        words += choose.choices("abcd", k=choose.randint(0, 9)) + unit * choose.randint(1, 9) + unit[: choose.randint(0, len(unit))]
    return words


@pytest.mark.parametrize(("least_length", "copies"), [(6, 4), (3, 3), (20, 3), (1, 5)])
def test_runs_equal_trying_every_period(least_length, copies):
    choose = random.Random(8)
    texts = [odd_words(choose) for _ in range(300)]
    words = np.array([ord(w) for t in texts for w in t])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    wanted, first = [], 0
    for t in texts:
        wanted += [(first + start, length, period) for start, length, period in slow_runs(t, least_length, copies)]
        first += len(t)
    assert len(wanted) > 100
    assert periods.find_runs(words, owner, least_length, copies) == wanted


def test_collapsed_texts(documents):
    choose = random.Random(9)
    texts = [None, "", " \t ", "a", "x " * 50_000, "\x0ba b\r\n a b  a b a b\ta b \xa0", *[" ".join(odd_words(choose)) for _ in range(200)], "a b c d " * 3]
    rows = periods.collapse_runs(documents(*texts, extra="runs").repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        words = [w.decode() for w in words]
        wanted = [(0, 50_000, 1)] if row["doc_id"] == 4 else slow_runs(words, 6, 4)
        assert row["n_words"] == len(words)
        assert [tuple(r) for r in row["runs"]] == wanted
        assert row["text"] == collapsed(words, wanted)
    assert periods.collapse_runs(documents("a").where("doc_id > 5")).count() == 0
