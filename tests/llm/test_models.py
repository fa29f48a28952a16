"""Trained models by held-out accuracy, neighbour search by recall."""

import functools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import language, neighbours, tokens, toxicity

TEXTS = ["", "One two", "éa  Straße 12x\tstrasse!", "a", "otherwise OTHER others", "- 7"]


@pytest.fixture(scope="module")
def tongues(spark):
    """Made up: two languages of different syllables."""
    choose = random.Random(1)
    word = lambda parts: "".join(choose.choices(parts, k=choose.randint(1, 3)))
    kinds = {"aa": ["ba", "lo", "mi", "ne"], "bb": ["sch", "ung", "eit", "ter"]}
    rows = [(i, " ".join(word(kinds[k]) for _ in range(choose.randint(3, 60))), k) for i in range(300) for k in [choose.choice([*kinds])]]
    return spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None), (902, "", "bb")], "doc_id long, text string, lang string")


def test_language_of_unseen_texts(tongues):
    model = language.train(tongues, F.col("doc_id") % 2 == 0)
    rows = language.identify(tongues, model).join(tongues, "doc_id").collect()
    assert len(rows) == 303
    unseen = [r for r in rows if r["doc_id"] % 2 and r["doc_id"] < 900]
    assert np.mean([r["lang_pred"] == r["lang"] for r in unseen]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert {r["lang_pred"] for r in rows if r["doc_id"] >= 900} == {"und"}


def test_language_without_examples(tongues):
    model = language.train(tongues, F.lit(False))
    assert {r["lang_pred"] for r in language.identify(tongues, model).collect()} == {"und"}


def test_toxicity_chain_on_unseen_texts(spark):
    # Invented words stand for insults; the second category needs the first.
    choose = random.Random(2)
    docs, labels = [], []
    for i in range(800):
        rude, threat = choose.random() < 0.3, choose.random() < 0.5
        words = [f"w{choose.randint(0, 300)}x" for _ in range(80)] + ["grumbol"] * rude + ["zarrak"] * threat
        docs.append((i, " ".join(w.replace("w", chr(97 + len(w))) for w in words), "t"))
        labels.append((i, int(rude), int(rude and threat)))
    docs += [(900, None, "t"), (901, "", "t")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, toxic string")
    truth = spark.createDataFrame([*labels, (5000, None, 1)], "doc_id long, rude int, severe int")
    chain = toxicity.train(docs, truth.where("doc_id % 2 = 0"), {"rude": F.col("rude") == 1, "severe": F.col("severe") == 1})
    rows = {r["doc_id"]: r for r in toxicity.classify(docs, chain).collect()}
    assert not rows[900]["rude"] and not rows[901]["severe"]
    unseen = [x for x in labels if x[0] % 2]
    assert np.mean([rows[i]["rude"] == rude for i, rude, _ in unseen]) > 0.97
    assert np.mean([rows[i]["severe"] == severe for i, _, severe in unseen]) > 0.95
    clean = toxicity.without(docs, chain, "rude")
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, r in rows.items() if not r["rude"]}


def test_subwords_against_slow_version():
    runs, counts = [], []
    for text in TEXTS:
        padded = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        own = [padded[i : i + n] for n in language.SIZES for i in range(len(padded) - n + 1)]
        own = [r for r in own if r.strip() and " " not in r[1:-1]]
        runs += own
        counts.append(len(own))
    buckets, found = language.subwords(TEXTS)
    assert found.tolist() == counts
    assert len({*zip(runs, buckets.tolist(), strict=True)}) == len({*runs})


def test_word_features_against_slow_version():
    words = [(i, w.encode()) for i, t in enumerate(TEXTS) for w in re.findall(r"[^\W\d_]+", t.lower())]
    wanted = [(i, 0, w) for i, w in words] + [(i, n, w[:n]) for n in toxicity.STEMS for i, w in words if len(w) >= n]
    hashes, owners = toxicity.features(TEXTS)
    assert owners.tolist() == [i for i, _, _ in wanted]
    kinds = [w[1:] for w in wanted]
    assert len({*kinds}) == len({*hashes.tolist()}) == len({*zip(kinds, hashes.tolist(), strict=True)})


def test_long_texts_are_judged_as_a_whole(monkeypatch):
    choose = np.random.default_rng(3)
    texts = [None, "", *(" ".join(choose.choice(["ba", "sch", "grumbol", "x1"], n)) for n in (3, 90, 400))]
    model = language.Model(["a", "b"], choose.normal(size=(language.BUCKETS, 2)), np.zeros(2))
    known = np.unique(toxicity.features(["grumbol sch"])[0])
    chain = toxicity.Chain(["rude"], known, [toxicity.Linear(choose.normal(size=len(known)), np.zeros(0), 0.1)], [0.5])
    whole = [*model.probabilities(texts), chain.probabilities(texts)]
    monkeypatch.setattr(tokens, "parts", functools.partial(tokens.parts, most=50))
    for one, other in zip(whole, [*model.probabilities(texts), chain.probabilities(texts)], strict=True):
        assert np.allclose(one, other)


def test_toxicity_sample_is_bounded_for_repeated_ids(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(toxicity, "fit_chain", lambda spark, chain, rows, columns, labels: learned.append(len(labels)) or chain)
    docs = spark.createDataFrame([(1, f"word{chr(97 + i % 26)} {i}") for i in range(200)] + [(2, "same")] * 50, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    for most in (40, 1000):
        toxicity.train(docs, labels, {"toxic": F.col("toxic") == 1}, sample_rows=most)
    assert learned == [40, 201]


def test_toxicity_without_labels(spark, documents):
    docs = documents("a b", None)
    chain = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"), {"toxic": F.col("toxic") == 1})
    assert not any(r["toxic"] for r in toxicity.classify(docs, chain).collect())
    assert toxicity.without(docs, chain, "toxic").count() == 2


def test_neighbours_against_brute_force(spark):
    choose = np.random.default_rng(4)
    points = choose.normal(size=(12, 16))[choose.integers(0, 12, 3000)] + choose.normal(size=(3000, 16)) * 0.4
    points[100:900] = points[100]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    bad = [(9000, None, 0), (9001, [0.0] * 16, 0), (9002, [float("nan")] * 16, 0), (9003, [None] * 16, 0), (9010, [1.0], 0), (None, [1.0] * 16, 0)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, leaf int")
    found = neighbours.search(table, F.col("vec_id") % 30 == 0, leaf_rows=100, block_rows=300).orderBy("query_id", "rank").collect()
    hits = []
    for query in range(0, 3000, 30):
        away = np.sqrt(((points - points[query]) ** 2).sum(1))
        away[query] = np.inf
        wanted = np.lexsort((np.arange(3000), away))[:10]
        own = [r for r in found if r["query_id"] == query]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r["score"] for r in own], away[[r["vec_id"] for r in own]], rtol=1e-12)
        hits.append(len({*wanted.tolist()} & {r["vec_id"] for r in own}) / 10)
    assert len(found) == 1000 and np.mean(hits) > 0.95


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<double>")
    rows = neighbours.search(table, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in rows] == [(1, 1, 1.0), (2, 2, 5**0.5)]
    assert neighbours.search(table.where("vec_id > 5"), F.lit(True)).count() == 0
