"""Duplicate search against brute force."""

import functools
import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from loglens.llm import exact, simhash, substrings
from loglens.llm.components import components
from loglens.llm.tokens import parts

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def texts():
    """Made up: random texts, copies, near copies and shared passages."""
    choose = random.Random(5)
    own = [" ".join(choose.choices(WORDS, k=choose.randint(0, 300))) for _ in range(60)]
    passage = " ".join(choose.choices(WORDS, k=70))
    near = [own[7].replace("w1", "W1", i) + f" w{i}" for i in range(8)]
    shared = [f"{own[i]}\n{passage} {own[i + 1]}" for i in range(5)]
    return [None, "", " \t", *own, *own[:9], own[3].replace(" ", "  "), *near, *shared, own[11] + " x", "z" * 50_000, "q " * 3000]


def test_exact_groups(documents, texts):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    rows = exact.exact_groups(documents(*texts, extra="print").repartition(4)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = [i for i, t in enumerate(normal) if t == normal[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (same[0], len(same), r["doc_id"] == same[0])


def test_golomb_codes_round_trip():
    for values in ([], [0], [5], [0, 1, 2, 3], [7, 1 << 40, (1 << 47) + 3]):
        assert exact.golomb_decode(exact.golomb_encode(np.array(values, np.int64))).tolist() == values


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_long_texts(texts, monkeypatch):
    monkeypatch.setattr(simhash, "parts", functools.partial(parts, most=40))
    for text in texts[:40]:
        assert simhash.fingerprint(text, 3) == slow_fingerprint(text)


def slow_groups(prints, most):
    near = np.bitwise_count(prints[:, None] ^ prints) <= most
    root = np.arange(len(prints))
    while (root != (least := np.where(near, root, len(root)).min(1))).any():
        root = least
    return root.tolist()


def test_near_groups(documents, texts):
    prints = np.array([slow_fingerprint(t) for t in texts], "u8")
    rows = simhash.near_groups(documents(*texts, extra="print")).orderBy("doc_id").collect()
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints.tolist()]
    assert [r["component_id"] for r in rows] == slow_groups(prints, 3)


def close_prints(count):
    """Fingerprints in clusters whose members differ in a few bits."""
    choose = np.random.default_rng(2)
    prints = choose.integers(0, 1 << 63, 9, "u8")[choose.integers(0, 9, count)]
    for _ in range(4):
        prints = prints ^ np.uint64(1) << choose.integers(0, 64, count).astype("u8")
    return np.unique(prints)


def test_tree_finds_the_groups_of_brute_force():
    prints = close_prints(900)
    assert simhash.link_by_tree(prints, 3).tolist() == slow_groups(prints, 3)


def test_full_buckets_are_divided_without_loss(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 20)
    prints = close_prints(500).view(np.int64)
    table = spark.createDataFrame([(int(p),) for p in prints], "print long")
    root = {r["node"]: r["root"] for r in components(simhash.near_links(table, 3)).collect()}
    own = [root.get(int(p), int(p)) for p in prints]
    wanted = slow_groups(prints.view("u8"), 3)
    assert len(set(zip(own, wanted, strict=True))) == len(set(own)) == len(set(wanted))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (7, 7)], "a long, b long")
    assert {r["node"]: r["root"] for r in components(links).collect()} == {i: 0 for i in range(1, 41)} | {91: 90}


def slow_removal(texts, window):
    seen, kept = {}, []
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for i, words in enumerate(split):
        for s in range(len(words) - window + 1):
            seen.setdefault(tuple(words[s : s + window]), i)
    for i, words in enumerate(split):
        gone = set()
        for s in range(len(words) - window + 1):
            if seen[tuple(words[s : s + window])] < i:
                gone |= {*range(s, s + window)}
        kept.append([w for k, w in enumerate(words) if k not in gone])
    return split, kept


@pytest.mark.parametrize("window", [12, 50])
def test_removed_passages(documents, texts, window):
    split, kept = slow_removal(texts, window)
    rows = substrings.remove_repeats(documents(*texts, extra="mark").repartition(3), window, carry=["mark"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        i = r["doc_id"]
        assert (r["text"] or "").split() == kept[i]
        assert (r["n_words"], r["n_removed"]) == (len(split[i]), len(split[i]) - len(kept[i]))
        assert r["carried"]["mark"] == "s"


def test_words_with_equal_hashes_are_told_apart(documents):
    # Made up so that their first hashes are equal.
    a, b = "aaafgdaacadabaaaaaaa", "cegaaaacaaaaabacfcaa"
    one, other = substrings.Words([a]), substrings.Words([b])
    assert one.values == other.values
    rows = substrings.remove_repeats(documents(*(" ".join([*WORDS[:30], w, *WORDS[30:60]]) for w in (a, b)))).collect()
    assert [r["n_removed"] for r in rows] == [0, 0]


def test_rows_without_an_id_and_repeated_rows(spark):
    text = " ".join(WORDS[:80])
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in substrings.remove_repeats(docs).collect()) == [0, 0, 0, 80]
    assert [r["keep_id"] for r in exact.exact_groups(docs).collect()] == [1] * 4
    assert [r["component_id"] for r in simhash.near_groups(docs).collect()] == [1] * 4


def test_other_texts_with_the_id_of_a_copy_stay(spark):
    text, other = " ".join(WORDS[:80]), " ".join(WORDS[100:180])
    for stage, copy in ((corpus_pipeline.drop_copies, text.replace(" ", "  ")), (corpus_pipeline.drop_near_copies, text.upper())):
        docs = spark.createDataFrame([(1, text), (2, copy), (2, other), (None, copy)], "doc_id long, text string")
        assert {tuple(r) for r in stage(spark, docs, "").collect()} == {(1, text), (2, other), (None, copy)}


def test_empty_tables(documents):
    none = documents("x").where("doc_id < 0")
    for job in (exact.exact_groups, simhash.near_groups, substrings.remove_repeats):
        assert job(none).count() == 0
