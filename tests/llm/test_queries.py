"""What the corpus jobs return for a small folder of tables, column by column,
against slow versions; and the pipeline from documents to sequences."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loglens.llm import queries

choose = random.Random(11)
WORDS = ["".join(choose.choices("abcdefghijklmnopqrstuvwxyzäß", k=choose.randint(1, 9))) for _ in range(400)]
PASSAGE = " ".join(choose.choices(WORDS, k=70))


def prose(n):
    return " ".join(choose.choices(WORDS, k=n))


# Made up: random words, with copies, a passage that several texts share, and odd texts.
TEXTS = [None, "", " \t", "<|endoftext|> é", *[prose(choose.randint(1, 300)) for _ in range(60)]]
TEXTS += [TEXTS[10], TEXTS[10].replace(" ", "\n\n"), TEXTS[10], *[f"{prose(30)} {PASSAGE}\n{prose(40)}" for _ in range(5)], prose(9000)]
DOCS = {3 * i + 1: text for i, text in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in DOCS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    marks = [(i, i % 2, 0) for i in DOCS]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def tokens():
    library = {n: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], n)) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}
    return lambda text, name="byte_bpe_50k.json": library[name].encode(text or "", add_special_tokens=False).ids


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_packed_pieces(spark, folder, tokens):
    ids = {i: [*tokens(t), 1] for i, t in DOCS.items()}
    found = queries.pack_documents(spark, folder).collect()
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
    for r in found:
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start : r.start + r.length]) and r.doc_tokens == len(ids[r.doc_id])


def test_encoded_and_stored_tokens(spark, folder, tokens):
    ids = {i: tokens(t) for i, t in DOCS.items()}
    wanted = [(i, len(x), sha(",".join(map(str, x))), sha(DOCS[i] or "")) for i, x in ids.items()]
    assert rows(queries.encode_documents(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == wanted
    starts = np.cumsum([0, *(len(x) + 1 for x in ids.values())]).tolist()
    wanted = [(i, start, len(x) + 1, crc([*x, 2])) for (i, x), start in zip(ids.items(), starts)]
    assert rows(queries.store_tokens(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == wanted


def test_document_lengths(spark, folder, tokens):
    counts = {i: len(tokens(t, "word_bpe_49k.json")) for i, t in DOCS.items()}
    wanted = [(i, len((DOCS[i] or "").encode()), n, n > 2048) for i, n in counts.items()]
    assert rows(queries.document_lengths(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit") == wanted
    assert any(w[3] for w in wanted)


def test_equal_texts(spark, folder):
    same, plain = {}, {}
    for i, t in DOCS.items():
        text = t or ""
        for blank in "\t\n\r\x0b\x0c":
            text = text.replace(blank, " ")
        while "  " in text:
            text = text.replace("  ", " ")
        plain[i] = text
        same.setdefault(text, []).append(i)
    wanted = [(i, min(same[x]), len(same[x]), i == min(same[x]), sha(x)) for i, x in plain.items()]
    assert rows(queries.exact_duplicates(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == wanted


def test_removed_passages(spark, folder):
    seen, wanted = set(), []
    for i, t in DOCS.items():
        words = [w.decode() for w in (t or "").encode().split()]
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {j for k, w in enumerate(windows) if w in seen for j in range(k, k + 50)}
        seen.update(windows)
        wanted.append((i, len(words), len(gone), sha(" ".join(w for j, w in enumerate(words) if j not in gone))))
    assert rows(queries.remove_shared_passages(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == wanted
    assert sum(w[2] > 0 for w in wanted) >= 6


def test_pipeline(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact duplicates", "near duplicates", "shared passages", "packing"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("source", "text_hash")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "text_hash", "n_chars"]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert left["toxicity"] == DOCS  # None is labelled toxic.
    copies = [i for i, t in DOCS.items() if t and t.split() == TEXTS[10].split()]
    assert len(copies) == 4 and {*copies} & {*left["exact duplicates"]} == {copies[0]}
    assert {*left["near duplicates"]} <= {*left["exact duplicates"]}
    assert sum(PASSAGE in (t or "").replace("\n", " ") for t in left["shared passages"].values()) == 1
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*left["shared passages"]}
