"""Language identification with averaged subword embeddings."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.tokens import in_parts, slices
from loglens.session import materialize, new_path

BUCKETS = 1 << 16
SIZES = (2, 3, 4)
DIMENSIONS = 16


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def subwords(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all runs of 2 to 4 letters in the lower-cased texts,
    and how many each text has. The blank before and after a word counts as a
    letter of it."""
    joined = "".join(f" {t.lower()} " for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype("u4")
    ends = np.cumsum([len(t.lower()) + 2 for t in texts])
    found, owners = [], []
    for size in SIZES:
        hashes = np.zeros(max(0, len(codes) - size + 1), "u4")
        inner = np.ones(len(hashes), bool)
        some = np.zeros(len(hashes), bool)
        for i in range(size):
            part = slice(i, i + len(hashes))
            hashes = (hashes ^ codes[part]) * np.uint32(0x01000193) + np.uint32(size)
            if 0 < i < size - 1:
                inner &= letter[part]
            some |= letter[part]
        at = np.flatnonzero(inner & some)
        found.append((hashes[at] ^ hashes[at] >> np.uint32(15)) % np.uint32(BUCKETS))
        owners.append(np.searchsorted(ends, at, side="right"))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order].astype(np.int64), np.bincount(owner, minlength=len(texts))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of successive groups of rows; a group can be empty."""
    sums = np.zeros((len(counts), values.shape[1]), values.dtype)
    full = counts > 0
    if full.any():
        sums[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full])
    return sums


@dataclass
class Model:
    """Scores of every subword for each language: the embeddings times the
    weights of the softmax layer. A text's scores are their average."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    #: Predictions of a lower probability are rejected.
    least: float = 0.0

    def probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the probability of every language, and whether it has a letter."""
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for own in in_parts(texts):
            buckets, more = subwords(own)
            sums += _sums(self.scores[buckets], more)
            counts += more
        logits = sums / np.maximum(counts, 1)[:, None] + self.bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True), counts > 0


def fit(texts: list[str], labels: list[str], excerpts_seen: int = 36_000, rate: float = 20.0, precision: float = 0.999) -> Model:
    """Train by stochastic gradient descent on random excerpts, so that short
    texts are learned too. Every text gives one in each pass, until about
    ``excerpts_seen`` were read: more cost time on the driver and tell rare words apart better.

    A tenth of the texts is kept aside. On excerpts of these, the limit for
    rejection is set: the lowest probability above which the wanted share of
    predictions is right.
    """
    random = np.random.default_rng(7)
    languages = sorted(set(labels))
    wanted = np.array([languages.index(x) for x in labels])
    order = random.permutation(len(texts))
    aside, train = order[: len(order) // 10], order[len(order) // 10 :]

    def excerpts(rows: np.ndarray) -> list[str]:
        out = []
        for i in rows:
            length = int(random.integers(20, 400))
            start = int(random.integers(0, max(1, len(texts[i]) - length)))
            out.append(texts[i][start : start + length])
        return out

    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype("f4") / DIMENSIONS
    weights, bias = np.zeros((DIMENSIONS, len(languages)), "f4"), np.zeros(len(languages), "f4")
    passes = -(-excerpts_seen // max(1, len(train)))
    batches = [b for _ in range(passes) for b in np.array_split(random.permutation(train), max(1, len(train) // 32))]
    for step, rows in enumerate(batches):
        now = rate * (1 - step / len(batches))
        buckets, counts = subwords(excerpts(rows))
        mean = _sums(vectors[buckets], counts) / np.maximum(counts, 1)[:, None]
        logits = mean @ weights + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = odds / odds.sum(1, keepdims=True)
        error[np.arange(len(rows)), wanted[rows]] -= 1
        error = (error / len(rows)).astype("f4")
        back = error @ weights.T / np.maximum(counts, 1)[:, None]
        weights -= now * mean.T @ error / 4
        bias -= now * error.sum(0) / 40
        np.subtract.at(vectors, buckets, (now * np.repeat(back, counts, axis=0)).astype("f4"))
    model = Model(languages, vectors @ weights, bias)
    if len(aside):
        odds, _ = model.probabilities(excerpts(aside))
        best = np.argsort(-odds.max(1))
        right = np.cumsum(odds[best].argmax(1) == wanted[aside][best]) / np.arange(1, len(best) + 1)
        enough = np.flatnonzero(right >= precision)
        model.least = float(odds[best].max(1)[enough[-1]]) if len(enough) else 1.0
    return model


def train(docs: DataFrame, may_learn: Column, rows_per_language: int = 1500, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> Model | None:
    """A model from at most ``rows_per_language`` labelled texts of each language,
    taken in the order of a hash; None if there are none.

    Only about twice as many rows as wanted, those of the lowest hashes, are
    shuffled to be put in order, so a frequent language is no large group.
    Repeated rows count once.
    """
    labelled = (
        docs.where(may_learn)
        .select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("language"))
        .where("language is not null and text is not null")
    )
    # Written first, so that Spark knows how small it is before it joins the texts.
    sizes = materialize(labelled.groupBy("language").agg(F.count("*").alias("rows")), new_path(docs.sparkSession, "language-sizes"))
    place = F.xxhash64("id", "text") / F.lit(2.0**64) + 0.5
    low = labelled.join(sizes, "language").withColumn("place", place).where(F.col("place") * F.col("rows") <= 2 * rows_per_language)
    order = Window.partitionBy("language").orderBy("place", "id")
    chosen = low.select("id", "text", "language", "place").distinct().withColumn("turn", F.row_number().over(order))
    sample = chosen.where(F.col("turn") <= rows_per_language).orderBy("language", "turn").select("text", "language").toPandas()
    return fit(sample["text"].tolist(), sample["language"].tolist()) if len(sample) else None


def identify(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (its
    probability) and ``accepted``, false if the score is below the model's limit.

    A text that is null or has no letter gets ``und`` with a score of zero, and so
    does every text without a model. Each row is judged by itself; other columns
    are ignored.
    """
    selected = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            names, scores = ["und"] * batch.num_rows, np.zeros(batch.num_rows)
            if model is not None:
                odds, known = model.probabilities(batch["text"].to_pylist())
                names = [model.languages[i] if k else "und" for i, k in zip(odds.argmax(1), known, strict=True)]
                scores = np.where(known, odds.max(1), 0.0)
            accepted = scores >= model.least if model is not None else scores > 0
            columns = [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores.astype("f8")), pa.array(accepted & (scores > 0))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])

    return selected.mapInArrow(run, f"doc_id {selected.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, accepted boolean")
