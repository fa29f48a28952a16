"""Toxicity categories predicted one after another by a chain of linear models."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.substrings import Words
from loglens.llm.tokens import in_parts, slices
from loglens.session import materialize, new_path

NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Besides whole words, their first bytes count, so that endings don't matter.
STEMS = (4, 5, 6)


def features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and stems of the lower-cased texts, and the number of
    the text each is from."""
    words = Words([NOT_LETTERS.sub(" ", t.lower()) for t in texts])
    found, owners = [words.values], [words.text]
    for size in STEMS:
        longer = words.stops - words.starts >= size
        starts = words.starts[longer]
        found.append(words.letters.span(starts, starts + size) ^ np.uint64(size))
        owners.append(words.text[longer])
    return np.concatenate(found), np.concatenate(owners)


@dataclass
class Linear:
    """A logistic model over some of the known features and earlier probabilities."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probabilities(self, rows: np.ndarray, columns: np.ndarray, before: np.ndarray) -> np.ndarray:
        score = np.bincount(rows, self.weights[columns], len(before)) + before @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_linear(rows: np.ndarray, columns: np.ndarray, size: int, before: np.ndarray, wanted: np.ndarray, rounds: int = 300) -> Linear:
    """Train by gradient descent with momentum. ``rows`` and ``columns`` say which
    text has which feature; ``before`` has the earlier probabilities."""
    model = Linear(np.zeros(size), np.zeros(before.shape[1]), -2.0)
    speed = [np.zeros(size), np.zeros(before.shape[1]), 0.0]
    balance = np.where(wanted, 0.5 / max(1, wanted.sum()), 0.5 / max(1, (~wanted).sum())) * len(wanted)
    for _ in range(rounds):
        error = balance * (model.probabilities(rows, columns, before) - wanted) / len(wanted)
        slopes = [np.bincount(columns, error[rows], size) + 1e-5 * model.weights, before.T @ error, error.sum()]
        speed = [0.9 * v + s for v, s in zip(speed, slopes, strict=True)]
        model.weights -= 2 * speed[0]
        model.earlier -= speed[1]
        model.bias -= 0.2 * speed[2]
    return model


@dataclass
class Chain:
    """Models of all categories in order. Each also sees the probabilities that
    the earlier ones give."""

    categories: list[str]
    known: np.ndarray
    models: list[Linear] = field(default_factory=list)
    limits: list[float] = field(default_factory=list)

    def match(self, hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Which text has which known feature, as text times known features plus feature."""
        # A small table by the low bits leaves few hashes to look up.
        low = np.uint64((1 << 16) - 1)
        table = np.zeros(1 << 16, bool)
        table[(self.known & low).astype(np.int64)] = True
        maybe = table[(hashes & low).astype(np.int64)]
        hashes, texts = hashes[maybe], texts[maybe]
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        hit = self.known[at] == hashes if len(self.known) else np.zeros(0, bool)
        return np.unique(texts[hit] * len(self.known) + at[hit])

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        pairs = np.concatenate([self.match(*features(own)) for own in in_parts(texts)])
        rows, columns = np.divmod(np.unique(pairs), max(1, len(self.known)))
        before = np.zeros((len(texts), 0))
        for model in self.models:
            before = np.column_stack([before, model.probabilities(rows, columns, before)])
        return before


def fit_folds(
    spark: SparkSession, fold: np.ndarray, rows: np.ndarray, columns: np.ndarray, size: int, before: np.ndarray, wanted: np.ndarray
) -> list[Linear]:
    """One model for each fold, trained on the texts of all others, and in the
    end one trained on all texts. Each is fitted by a task of its own."""
    folds = int(fold.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left_out in (i for batch in batches for i in batch["id"].to_pylist()):
            train = fold != left_out
            own, number = train[rows], np.cumsum(train) - 1
            model = fit_linear(number[rows[own]], columns[own].astype(np.int64), size, before[train], wanted[train])
            yield pa.RecordBatch.from_pydict({"fold": [left_out], "weights": [model.weights], "earlier": [model.earlier], "bias": [model.bias]})

    models = spark.range(0, folds + 1, 1, folds + 1).mapInArrow(run, "fold long, weights array<double>, earlier array<double>, bias double")
    return [Linear(np.array(m["weights"]), np.array(m["earlier"]), m["bias"]) for m in sorted(models.collect(), key=lambda m: m["fold"])]


def fit_chain(spark: SparkSession, chain: Chain, rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, folds: int = 4) -> Chain:
    """Train all models of ``chain``. A later model learns from predictions made
    for each text by models that have not seen it, as it will meet them later.
    The limit of each category is the one with the best F1 on such predictions."""
    fold = np.random.default_rng(7).permutation(len(labels)) % folds
    before = np.zeros((len(labels), 0))
    for wanted in labels.T.astype(bool):
        *partial, full = fit_folds(spark, fold, rows, columns, len(chain.known), before, wanted)
        unseen = np.choose(fold, [model.probabilities(rows, columns, before) for model in partial])
        chain.models.append(full)
        order = np.argsort(-unseen, kind="stable")
        right = np.cumsum(wanted[order])
        best = int(np.argmax(2 * right / (np.arange(1, len(order) + 1) + max(1, wanted.sum()))))
        following = unseen[order[best + 1]] if best + 1 < len(order) else 0.0
        chain.limits.append(float(max(0.5, (unseen[order[best]] + following) / 2)))
        before = np.column_stack([before, unseen])
    return chain


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, Column],
    sample_rows: int = 10_000,
    known_features: int = 4_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Chain:
    """A chain for ``categories`` (name: condition on ``labels``) in their order.

    It learns from at most ``sample_rows`` labelled texts of ``docs``, taken in the
    order of a hash of their id; rows that repeat both id and text count once. The features that differ most between a category and the
    rest are kept, at most ``known_features``. Labels that are null are no
    evidence, and their rows are left out. Without labelled texts, the chain
    finds nothing in any text.
    """
    spark, names = docs.sparkSession, list(categories)
    marked = labels.select(F.col(id_column).alias("id"), *[c.cast("int").alias(f"label_{i}") for i, c in enumerate(categories.values())])
    marked = marked.dropna().groupBy("id").agg(*[F.max(f"label_{i}").alias(f"label_{i}") for i in range(len(names))])
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    texts = texts.withColumn("copy", F.xxhash64("text"))
    # Ids and hashes choose the sample, so that only its texts are moved. An id may have many texts.
    chosen = texts.select("id", "copy").distinct().join(marked, "id").orderBy(F.xxhash64("id"), "id", "copy").limit(sample_rows)
    chosen = materialize(chosen, new_path(spark, "toxicity-choice"))
    sample = texts.join(chosen, ["id", "copy"]).select("id", "text", F.array(*[f"label_{i}" for i in range(len(names))]).alias("labels")).distinct()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            found = [features(own) for own in in_parts(batch["text"].to_pylist())]
            hashes, owner = (np.concatenate(x) for x in zip(*found, strict=True))
            ordered = hashes[np.argsort(owner, kind="stable")]
            ends = np.cumsum(np.bincount(owner, minlength=batch.num_rows))[:-1]
            lists = [np.unique(own).view(np.int64) for own in np.split(ordered, ends)]
            yield pa.RecordBatch.from_arrays([batch["labels"], pa.array(lists, pa.list_(pa.int64()))], ["labels", "features"])

    found = materialize(sample.mapInArrow(extract, "labels array<int>, features array<long>"), new_path(spark, "toxicity-sample"))
    total = found.agg(F.count("*").alias("rows"), *[F.sum(F.col("labels")[i]).alias(n) for i, n in enumerate(names)]).first()
    chain = Chain(names, np.zeros(0, "u8"))
    if not total["rows"]:
        return chain
    rates = [total[n] / total["rows"] for n in names]
    counts = found.select("labels", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("texts"), *[F.sum(F.col("labels")[i]).alias(f"in_{i}") for i in range(len(names))]
    )
    # How far the number of texts in a category is from what chance would give.
    apart = [F.abs(F.col(f"in_{i}") - F.col("texts") * r) / F.sqrt(F.col("texts") * max(r * (1 - r), 1e-9)) for i, r in enumerate(rates)]
    strong = counts.where("texts >= 4").select("feature", F.greatest(F.lit(0.0), *apart).alias("apart")).where("apart > 4")
    known = strong.orderBy(F.desc("apart"), "feature").limit(known_features).toPandas()["feature"].to_numpy(np.int64)
    chain.known = np.sort(known.view("u8"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.flatnonzero(np.isin(chain.known, np.array(f, np.int64).view("u8"))) for f in batch["features"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["labels"], pa.array(lists, pa.list_(pa.int64()))], ["labels", "columns"])

    table = found.mapInArrow(keep, "labels array<int>, columns array<long>").orderBy("labels", "columns").toPandas()
    rows = np.repeat(np.arange(len(table)), table["columns"].map(len))
    columns = np.concatenate(table["columns"].to_list()).astype(np.int32)
    return fit_chain(spark, chain, rows.astype(np.int32), columns, np.stack(table["labels"].to_list()))


def classify(docs: DataFrame, chain: Chain, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every whole text its categories: ``doc_id``, and for each category its
    probability ``<name>_probability`` and ``<name>``, whether that is over the limit.

    A null text has the probabilities of an empty one and belongs to no category.
    Each row is judged by itself; other columns are ignored.
    """
    selected = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            odds = chain.probabilities(batch["text"].to_pylist()) if chain.models else np.zeros((batch.num_rows, len(chain.categories)))
            there = batch["text"].is_valid().to_numpy(zero_copy_only=False)
            columns, names = [batch["doc_id"]], ["doc_id"]
            for i, name in enumerate(chain.categories):
                limit = chain.limits[i] if chain.limits else 1.0
                columns += [pa.array(odds[:, i]), pa.array((odds[:, i] > limit) & there)]
                names += [f"{name}_probability", name]
            yield pa.RecordBatch.from_arrays(columns, names)

    kinds = "".join(f", `{n}_probability` double, `{n}` boolean" for n in chain.categories)
    return selected.mapInArrow(run, f"doc_id {selected.schema['doc_id'].dataType.simpleString()}{kinds}")


def without(docs: DataFrame, chain: Chain, category: str, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text isn't in ``category``."""
    at = chain.categories.index(category)
    if not chain.models:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, 2 << 20):
            odds = chain.probabilities(batch[text_column].to_pylist())[:, at]
            yield batch.filter(pa.array((odds <= chain.limits[at]) | ~batch[text_column].is_valid().to_numpy(zero_copy_only=False)))

    return docs.mapInArrow(run, docs.schema)
