"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the input tables,
and returns what it keeps. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import exact, packing, simhash, substrings, toxicity
from loglens.llm.queries import annotated_categories
from loglens.session import materialize, new_path


def _drop(docs: DataFrame, gone: DataFrame, text_hash: Column) -> DataFrame:
    """``docs`` without the rows whose id and ``text_hash`` are the two columns
    of a row of ``gone``. Other texts with the same id stay."""
    gone = gone.toDF("gone_id", "gone_hash")
    return docs.join(gone, (docs["doc_id"] == gone["gone_id"]) & (text_hash == gone["gone_hash"]), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity models, trained on table ``labels``, don't
    reject. Null texts stay."""
    chain = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"), annotated_categories())
    return toxicity.without(docs, chain, "toxic")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, white space aside, the one with the smallest id. Rows
    without an id, and rows that repeat both id and text, stay."""
    copies = exact.exact_groups(docs).where("not kept").select("doc_id", "text_sha256")
    return _drop(docs, copies, F.sha2(exact.one_space(F.col("text")), 256))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id. Rows
    without an id stay."""
    text_hash = F.xxhash64("text")
    # The hash goes with the id, so that it names one text. A null id stays null, which is larger than any other.
    named = docs.select(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", text_hash.alias("text_hash"))).alias("doc_id"), "text")
    copies = simhash.near_groups(named, words=3, most=3).where("doc_id.doc_id != component_id.doc_id")
    return _drop(docs, copies.select("doc_id.doc_id", "doc_id.text_hash"), text_hash)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words and more that stand in earlier
    ones too. Documents of which nothing is left go; ``n_chars`` is counted anew
    where words were removed."""
    cut = substrings.remove_repeats(docs, window=50, carry=[c for c in docs.columns if c != "text"])
    kept = cut.where("n_removed = 0 or n_removed < n_words")
    values = {c: F.col("carried")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in values:
        counted = F.length("text").cast(docs.schema["n_chars"].dataType)
        values["n_chars"] = F.when(F.col("n_removed") > 0, counted).otherwise(values["n_chars"])
    return kept.select(*[values[c].alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, packed into sequences of up to 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("shared passages", cut_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over table ``documents``, each written to the shared folder
    and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), new_path(spark, name.replace(" ", "-")))
    return docs
