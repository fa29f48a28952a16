"""The corpus jobs over the tables of a folder: each takes a session and the
folder that holds ``<table>.parquet``, applies one operator to a whole table and
returns its result, long texts and token runs replaced by digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import bpe, counts, exact, language, neighbours, packing, simhash, substrings, tokenstore, toxicity, warc, whitening
from loglens.session import new_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each run of a document's ids lies in the packed sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"), _vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "sequence_tokens", "step_id",
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = _vocabulary()
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and report each document's place and checksum."""
    files = tokenstore.write_tokens(_table(spark, folder, "documents"), new_path(spark, "tokens"), _vocabulary())
    return tokenstore.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact.exact_groups(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_groups(_table(spark, folder, "documents"), words=3, most=3)


def remove_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages of earlier ones, and a digest of what stays."""
    cut = substrings.remove_repeats(_table(spark, folder, "documents"), window=50)
    kept = exact.one_space(F.col("text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and report each page's record."""
    records = warc.read_archives(warc.write_archives(_table(spark, folder, "pages"), new_path(spark, "archives"), least_bytes=0))
    number = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model trained on three quarters of them."""
    documents = _table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.train(documents, ~held_out)
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def annotated_categories() -> dict[str, Column]:
    """The categories of table ``labels``, in the order in which models are chained."""
    return {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1}


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Categories of every document, by a chain trained on the labelled ones."""
    documents = _table(spark, folder, "documents")
    return toxicity.classify(documents, toxicity.train(documents, _table(spark, folder, "labels"), annotated_categories()))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return neighbours.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four main components of every embedding, whitened. Each distinct vector weighs one."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return counts.count_tokens(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), limit=2048)
