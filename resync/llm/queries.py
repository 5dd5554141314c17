"""The operators applied to whole tables, with production settings.

Each function takes the session and the folder of tables, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resync.llm import (bpe, divergence, exact_dedup, html_text, language, mixing, near_duplicates, packing, quality,
                        sharding, substring_dedup, token_files, vector_codes as codes)
from resync.plans.workspace import new_workspace

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SHARDS = 24
#: Sources take these weights in turn.
SOURCE_WEIGHTS = (1, 2, 3)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays, and how many there are."""
    return exact_dedup.exact_dedup(table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the quality model's verdict for every document."""
    docs = table(spark, tables_dir, "documents")
    return quality.quality_report(docs, quality.train(docs, table(spark, tables_dir, "labels")))


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    definition = tokenizer_definition()
    encoded = bpe.encode_documents(table(spark, tables_dir, "documents"), definition)
    return bpe.decode_documents(encoded, definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, and read back where each lies and what it holds."""
    path = new_workspace(spark, "tokens")
    token_files.write_tokens(table(spark, tables_dir, "documents"), tokenizer_definition(), path, END_ID)
    return token_files.token_checksums(spark, path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, now and with one shard more."""
    return sharding.shard_documents(table(spark, tables_dir, "documents"), [1.0] * SHARDS)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix by source weights takes."""
    return mixing.mixing_plan(table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model of two thirds of them."""
    docs = table(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out("doc_id")))
    return language.identify(docs, model).withColumn("held_out", held_out("doc_id"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what stays."""
    return substring_dedup.remove_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document is in."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, min_percent=85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_definition(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's vocabulary differs from its language's and from other sources'."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short code for every vector, and how far it is from what the code stands for."""
    return codes.encode_vectors(table(spark, tables_dir, "embeddings"))
