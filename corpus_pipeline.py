"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Every stage takes the documents that the one before it wrote, and returns documents with the
same columns; the last returns token ids and the text they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resync.llm import bpe, exact_dedup, mixing, near_duplicates, quality
from resync.llm.queries import SOURCE_WEIGHTS, table, tokenizer_definition
from resync.plans.workspace import new_workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or the quality model trained on ``labels``."""
    return quality.keep_good(docs, quality.train(docs, table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents with equal text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of documents that share most of their word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight; a source below its target gives some more than once."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    definition = tokenizer_definition()
    return bpe.decode_documents(bpe.encode_documents(docs, definition), definition)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_workspace(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
