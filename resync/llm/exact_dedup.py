"""Exact deduplication through an extendible-hash index on shared files.

The index has three written parts:

* **chains**: one entry per distinct text, found by grouping on (hash, text), so Spark
  compares the bytes of texts whose 64-bit hashes meet, and copies combine before the
  shuffle however many there are;
* **directory**: cells of leading hash bits that point to buckets.  An overfull bucket is
  split by one more bit, and the directory doubles when the deepest bucket needs it;
* **index files**: each owner task takes a range of buckets and writes their entries in
  hash order, numbering entries whose hashes collide.

Documents then look their entry up by hash and SHA-256.  Everything runs in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from resync.llm.arrow_text import SPACE_PATTERN
from resync.llm.staging import stage

BUCKET_ENTRIES = 1 << 16
MAX_DEPTH = 26


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_PATTERN, " ")


def leading_bits(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(chains: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Directory cells of an extendible hash over ``chains.key``: cell, depth, bucket.

    Starts at the depth an even spread would need and splits overfull buckets until each
    holds at most ``capacity`` entries.  Entries of one hash, or that ``MAX_DEPTH`` bits don't
    part, stay together and are chained.  The driver sees one number pair per bucket.
    """
    spark = chains.sparkSession
    depth = max(0, math.ceil(math.log2(max(1, chains.count()) / capacity)))
    buckets: list[tuple[int, int]] = []
    keys = chains.select("key")
    while True:
        full = []
        counts = keys.groupBy(leading_bits(F.col("key"), depth).alias("cell")).agg(
            F.count(F.lit(1)), F.min("key") < F.max("key"))
        for cell, n, splits in counts.collect():
            if n > capacity and splits and depth < MAX_DEPTH:
                full.append((cell,))
            else:
                buckets.append((cell, depth))
        if not full:
            break
        overfull = spark.createDataFrame(full, "cell long")
        keys = keys.join(overfull, leading_bits(F.col("key"), depth) == F.col("cell"), "left_semi")
        depth += 1
    spans = [(prefix << (depth - own), 1 << (depth - own)) for prefix, own in buckets]
    return (spark.createDataFrame(spans, "bucket long, cells long")
            .select(F.explode(F.sequence("bucket", F.col("bucket") + F.col("cells") - 1))
                    .alias("cell"), F.lit(depth).alias("depth"), "bucket"))


def build_index(texts: DataFrame, key: Column, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The index of ``texts`` (id, norm): bucket, key, slot, digest, keep_id, group_size.

    ``slot`` numbers the different texts that share one hash.
    """
    chains = stage(
        texts.groupBy(key.alias("key"), "norm")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.unhex(F.sha2("norm", 256)).alias("digest"), "keep_id", "group_size"),
        "dedup-chains")
    directory = build_directory(chains, capacity)
    depth = directory.first()
    cell = leading_bits(F.col("key"), depth.depth if depth else 0)
    chain = Window.partitionBy("bucket", "key")
    same_address = F.count(F.lit(1)).over(Window.partitionBy("bucket", "key", "digest"))
    return stage(
        chains.withColumn("cell", cell).join(directory.drop("depth"), "cell").drop("cell")
        .repartitionByRange("bucket")
        .withColumn("slot", F.row_number().over(chain.orderBy("digest")))
        .withColumn("slot", F.when(same_address > 1, F.raise_error(F.lit(
            "two different texts share a SHA-256 digest"))).otherwise(F.col("slot"))),
        "dedup-index")


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                capacity: int = BUCKET_ENTRIES, key: Column | None = None) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they match after :func:`normalised`; of equal texts the smallest id
    stays.  Null texts count as empty.  Rows that repeat an id and its text are one document:
    all of them are kept or none.  Null ids never win over others; a group of null ids only
    has a null ``keep_id`` and is kept.  Other columns are ignored; an empty table gives none.

    ``key`` is a hash of the column ``norm`` (64-bit xxHash unless given).
    """
    key = F.xxhash64("norm") if key is None else key
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("norm"))
    index = build_index(texts, key, capacity).select("key", "digest", "keep_id", "group_size")
    found = texts.select("id", key.alias("key"), F.unhex(F.sha2("norm", 256)).alias("digest"))
    return found.join(index, ["key", "digest"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each text, the one that :func:`exact_dedup` keeps, with all its columns.

    Of rows that repeat its id and text, null ids included, one stays.
    """
    document = lambda digest: F.struct(F.col(id_col).alias("id"), digest.alias("digest"))
    kept = exact_dedup(docs, id_col, text_col).where("kept").select(
        document(F.unhex("text_sha256")).alias("key")).distinct()
    repeats = Window.partitionBy("key").orderBy(f"doc.{text_col}")
    return (docs.select(document(F.unhex(F.sha2(normalised(F.col(text_col)), 256))).alias("key"), F.struct("*").alias("doc"))
            .withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1")
            .join(kept, "key", "left_semi").select("doc.*"))
