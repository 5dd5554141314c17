"""Weighted rendezvous sharding of stable record keys.

Every (key, shard) pair has a score that depends on nothing else; a record goes to the
shard with the highest score.  A new shard therefore only takes records, each from where it
was, and no record moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Parts into which each shard's numbering is cut, so that no task ranks a whole shard.
NUMBERING_PARTS = 2048


def shard_score(key: Column, shard: int, weight: float) -> Column:
    """-weight / ln(u), with u in (0, 1) from a hash of key and shard: high scores win."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    return F.lit(-float(weight)) / F.log(u)


def choose_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of a key under the given weights; weight 0 gets nothing."""
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights: one or more, none negative, one positive at least")
    scored = [F.struct(shard_score(key, i, w).alias("score"), F.lit(i).alias("shard"))
              for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*scored) if len(scored) > 1 else scored[0])["shard"]


def number_within(df: DataFrame, group: str, key: str, parts: int = NUMBERING_PARTS) -> DataFrame:
    """Add ``slot``: 0, 1, ... without gaps in each ``group``, in an order fixed by ``key``.

    Rows are ranked within (group, part of the key's hash) and shifted by the rows of earlier
    parts, so a group of any size is numbered by many tasks.
    """
    cut = df.withColumn("_part", F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts)))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (cut.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_shift", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    rank = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key))
    return (cut.withColumn("_rank", rank).join(shift, [group, "_part"])
            .withColumn("slot", F.col("_shift") + F.col("_rank") - 1)
            .drop("_part", "_shift", "_rank"))


def shard_documents(docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; null texts have no bytes.
    ``grown_shard`` is the shard once a further one of ``added_weight`` exists: the same, or
    the new one.  ``slot`` is the record's place in its shard.  Rows that repeat an id share
    a shard, each with a slot of its own; null ids are one key.
    """
    key, text = F.col("_key"), F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col).alias("_key"), (F.octet_length(text) + F.lit(8)).cast("long")
                       .alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = slim.withColumns({
        "law": F.lit("key"), "shard": choose_shard(key, weights),
        "grown_shard": choose_shard(key, [*weights, added_weight])})
    return number_within(sharded, "shard", "_key").select(
        key.alias(id_col), "size", "text_crc32", "law", "shard", "slot", "grown_shard")
