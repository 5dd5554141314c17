"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resync.plans.workspace import new_workspace


def _stage(links: DataFrame) -> DataFrame:
    path = new_workspace(links.sparkSession, "links")
    links.write.option("compression", "zstd").parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) of every node of edges (a, b).

    Alternates two steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are tied to the smallest node it knows.  Neighbours are never gathered, so a
    node with very many is only a large group of a minimum and a join.  Every round is written
    to the shared checkpoint folder, which keeps plans short and survives lost executors.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node <> low")
    links, state = _stage(links.distinct()), None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("node"), "low").where("node <> low").distinct())
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node")
        links = _stage(smaller.where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
                       .union(least.toDF("node", "low")).distinct())
    return links.select(F.col("node").alias("id"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
