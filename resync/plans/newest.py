"""The latest documents of all lookup paths, without moving their long payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resync.operators.responses import latest_order, usable_documents, with_document
from resync.plans.workspace import new_workspace
from resync.sources.documents import is_usable


def _stage(df: DataFrame, name: str) -> DataFrame:
    path = new_workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def newest_documents(responses: DataFrame, schema: T.StructType) -> DataFrame:
    """The documents of :func:`usable_documents`, parsed with ``schema``: ``path, fetched_at, doc``.

    Responses are parsed where they are read, and only the values in ``schema`` are shuffled.
    The payload's text decides between responses of the same path, time and status.  Only paths
    where such responses hold different values are read again with their payloads; they are
    written first, so that Spark knows how few they are.
    """
    parsed = with_document(responses, schema).select(
        "path", "fetched_at", "status", F.struct(F.when(is_usable("status", "doc"), F.col("doc")).alias("doc")).alias("found"))
    newest = parsed.withColumn("place", F.rank().over(Window.partitionBy("path").orderBy(*latest_order()[:2])))
    docs = _stage(newest.where("place = 1").groupBy("path").agg(
        F.max("fetched_at").alias("fetched_at"), F.collect_set("found").alias("found")), "newest-documents")
    undecided = _stage(docs.where(F.size("found") > 1).select(F.col("path").alias("undecided")), "undecided-paths")
    again = responses.join(undecided, F.col("path").eqNullSafe(F.col("undecided")), "left_semi")
    return (docs.where(F.size("found") == 1).select("path", "fetched_at", F.col("found")[0]["doc"].alias("doc"))
            .where(F.col("doc").isNotNull())
            .union(usable_documents(again, schema=schema).select("path", "fetched_at", "doc")))
