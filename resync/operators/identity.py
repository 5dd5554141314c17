"""Contact identity: merged records and external identifiers."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resync.functions.paths import path_external_id, path_id_type, path_native_vanid
from resync.functions.text import normalise_id_type
from resync.operators.latest import first_by
from resync.operators.responses import latest_responses
from resync.plans.newest import newest_documents
from resync.sources.documents import DOCUMENT_SCHEMA, document_vanid, is_usable, parse_payload


def vanid_mismatch_report(responses: DataFrame) -> DataFrame:
    """Native lookups whose usable latest document names a different contact."""
    native = responses.where(path_native_vanid("path").isNotNull())
    docs = newest_documents(native, T.StructType([DOCUMENT_SCHEMA["vanId"]]))
    return (docs.select(path_native_vanid("path").alias("requested_vanid"),
                        document_vanid("doc").alias("document_vanid"), "fetched_at")
                .where(F.col("requested_vanid") != F.col("document_vanid")))


def resolve_chains(spark: SparkSession, edges: DataFrame, workspace: str) -> DataFrame:
    """Follow ``requested_vanid -> document_vanid`` edges to the surviving id.

    Each contact keeps one outgoing edge (two lookup paths naming the same
    id, such as ``people/007`` and ``people/7``, would give two: the one
    fetched last wins, then the greater target), so walks either end at a
    contact without an edge or run into a cycle.  The walk is done by
    pointer jumping: every round replaces each pointer by its target's
    pointer and adds up the hops, so chains of length L resolve in about
    log2(L) rounds of one join each.  Rounds are written to ``workspace`` to
    keep the plan short.  After log2(edges) + 1 rounds a pointer that still
    has an outgoing edge can only be on a cycle: its survivor and hops are
    NULL.  Columns: ``requested_vanid, survivor_vanid, hops``.
    """
    order = ([F.col("fetched_at").desc_nulls_last()] if "fetched_at" in edges.columns else []) \
        + [F.col("document_vanid").desc()]
    edges = first_by(edges, ["requested_vanid"], order)
    step = edges.select(F.col("requested_vanid").alias("k"), F.col("document_vanid").alias("t"),
                        F.lit(1).alias("hops"))
    n = step.count()
    if n == 0:
        return spark.createDataFrame([], "requested_vanid bigint, survivor_vanid bigint, hops int")
    keys = step.select(F.col("k").alias("t"), F.lit(True).alias("_has_edge"))
    max_rounds = math.ceil(math.log2(n + 1)) + 1
    current = step
    for r in range(max_rounds):
        nxt = current.alias("a").join(current.alias("b"), F.col("a.t") == F.col("b.k"), "left").select(
            F.col("a.k").alias("k"),
            F.coalesce(F.col("b.t"), F.col("a.t")).alias("t"),
            (F.col("a.hops") + F.coalesce(F.col("b.hops"), F.lit(0))).alias("hops"),
            F.col("b.k").isNotNull().alias("_moved"))
        path = os.path.join(workspace, f"round-{r:03d}")
        nxt.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
        if current.where("_moved").isEmpty():
            break
        current = current.drop("_moved")
    current = current.drop("_moved") if "_moved" in current.columns else current
    ended = current.join(keys, "t", "left")
    on_cycle = F.coalesce(F.col("_has_edge"), F.lit(False))
    return ended.select(
        F.col("k").alias("requested_vanid"),
        F.when(~on_cycle, F.col("t")).alias("survivor_vanid"),
        F.when(~on_cycle, F.col("hops")).cast("int").alias("hops"))


def merge_contacts(df: DataFrame, survivors: DataFrame) -> DataFrame:
    """Replace each ``vanid`` of ``df`` by its surviving contact, where :func:`resolve_chains` found one."""
    survivors = survivors.where(F.col("survivor_vanid").isNotNull()).select(
        F.col("requested_vanid").alias("vanid"), "survivor_vanid")
    return (df.join(survivors, "vanid", "left").withColumn("vanid", F.coalesce("survivor_vanid", "vanid"))
            .select(*df.columns))


def external_identifiers(external_ids: DataFrame) -> DataFrame:
    """External ids with the id type normalised: ``vanid, id_type, external_id``."""
    return external_ids.select("vanid", normalise_id_type("id_type").alias("id_type"), "external_id")


def external_id_conflicts(external_ids: DataFrame) -> DataFrame:
    """Identifiers held by two or more contacts, with the holders in ascending order."""
    pairs = external_identifiers(external_ids).distinct()
    return (pairs.groupBy("id_type", "external_id")
                 .agg(F.count(F.lit(1)).alias("holders"),
                      F.sort_array(F.collect_list("vanid")).alias("vanids"))
                 .where(F.col("holders") >= 2))


def resolve_external_ids(responses: DataFrame, external_ids: DataFrame) -> DataFrame:
    """Lookups by external id mapped to the contacts holding that id, checked against the document.

    One row per (path, holder); a path without holders gives one row with a
    NULL holder.  ``agrees`` compares the holder with the usable latest
    document's ``vanId``.
    """
    ext = responses.where(path_id_type("path").isNotNull())
    latest = with_doc_vanid(latest_responses(ext))
    paths = latest.select("path", path_id_type("path").alias("t"), path_external_id("path").alias("x"),
                          "document_vanid")
    holders = external_identifiers(external_ids).select(
        F.col("id_type").alias("t"), F.col("external_id").alias("x"), "vanid").distinct()
    joined = paths.join(holders, ["t", "x"], "left")
    return joined.select("path", "vanid", "document_vanid",
                         (F.col("document_vanid") == F.col("vanid")).alias("agrees"))


def with_doc_vanid(responses: DataFrame) -> DataFrame:
    """Add ``document_vanid``: the ``vanId`` of a usable response, else NULL."""
    doc = parse_payload("payload")
    return responses.withColumn(
        "document_vanid", F.when(is_usable("status", doc), document_vanid(doc)))
